"""The daily chain: land valid replies, replay all documents into bronze, rebuild silver and gold."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybars.plans.ingest import IngestResult, run_ingest
from daybars.plans.load import LoadResult, run_load
from daybars.plans.transform import TransformResult, run_transform


@dataclass
class DailyRefreshResult:
    ingest: IngestResult
    load: LoadResult
    transform: TransformResult

    def failed(self) -> bool:
        """True when any ticker of the ingest or any document of the load failed."""
        ingest_failed = self.ingest.summary.where("any_failed").limit(1).count() > 0
        return ingest_failed or bool(self.load.summary.first()["any_failed"])


def overlay_store(documents: DataFrame, landed: DataFrame, files: DataFrame) -> DataFrame:
    """The document table with every landed file replacing or adding its path."""
    others = documents.select("blob_path", "content").join(landed.select("blob_path"), "blob_path", "left_anti")
    return others.unionByName(files.select("blob_path", "content"))


def run_daily_refresh(
    spark: SparkSession,
    responses: DataFrame,
    documents: DataFrame,
    store_root: str,
    table_root: str,
    run_at: dt.datetime,
) -> DailyRefreshResult:
    """Ingest, then load the whole store into bronze, then rebuild silver and gold.

    The load reads the landed files by path, without listing the store or decoding replies again.
    Every table is written before any verdict is drawn; the outcome tables of both steps are kept.
    """
    ingest = run_ingest(spark, responses, store_root, f"{table_root}/ingest")
    load = run_load(spark, overlay_store(documents, ingest.landed, ingest.files), f"{table_root}/load", run_at)
    transform = run_transform(spark, load.bronze, f"{table_root}/transform")
    return DailyRefreshResult(ingest, load, transform)
