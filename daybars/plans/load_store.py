"""Replay a folder of raw files into bronze and report on every file in it."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from daybars.operators.merge import reduce_batch, stamp
from daybars.operators.outcomes import run_summary
from daybars.operators.payloads import accepted_bars, inspect_documents
from daybars.plans.load import OUTCOME_COLUMNS, LoadResult
from daybars.sources.raw_store import list_store, read_files
from daybars.sources.snapshots import read_snapshot, staged, write_snapshot


def run_load_store(spark: SparkSession, store_root: str, table_root: str, run_at: dt.datetime, prefix: str = "") -> LoadResult:
    """Load every ``.json`` file whose path below ``store_root`` starts with ``prefix``.

    Bronze starts empty and is switched to only once it is written. The outcomes have one row per
    file, empty and hidden ones included, with ``rows_stored``: how many bars of bronze came from
    it. A file that can't be read is rejected as ``unreadable`` and stops no other.
    """
    path = F.col("blob_path")
    listed = list_store(spark, store_root).where(path.startswith(prefix) & path.endswith(".json"))
    inspected = inspect_documents(read_files(listed, store_root), keep=["read_error"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bars = staged(reduce_batch(accepted_bars(inspected)), "store-bars")
        write_snapshot(stamp(bars, run_at), f"{table_root}/bronze")
        stored = bars.groupBy("blob_path").agg(F.count(F.lit(1)).alias("rows_stored"))
        unread = F.col("read_error").isNotNull()
        outcomes = inspected.withColumns({"reason": F.when(unread, "unreadable").otherwise(F.col("reason")), "detail": F.coalesce("read_error", "detail")})
        outcomes = outcomes.select(*OUTCOME_COLUMNS).join(stored, "blob_path", "left").fillna(0, ["rows_stored"])
        write_snapshot(outcomes, f"{table_root}/load_outcomes")
    finally:
        inspected.unpersist()
    outcomes = read_snapshot(spark, f"{table_root}/load_outcomes")
    return LoadResult(read_snapshot(spark, f"{table_root}/bronze"), outcomes, run_summary(outcomes, ok="accepted", reason="reason"))
