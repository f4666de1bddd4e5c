"""Validate captured provider replies and land the good ones as raw daily documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybars.operators.outcomes import run_summary
from daybars.operators.responses import INGEST_COLUMNS, files_to_land, ingest_outcomes
from daybars.sources.raw_store import land_files, read_files
from daybars.sources.snapshots import read_snapshot, write_snapshot


@dataclass
class IngestResult:
    outcomes: DataFrame
    landed: DataFrame
    files: DataFrame
    summary: DataFrame


def run_ingest(
    spark: SparkSession, responses: DataFrame, store_root: str, table_root: str
) -> IngestResult:
    """Decide each (ticker, run date) by its final attempt, land ok bodies, flag stale ones.

    Each ok body is written byte for byte at the dated path of its own last refreshed
    day; when several replies share a path, the latest received one is stored. The
    landing outcomes are written as a table, which performs the file writes exactly once
    per run (a retried task rewrites identical bytes).
    """
    outcomes = ingest_outcomes(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_snapshot(outcomes.select(*INGEST_COLUMNS), f"{table_root}/ingest_outcomes")
        landed = land_files(files_to_land(outcomes), store_root)
        write_snapshot(landed, f"{table_root}/landed_daily")
    finally:
        outcomes.unpersist()
    stored = read_snapshot(spark, f"{table_root}/ingest_outcomes")
    return IngestResult(
        outcomes=stored,
        landed=read_snapshot(spark, f"{table_root}/landed_daily"),
        files=read_files(read_snapshot(spark, f"{table_root}/landed_daily"), store_root),
        summary=ingest_run_summary(stored),
    )


def ingest_run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run date: tickers requested, ok, failed, stale, failures by outcome, verdict."""
    return run_summary(
        outcomes,
        ok="ok",
        reason="outcome",
        by=["requested_on"],
        extra={"n_stale": F.count_if(F.coalesce(F.col("stale"), F.lit(False)))},
    )
