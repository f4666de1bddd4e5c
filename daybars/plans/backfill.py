"""Backfill full histories as documents, and the initial load of bronze from them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybars.operators.history import backfill_outcomes, history_envelope
from daybars.operators.outcomes import run_summary
from daybars.plans.load import LoadResult, run_load
from daybars.sources.raw_store import land_files, landable
from daybars.sources.snapshots import read_snapshot, write_snapshot


@dataclass
class BackfillResult:
    outcomes: DataFrame
    landed: DataFrame
    files: DataFrame
    summary: DataFrame


def run_backfill(
    spark: SparkSession,
    watchlist: DataFrame,
    history: DataFrame,
    store_root: str,
    table_root: str,
) -> BackfillResult:
    """Write one ``historical/TICKER.json`` per requested ticker whose history is valid.

    Tickers with no rows fail as ``empty_history`` and those with a NULL or NaN price or
    a NULL volume as ``bad_row``; nothing is written for them.
    """
    write_snapshot(backfill_outcomes(watchlist, history), f"{table_root}/backfill_outcomes")
    outcomes = read_snapshot(spark, f"{table_root}/backfill_outcomes")
    documents = history_envelope(history, outcomes).select(
        F.concat(F.lit("historical/"), F.col("ticker"), F.lit(".json")).alias("blob_path"),
        "ticker",
        "last_refreshed",
        "n_bars",
        F.encode("document", "UTF-8").alias("content"),
    )
    write_snapshot(land_files(documents, store_root), f"{table_root}/landed_historical")
    return BackfillResult(
        outcomes=outcomes,
        landed=read_snapshot(spark, f"{table_root}/landed_historical"),
        files=landable(documents),
        summary=backfill_run_summary(outcomes),
    )


def backfill_run_summary(outcomes: DataFrame) -> DataFrame:
    return run_summary(outcomes, ok="ok", reason="error_type")


def history_to_bronze(
    spark: SparkSession,
    watchlist: DataFrame,
    history: DataFrame,
    store_root: str,
    table_root: str,
    run_at: dt.datetime,
) -> tuple[BackfillResult, LoadResult]:
    """Initial load: backfill every requested ticker, then load the documents into empty bronze."""
    backfill = run_backfill(spark, watchlist, history, store_root, table_root)
    load = run_load(spark, backfill.files, table_root, run_at, prefix="historical/")
    return backfill, load
