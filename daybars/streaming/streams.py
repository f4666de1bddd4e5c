"""Streaming jobs over arriving documents, replies and bar loads.

Each job is a ``foreachBatch`` sink: the micro-batch is processed with the same batch
operators, and each stored table switches to its changed months in one step, so it is readable
and consistent after every batch. Progress lives in the checkpoint folder; because every
merge is idempotent (greatest key wins), a batch replayed after a stop gives the same
tables, and no input row is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybars.operators.merge import reduce_batch
from daybars.operators.payloads import accepted_bars, inspect_documents, raw_scan
from daybars.operators.responses import INGEST_COLUMNS, files_to_land, final_attempts, ingest_outcomes
from daybars.plans.load import OUTCOME_COLUMNS
from daybars.schemas import BAR_COLUMNS, BRONZE_COLUMNS, BRONZE_WITH_PATHS, INGEST_STATE, LANDED
from daybars.sources.partitioned import (
    distinct_months,
    live_folders,
    publish,
    read_by_month,
    read_folders,
    replace_months,
    write_version,
)
from daybars.sources.raw_store import land_files
from daybars.streaming.gold_updates import apply_loads


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- documents into bronze ----------------------------------------------------------------


def load_batch(spark: SparkSession, documents: DataFrame, table_root: str, run_at: dt.datetime, batch_id: int) -> None:
    """Merge one batch of documents into bronze, keeping each bar's document path.

    The stored bar of a key is the one from the greatest path seen so far (later
    position within a document), so a late document with a smaller path never
    overrides a greater one, whatever the arrival order. Bronze is stored by month and
    only the months of the batch's bars are rewritten.
    """
    inspected = inspect_documents(raw_scan(documents)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inspected.select(*OUTCOME_COLUMNS).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite"
        ).parquet(f"{table_root}/load_outcomes/batch_id={batch_id}")
        bars = accepted_bars(inspected).select(*BAR_COLUMNS, "source", "blob_path", "bar_pos")
        if not bars.isEmpty():
            bronze_dir = f"{table_root}/bronze_with_paths"
            stored = read_by_month(spark, bronze_dir, BRONZE_WITH_PATHS, distinct_months(bars)).drop("loaded_at")
            merged = reduce_batch(stored.unionByName(bars)).withColumn("loaded_at", F.lit(run_at).cast("timestamp"))
            replace_months(merged, bronze_dir)
    finally:
        inspected.unpersist()


def start_load_stream(
    spark: SparkSession,
    documents: DataFrame,
    table_root: str,
    checkpoint: str,
    run_at: dt.datetime,
    available_now: bool = True,
) -> StreamingQuery:
    """Load a stream of (blob_path, content, …) rows into bronze batch by batch."""
    return _start(
        documents,
        lambda df, batch_id: load_batch(spark, df, table_root, run_at, batch_id),
        checkpoint,
        available_now,
    )


def stream_bronze(spark: SparkSession, table_root: str) -> DataFrame:
    return read_by_month(spark, f"{table_root}/bronze_with_paths", BRONZE_WITH_PATHS).select(*BRONZE_COLUMNS)


# --- replies into landed files --------------------------------------------------------------


def ingest_batch(spark: SparkSession, replies: DataFrame, store_root: str, table_root: str) -> None:
    """Fold one batch of replies into the per-(ticker, day) outcomes and the landed files.

    The stored outcome of a key keeps its deciding attempt's body, so a later attempt in a
    later batch replaces it exactly as a single run would. Only the dated paths touched by the
    batch are reconsidered and their winner is written again.

    The new outcomes become visible last, after the files and the table of landed files. A batch
    stopped before that starts from the old outcomes again and comes to the same decisions.

    The table of landed files lists what a single run would land. A file whose reply was overruled
    by a later, failed one leaves that table, but stays in the store.
    """
    batch = ingest_outcomes(replies).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not batch.isEmpty():
            _fold_replies(spark, batch, store_root, table_root)
    finally:
        batch.unpersist()


def _fold_replies(spark: SparkSession, batch: DataFrame, store_root: str, table_root: str) -> None:
    state_dir, landed_dir, keys = f"{table_root}/ingest_state", f"{table_root}/landed", ["ticker", "requested_on"]
    stored = read_by_month(spark, state_dir, INGEST_STATE, distinct_months(batch, "requested_on"))
    decided = final_attempts(stored.unionByName(batch))
    folders = live_folders(spark, state_dir) | write_version(decided, state_dir, "requested_on")
    state = read_folders(spark, list(folders.values()), INGEST_STATE)

    overruled = stored.join(batch.select(*keys), keys, "left_semi")
    paths = overruled.select("blob_path", "last_refreshed").union(batch.select("blob_path", "last_refreshed"))
    paths = paths.where("blob_path is not null").distinct().persist()
    # Replies of other days may share a path. Their months are found without reading any body.
    sharing = distinct_months(state.select("blob_path", "requested_on").join(paths, "blob_path", "left_semi"), "requested_on")
    sharing = read_folders(spark, [folders[m] for m in sharing], INGEST_STATE)
    wanted = files_to_land(sharing.join(paths, "blob_path", "left_semi"))
    months = distinct_months(paths, "last_refreshed")
    kept = read_by_month(spark, landed_dir, LANDED, months).join(paths, "blob_path", "left_anti")
    replace_months(kept.unionByName(land_files(wanted, store_root)), landed_dir, "last_refreshed", months)
    paths.unpersist()
    publish(spark, state_dir, folders)


def start_ingest_stream(
    spark: SparkSession,
    replies: DataFrame,
    store_root: str,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    return _start(
        replies,
        lambda df, batch_id: ingest_batch(spark, df, store_root, table_root),
        checkpoint,
        available_now,
    )


def stream_ingest_outcomes(spark: SparkSession, table_root: str) -> DataFrame:
    return read_by_month(spark, f"{table_root}/ingest_state", INGEST_STATE).select(*INGEST_COLUMNS)


def stream_landed_files(spark: SparkSession, table_root: str) -> DataFrame:
    """The files that the replies so far land: one row per dated path."""
    return read_by_month(spark, f"{table_root}/landed", LANDED)


# --- bar loads into silver and gold ---------------------------------------------------------


def start_gold_stream(
    spark: SparkSession,
    loads: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep silver and gold current as bar loads arrive, late and revised rows included."""
    return _start(
        loads,
        lambda df, batch_id: apply_loads(spark, df, table_root),
        checkpoint,
        available_now,
    )
