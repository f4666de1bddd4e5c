"""Apply new bar loads to stored silver and gold, rewriting only what they change.

Both tables are stored by the bar's month. New loads touch the silver months of their bar
dates. A changed or inserted bar alters its own gold row and the next ``LOOKBACK_ROWS`` rows
of its ticker only (every feature looks back at most that many rows), so only that stretch of
gold is computed again, from the months that hold it and the rows before it. A daily batch
therefore reads and rewrites the last few months, not the whole history.

Applying the same loads again changes nothing, and each table switches to its new months in
one step. So a batch that was stopped anywhere can be run again: what was already written is
found unchanged, and the rest follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybars.operators.features import LOOKBACK_ROWS, gold_features
from daybars.operators.silver import silver_dedup
from daybars.schemas import BRONZE, BRONZE_COLUMNS, GOLD, GOLD_COLUMNS
from daybars.sources.partitioned import distinct_months, read_by_month, replace_months, write_by_month
from daybars.sources.snapshots import current_snapshot, read_snapshot, staged, write_snapshot

KEY = ["ticker", "bar_date"]
CUTOFF_TABLE = "load_cutoff"


def read_silver(spark: SparkSession, table_root: str, months: list[str] | None = None) -> DataFrame:
    return read_by_month(spark, f"{table_root}/silver", BRONZE, months)


def read_gold(spark: SparkSession, table_root: str, months: list[str] | None = None) -> DataFrame:
    return read_by_month(spark, f"{table_root}/gold", GOLD, months)


def build_tables(spark: SparkSession, loads: DataFrame, table_root: str) -> None:
    """First full build of silver and gold, with the cutoff (latest loaded_at) beside them."""
    write_by_month(silver_dedup(loads), f"{table_root}/silver")
    write_by_month(gold_features(read_silver(spark, table_root)), f"{table_root}/gold")
    write_snapshot(loads.agg(F.max("loaded_at").alias("cutoff")), f"{table_root}/{CUTOFF_TABLE}")


def stored_cutoff(spark: SparkSession, table_root: str) -> dt.datetime | None:
    if current_snapshot(spark, f"{table_root}/{CUTOFF_TABLE}") is None:
        return None
    return read_snapshot(spark, f"{table_root}/{CUTOFF_TABLE}").first()["cutoff"]


def _months_to_read(silver: DataFrame, span: DataFrame) -> list[str]:
    """Months that hold the changed stretch of any ticker or the rows that its features look at.

    Only the key columns are read, and only one row per ticker and month is shuffled.
    """
    month = F.trunc("bar_date", "month")
    counts = silver.groupBy("ticker", month.alias("month")).agg(F.count(F.lit(1)).alias("n")).join(span, "ticker")
    first, last = F.trunc("_first", "month"), F.trunc("_last", "month")
    by_month = Window.partitionBy("ticker").orderBy("month")
    earlier, later = by_month.rowsBetween(Window.unboundedPreceding, -1), by_month.rowsBetween(1, Window.unboundedFollowing)
    # Rows of other months that lie between this one and the changed stretch.
    before = F.coalesce(F.sum(F.when(F.col("month") < first, F.col("n"))).over(later), F.lit(0))
    after = F.coalesce(F.sum(F.when(F.col("month") > last, F.col("n"))).over(earlier), F.lit(0))
    near = F.when(F.col("month") < first, before < LOOKBACK_ROWS).when(F.col("month") > last, after < LOOKBACK_ROWS).otherwise(True)
    # Bars without a date come after all others, so they may follow any change.
    return distinct_months(counts.withColumn("_near", near).where("_near or month is null"), "month")


def _changed_gold(spark: SparkSession, table_root: str, touched: DataFrame) -> DataFrame:
    """Gold rows that may differ after the touched keys changed."""
    span = touched.groupBy("ticker").agg(F.min("bar_date").alias("_first"), F.max("bar_date").alias("_last"))
    silver = read_silver(spark, table_root, _months_to_read(read_silver(spark, table_root), span))
    affected = silver.join(span.select("ticker"), "ticker", "left_semi")
    order = Window.partitionBy("ticker").orderBy(F.col("bar_date").asc_nulls_last())
    whole = Window.partitionBy("ticker")
    gold = gold_features(affected).join(span, "ticker").withColumn("_pos", F.row_number().over(order))
    last_change = F.max(F.when(F.col("bar_date") <= F.col("_last"), F.col("_pos"))).over(whole)
    return (
        gold.withColumn("_until", last_change + LOOKBACK_ROWS)
        .where((F.col("bar_date") >= F.col("_first")) & (F.col("_pos") <= F.col("_until")))
        .select(*GOLD_COLUMNS)
    )


def apply_loads(spark: SparkSession, new_loads: DataFrame, table_root: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``new_loads`` into stored silver and gold; returns the updated tables."""
    new_loads = new_loads.select(*BRONZE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not new_loads.isEmpty():
            touched = new_loads.select(*KEY).distinct()
            stored = read_silver(spark, table_root, distinct_months(touched))
            replace_months(silver_dedup(stored.unionByName(new_loads)), f"{table_root}/silver")

            changed = staged(_changed_gold(spark, table_root, touched), "changed-gold")
            kept = read_gold(spark, table_root, distinct_months(changed)).join(changed.select(*KEY), KEY, "left_anti")
            replace_months(kept.unionByName(changed), f"{table_root}/gold")

            latest, previous = new_loads.agg(F.max("loaded_at")).first()[0], stored_cutoff(spark, table_root)
            cutoff = max(x for x in (latest, previous) if x is not None)
            write_snapshot(spark.range(1).select(F.lit(cutoff).cast("timestamp").alias("cutoff")), f"{table_root}/{CUTOFF_TABLE}")
        return read_silver(spark, table_root), read_gold(spark, table_root)
    finally:
        new_loads.unpersist()


def update_gold_after(spark: SparkSession, loads: DataFrame, table_root: str) -> tuple[DataFrame, DataFrame]:
    """Apply every load newer than the stored cutoff."""
    cutoff = stored_cutoff(spark, table_root)
    newer = loads if cutoff is None else loads.where(F.col("loaded_at") > F.lit(cutoff).cast("timestamp"))
    return apply_loads(spark, newer, table_root)
