"""Rebuild silver and gold from the bar load log and run the data assertions.

Silver is written first and gold is computed from the written silver, so the lineage is
cut at a stored table: a lost executor recomputes from silver, not from the load log,
and the gold job shuffles silver (one row per key) instead of the much larger log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybars.operators.features import gold_features
from daybars.operators.quality import quality_report
from daybars.operators.silver import silver_dedup
from daybars.sources.snapshots import read_snapshot, write_snapshot


@dataclass
class TransformResult:
    silver: DataFrame
    gold: DataFrame
    quality: DataFrame


def write_silver(spark: SparkSession, loads: DataFrame, table_root: str) -> DataFrame:
    """Replace the silver table with the deduplicated load log and return the stored table."""
    write_snapshot(silver_dedup(loads), f"{table_root}/silver")
    return read_snapshot(spark, f"{table_root}/silver")


def write_gold(spark: SparkSession, silver: DataFrame, table_root: str) -> DataFrame:
    """Replace the gold table with the features of ``silver`` and return the stored table."""
    write_snapshot(gold_features(silver), f"{table_root}/gold")
    return read_snapshot(spark, f"{table_root}/gold")


def run_transform(spark: SparkSession, loads: DataFrame, table_root: str) -> TransformResult:
    """Build silver, then gold, then write the thirteen assertion results beside them.

    A failing assertion is reported in the results, never raised.
    """
    silver = write_silver(spark, loads, table_root)
    gold = write_gold(spark, silver, table_root)
    write_snapshot(quality_report(silver, gold).coalesce(1), f"{table_root}/quality_report")
    quality = read_snapshot(spark, f"{table_root}/quality_report")
    return TransformResult(silver, gold, quality)


def table_materialize(spark: SparkSession, loads: DataFrame, table_root: str) -> DataFrame:
    """Fully rebuild silver and gold; report rows and distinct tickers written to each."""
    silver = write_silver(spark, loads, table_root)
    gold = write_gold(spark, silver, table_root)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("ticker").cast("bigint").alias("n_tickers"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_tickers")

    return counts(silver, "silver").unionByName(counts(gold, "gold"))
