"""Job that sets faulty bars aside before features are built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybars.operators.screening import SPIKE_VOLATILITIES, with_faults
from daybars.operators.silver import silver_dedup
from daybars.sources.snapshots import read_snapshot, staged, write_snapshot


def run_screening(
    spark: SparkSession, loads: DataFrame, table_root: str, spike_volatilities: float = SPIKE_VOLATILITIES
) -> tuple[DataFrame, DataFrame]:
    """Store sound bars as the silver table and the others, with their faults, as ``faulty_bars``.

    Returns both stored tables, silver first. All bars are judged once, before either is written.
    """
    judged = staged(with_faults(silver_dedup(loads), spike_volatilities), "judged-bars")
    write_snapshot(judged.where(F.size("faults") > 0), f"{table_root}/faulty_bars")
    write_snapshot(judged.where(F.size("faults") == 0).drop("faults"), f"{table_root}/silver")
    return read_snapshot(spark, f"{table_root}/silver"), read_snapshot(spark, f"{table_root}/faulty_bars")
