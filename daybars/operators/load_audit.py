"""Audits of the append-only load log: revised bars and how late bars arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_DAYS = 7


def bar_revisions(loads: DataFrame) -> DataFrame:
    """Keys loaded in more than one version of (open, high, low, close, volume).

    One aggregation on the full key (partial counts run before the shuffle), so a
    heavily replayed ticker spreads over its trading days.
    """
    version = F.struct("open", "high", "low", "close", "volume")
    per_key = loads.groupBy("ticker", "bar_date").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_distinct(version).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return per_key.where(F.col("n_versions") > 1).select(
        "ticker",
        "bar_date",
        F.col("n_loads").cast("bigint"),
        F.col("n_versions").cast("bigint"),
        "first_loaded_at",
        "last_loaded_at",
        "min_close",
        "max_close",
    )


def load_lag(loads: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per source and load year: loads, loads more than ``late_days`` after the bar, lag stats."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("bar_date"))
    return (
        loads.select("source", F.year("loaded_at").alias("load_year"), lag.alias("lag_days"))
        .groupBy("source", "load_year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_loads"),
            F.count_if(F.col("lag_days") > late_days).cast("bigint").alias("n_late"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.avg("lag_days").alias("avg_lag_days"),
        )
        .select(F.col("source"), F.col("load_year").cast("int"), "n_loads", "n_late", "max_lag_days", "avg_lag_days")
    )


# Equivalent DuckDB SQL over a view named bar_loads.
BAR_REVISIONS_SQL = """
select ticker, bar_date, cast(count(*) as bigint) as n_loads,
       cast(count(distinct struct_pack(open := open, high := high, low := low, close := close, volume := volume))
            as bigint) as n_versions,
       min(loaded_at) as first_loaded_at, max(loaded_at) as last_loaded_at,
       min(close) as min_close, max(close) as max_close
from bar_loads
group by ticker, bar_date
having count(distinct struct_pack(open := open, high := high, low := low, close := close, volume := volume)) > 1
"""

LOAD_LAG_SQL = """
select source, cast(year(loaded_at at time zone 'UTC') as integer) as load_year,
       cast(count(*) as bigint) as n_loads,
       cast(count_if(date_diff('day', bar_date, cast(loaded_at at time zone 'UTC' as date)) > 7) as bigint) as n_late,
       cast(max(date_diff('day', bar_date, cast(loaded_at at time zone 'UTC' as date))) as integer) as max_lag_days,
       avg(date_diff('day', bar_date, cast(loaded_at at time zone 'UTC' as date))) as avg_lag_days
from bar_loads
group by 1, 2
"""
