"""Silver bars: one typed row per (ticker, bar_date) from the append-only load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybars.schemas import BRONZE_COLUMNS, PRICE

KEY = ["ticker", "bar_date"]

# The winning load of a key: latest loaded_at, then the greatest prices, volume and source.
# NULLs rank lowest, so a complete later row beats a partial one loaded at the same time.
WINNER_ORDER = ["loaded_at", "close", "high", "low", "open", "volume", "source"]


def silver_cast(loads: DataFrame) -> DataFrame:
    """Cast prices to decimal(18,6) and volume to bigint, keeping the lineage columns."""
    return loads.select(
        F.col("ticker").cast("string").alias("ticker"),
        F.col("bar_date").cast("date").alias("bar_date"),
        *[F.col(c).cast(PRICE).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("bigint").alias("volume"),
        F.col("source").cast("string").alias("source"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def silver_dedup(loads: DataFrame) -> DataFrame:
    """Keep the latest loaded version of each (ticker, bar_date).

    Shuffles on the full key, not on the ticker alone: a followed ticker may hold a large
    share of all loads, and each key has only its replays. The top-1 filter becomes a
    ``WindowGroupLimit`` that also runs before the exchange, so replays shrink map-side.
    """
    w = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc_nulls_last() for c in WINNER_ORDER])
    return (
        silver_cast(loads)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*BRONZE_COLUMNS)
    )


# Equivalent DuckDB SQL for silver_dedup, over a view named bar_loads.
SILVER_DEDUP_SQL = """
select ticker, bar_date, open, high, low, close, volume, source, loaded_at
from (
  select *, row_number() over (
      partition by ticker, bar_date
      order by loaded_at desc nulls last, close desc nulls last, high desc nulls last,
               low desc nulls last, open desc nulls last, volume desc nulls last,
               source desc nulls last) as rn
  from bar_loads) ranked
where rn = 1
"""

# Equivalent DuckDB SQL for silver_cast, over a view named bar_loads.
SILVER_CAST_SQL = """
select ticker, bar_date, cast(open as decimal(18,6)) as open, cast(high as decimal(18,6)) as high,
       cast(low as decimal(18,6)) as low, cast(close as decimal(18,6)) as close,
       cast(volume as bigint) as volume, source, loaded_at
from bar_loads
"""
