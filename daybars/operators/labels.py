"""Next-day direction labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _order() -> Window:
    return Window.partitionBy("ticker").orderBy(F.col("bar_date").asc_nulls_last())


def with_next_day_label(bars: DataFrame) -> DataFrame:
    """Add ``next_close`` (double) and ``target`` (1 when the next close is strictly higher).

    A missing next close, a NULL close or an unchanged close all give 0, so each ticker's
    last row is kept with target 0.
    """
    next_close = F.lead("close", 1).over(_order())
    return bars.withColumn("next_close", next_close.cast("double")).withColumn(
        "target",
        F.when(F.col("next_close") > F.col("close").cast("double"), F.lit(1)).otherwise(F.lit(0)),
    )


def next_day_label(silver: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """One row per silver bar with its close, next close and 0/1 target.

    With ``drop_unlabelled`` rows without a next close are dropped instead of labelled 0.
    """
    out = with_next_day_label(silver.select("ticker", "bar_date", "close")).select(
        "ticker",
        "bar_date",
        F.col("close").cast("double").alias("close"),
        "next_close",
        F.col("target").cast("int").alias("target"),
    )
    if drop_unlabelled:
        out = out.where(F.col("next_close").isNotNull())
    return out


# Equivalent DuckDB SQL over a view named silver.
_NEXT_DAY_LABEL_SQL = """
select ticker, bar_date, cast(close as double) as close,
       cast(lead(close) over (partition by ticker order by bar_date asc nulls last) as double) as next_close,
       case when lead(close) over (partition by ticker order by bar_date asc nulls last) > close then 1 else 0 end
         as target
from silver
"""


def _label_sql(where: str) -> str:
    from daybars.operators.silver import SILVER_DEDUP_SQL

    return f"with silver as ({SILVER_DEDUP_SQL}), labelled as ({_NEXT_DAY_LABEL_SQL}) select * from labelled {where}"


# Equivalent DuckDB SQL of the labelling queries, over a view named bar_loads.
NEXT_DAY_LABEL_SQL = _label_sql("")
NEXT_DAY_LABEL_DROPPED_SQL = _label_sql("where next_close is not null")
