"""Data-quality assertions over silver and gold.

Each check is one aggregation pass; counts of NULLs for all columns are taken in a single
``agg``, so a check costs one scan of its table (or of its cached build).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILVER_NOT_NULL = ["ticker", "bar_date", "open", "high", "low", "close", "volume"]
GOLD_NOT_NULL = ["ticker", "bar_date", "close"]


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"stack({len(columns)}, {stack}) as (column_name, violations)"
    ).select(F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("bigint"))


def check_not_null(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """NULL counts of silver's key and OHLCV columns and gold's key and close (ten rows)."""
    out = _null_counts(silver, "silver", SILVER_NOT_NULL).unionByName(
        _null_counts(gold, "gold", GOLD_NOT_NULL)
    )
    return out.withColumn("passed", F.col("violations") == 0)


def repeated_keys(df: DataFrame, table: str) -> DataFrame:
    """Number of distinct (ticker, bar_date) values held by more than one row; NULL keys skipped."""
    repeats = (
        df.where(F.col("ticker").isNotNull() & F.col("bar_date").isNotNull())
        .groupBy("ticker", "bar_date")
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("violations"))
    )
    return repeats.select(F.lit(table).alias("table_name"), F.col("violations").cast("bigint"))


def check_unique_key(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: repeated keys and whether the check passed."""
    out = reduce(DataFrame.unionByName, [repeated_keys(df, name) for name, df in tables.items()])
    return out.withColumn("passed", F.col("violations") == 0)


def check_rsi_bounds(gold: DataFrame) -> DataFrame:
    """Gold rows whose non-NULL strength index lies outside [0, 100]."""
    return gold.where(
        F.col("rsi_14").isNotNull() & ~F.col("rsi_14").between(0.0, 100.0)
    ).select("ticker", "bar_date", "rsi_14")


def quality_report(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The thirteen assertions of the transform as (table, check, violations, passed)."""
    nulls = check_not_null(silver, gold).select(
        "table_name", F.concat(F.lit("not_null_"), "column_name").alias("check_name"), "violations"
    )
    unique = check_unique_key({"silver": silver, "gold": gold}).select(
        "table_name", F.lit("unique_ticker_bar_date").alias("check_name"), "violations"
    )
    bounds = check_rsi_bounds(gold).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("gold").alias("table_name"),
        F.lit("rsi_bounds").alias("check_name"),
        F.col("violations").cast("bigint"),
    )
    return (
        nulls.unionByName(unique)
        .unionByName(bounds)
        .withColumn("passed", F.col("violations") == 0)
    )


# Equivalent DuckDB SQL over views named silver and gold.
CHECK_NOT_NULL_SQL = """
select 'silver' as table_name, c as column_name, cast(v as bigint) as violations, v = 0 as passed from (
  select unnest(['ticker','bar_date','open','high','low','close','volume']) as c,
         unnest([count_if(ticker is null), count_if(bar_date is null), count_if(open is null),
                 count_if(high is null), count_if(low is null), count_if(close is null),
                 count_if(volume is null)]) as v from silver)
union all
select 'gold', c, cast(v as bigint), v = 0 from (
  select unnest(['ticker','bar_date','close']) as c,
         unnest([count_if(ticker is null), count_if(bar_date is null), count_if(close is null)]) as v
  from gold)
"""

CHECK_UNIQUE_KEY_SQL = """
select t as table_name, cast(v as bigint) as violations, v = 0 as passed from (
  select 'bar_loads' as t, (select count(*) from (select ticker, bar_date from bar_loads
     where ticker is not null and bar_date is not null group by 1, 2 having count(*) > 1)) as v
  union all
  select 'silver', (select count(*) from (select ticker, bar_date from silver
     where ticker is not null and bar_date is not null group by 1, 2 having count(*) > 1))
  union all
  select 'gold', (select count(*) from (select ticker, bar_date from gold
     where ticker is not null and bar_date is not null group by 1, 2 having count(*) > 1)))
"""

CHECK_RSI_BOUNDS_SQL = """
select ticker, bar_date, rsi_14 from gold where rsi_14 is not null and (rsi_14 < 0 or rsi_14 > 100)
"""


def _over_tables(check_sql: str) -> str:
    from daybars.operators.features import GOLD_FEATURES_SQL
    from daybars.operators.silver import SILVER_DEDUP_SQL

    return f"with silver as ({SILVER_DEDUP_SQL}), gold as ({GOLD_FEATURES_SQL})\n{check_sql}"


# Equivalent DuckDB SQL of the checks, over a view named bar_loads.
CHECK_NOT_NULL_OVER_LOADS_SQL = _over_tables(CHECK_NOT_NULL_SQL)
CHECK_UNIQUE_KEY_OVER_LOADS_SQL = _over_tables(CHECK_UNIQUE_KEY_SQL)
CHECK_RSI_BOUNDS_OVER_LOADS_SQL = _over_tables(CHECK_RSI_BOUNDS_SQL)
QUALITY_REPORT_SQL = _over_tables(
    f"""
select table_name, 'not_null_' || column_name as check_name, violations, passed
from ({CHECK_NOT_NULL_SQL}) nn
union all
select table_name, 'unique_ticker_bar_date', violations, passed
from ({CHECK_UNIQUE_KEY_SQL}) uk where table_name <> 'bar_loads'
union all
select 'gold', 'rsi_bounds', cast(count(*) as bigint), count(*) = 0 from ({CHECK_RSI_BOUNDS_SQL}) rb
"""
)

TABLE_MATERIALIZE_SQL = _over_tables(
    """
select 'silver' as table_name, cast(count(*) as bigint) as n_rows, cast(count(distinct ticker) as bigint) as n_tickers
from silver
union all
select 'gold', cast(count(*) as bigint), cast(count(distinct ticker) as bigint) from gold
"""
)
