"""Gold features: rolling returns, means, volatility, volume ratio and strength index.

All windows count rows of one ticker ordered by bar_date (date gaps are not filled) and
share one partitioning and sort, so the whole table costs a single exchange on ticker.
A ticker holds at most one row per trading day, which bounds every window partition.
Prices stay decimal through subtraction, sums and division, so returns and means are
exact before the final conversion to double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybars.schemas import GOLD_COLUMNS

LAGS = (1, 5, 20)
MEANS = (5, 20, 50)
VOLATILITY_ROWS = 20
VOLUME_ROWS = 20
RSI_ROWS = 14
SUMMED = {"close": "decimal(18,6)", "volume": "decimal(22,0)"}

# How many earlier rows a feature may look at: the 50-row mean reaches 49 rows back.
LOOKBACK_ROWS = max(max(LAGS), max(MEANS) - 1, VOLATILITY_ROWS, VOLUME_ROWS - 1, RSI_ROWS)

def _order() -> Window:
    # A bar without a date sorts after the dated ones, as in standard SQL ascending order.
    return Window.partitionBy("ticker").orderBy(F.col("bar_date").asc_nulls_last())


def trailing(n: int) -> Window:
    """Frame of the current row and up to ``n - 1`` earlier rows of the same ticker."""
    return _order().rowsBetween(-(n - 1), Window.currentRow)


def _with_running_sums(silver: DataFrame, cols: list[str]) -> DataFrame:
    """Add the sum and the count of each column from the start of its ticker's series.

    The sum of any stretch of rows is the difference of two of these, whatever its length. The sums
    are decimals, so nothing is rounded.
    """
    start = _order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.coalesce(F.sum(F.col(c).cast(SUMMED[c])).over(start), F.lit(0)).alias(f"_{c}_sum") for c in cols]
    return silver.select("*", *sums, *[F.count(c).over(start).alias(f"_{c}_count") for c in cols])


def _trailing_total(name: str, n: int) -> Column:
    """What a running sum or count grew by over the current row and up to ``n - 1`` earlier rows."""
    return F.col(name) - F.coalesce(F.lag(name, n).over(_order()), F.lit(0))


def _exact_mean(n: int) -> Column:
    """Mean close of the last ``n`` rows, from running sums."""
    # Sum and count are narrowed so that Spark keeps 22 decimal places in the quotient
    # (a decimal(38,6) sum over a bigint count would keep only 6).
    total = _trailing_total("_close_sum", n).cast("decimal(22,6)")
    count = _trailing_total("_close_count", n).cast("decimal(20,0)")
    return F.try_divide(total, count).cast("double").alias(f"ma_{n}d")


def lagged_closes(silver: DataFrame) -> DataFrame:
    """Close 1, 5 and 20 rows earlier in the ticker's series; NULL before that."""
    return silver.select(
        "ticker",
        "bar_date",
        "close",
        *[F.lag("close", n).over(_order()).alias(f"prev_close_{n}d") for n in LAGS],
    )


def _return(n: int) -> Column:
    prev = F.lag("close", n).over(_order())
    # try_divide gives NULL for a zero divisor; the decimal quotient is exact to 19 places.
    return F.try_divide(F.col("close") - prev, prev).cast("double").alias(f"return_{n}d")


def with_features(silver: DataFrame) -> DataFrame:
    """Add the nine gold features, plus gain/loss helpers, to one-row-per-key bars."""
    gain = F.when(F.col("return_1d") > 0, F.col("return_1d")).otherwise(F.lit(0.0))
    loss = F.when(F.col("return_1d") < 0, -F.col("return_1d")).otherwise(F.lit(0.0))
    volume_total = _trailing_total("_volume_sum", VOLUME_ROWS).cast("decimal(22,0)")
    volume_count = _trailing_total("_volume_count", VOLUME_ROWS)
    with_returns = _with_running_sums(silver, ["close", "volume"]).select("*", *[_return(n) for n in LAGS], *[_exact_mean(n) for n in MEANS])
    return (
        with_returns.withColumn("gain", gain)
        .withColumn("loss", loss)
        .withColumn("volatility_20d", F.stddev_samp("return_1d").over(trailing(VOLATILITY_ROWS)))
        .withColumn(
            "volume_ratio_20d",
            # volume / (total / count) rearranged so that the quotient is a single exact division
            F.try_divide(
                (F.col("volume").cast("decimal(22,0)") * volume_count).cast("decimal(22,0)"),
                volume_total,
            ).cast("double"),
        )
        .withColumn("avg_gain_14d", F.avg("gain").over(trailing(RSI_ROWS)))
        .withColumn("avg_loss_14d", F.avg("loss").over(trailing(RSI_ROWS)))
        .withColumn(
            "rsi_14",
            F.when(F.col("avg_loss_14d") == 0, F.lit(100.0)).otherwise(
                F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("avg_gain_14d") / F.col("avg_loss_14d"))
            ),
        )
        .drop(*[f"_{c}_{x}" for c in SUMMED for x in ("sum", "count")])
    )


def returns(silver: DataFrame) -> DataFrame:
    return silver.select("ticker", "bar_date", *[_return(n) for n in LAGS])


def moving_averages(silver: DataFrame) -> DataFrame:
    return _with_running_sums(silver, ["close"]).select("ticker", "bar_date", *[_exact_mean(n) for n in MEANS])


def volatility(silver: DataFrame) -> DataFrame:
    return with_features(silver).select("ticker", "bar_date", "volatility_20d")


def volume_ratio(silver: DataFrame) -> DataFrame:
    return with_features(silver).select("ticker", "bar_date", "volume", "volume_ratio_20d")


def gain_loss(silver: DataFrame) -> DataFrame:
    return with_features(silver).select(
        "ticker", "bar_date", "gain", "loss", "avg_gain_14d", "avg_loss_14d"
    )


def rsi(silver: DataFrame) -> DataFrame:
    return with_features(silver).select("ticker", "bar_date", "rsi_14")


def gold_features(silver: DataFrame) -> DataFrame:
    """The thirteen-column gold table: one row per silver row."""
    return with_features(silver).select(*GOLD_COLUMNS)


def gold_features_window(
    silver: DataFrame, from_date, to_date, tickers: list[str] | None = None
) -> DataFrame:
    """Gold rows of a date range, computed from each ticker's full earlier history.

    The ticker filter is applied before the windows (it is on the partition key, so it
    also reaches the Parquet scan); the date filter is applied after them, because the
    windows must see rows before ``from_date``. Rows after ``to_date`` are never needed,
    so they are cut before the exchange.
    """
    scoped = silver.where(F.col("bar_date") <= F.lit(to_date).cast("date"))
    if tickers is not None:
        scoped = scoped.where(F.col("ticker").isin(list(tickers)))
    return gold_features(scoped).where(F.col("bar_date") >= F.lit(from_date).cast("date"))


# Equivalent DuckDB SQL, over a view named silver holding one row per (ticker, bar_date).
_FEATURES_SQL = """
with base as (
  select ticker, bar_date, close, volume,
         lag(close, 1) over w as p1, lag(close, 5) over w as p5, lag(close, 20) over w as p20
  from silver window w as (partition by ticker order by bar_date asc nulls last)),
ret as (
  select *,
    case when p1 is null or p1 = 0 or close is null then null
         else cast((close - p1) as double) / cast(p1 as double) end as return_1d,
    case when p5 is null or p5 = 0 or close is null then null
         else cast((close - p5) as double) / cast(p5 as double) end as return_5d,
    case when p20 is null or p20 = 0 or close is null then null
         else cast((close - p20) as double) / cast(p20 as double) end as return_20d
  from base),
feat as (
  select *,
    case when return_1d > 0 then return_1d else 0.0 end as gain,
    case when return_1d < 0 then -return_1d else 0.0 end as loss,
    cast(sum(close) over w5 as double) / nullif(count(close) over w5, 0) as ma_5d,
    cast(sum(close) over w20 as double) / nullif(count(close) over w20, 0) as ma_20d,
    cast(sum(close) over w50 as double) / nullif(count(close) over w50, 0) as ma_50d,
    stddev_samp(return_1d) over w20 as volatility_20d,
    cast(volume as double) * count(volume) over w20 / nullif(cast(sum(volume) over w20 as double), 0)
      as volume_ratio_20d
  from ret
  window w5 as (partition by ticker order by bar_date asc nulls last rows between 4 preceding and current row),
         w20 as (partition by ticker order by bar_date asc nulls last rows between 19 preceding and current row),
         w50 as (partition by ticker order by bar_date asc nulls last rows between 49 preceding and current row)),
rs as (
  select *, avg(gain) over w14 as avg_gain_14d, avg(loss) over w14 as avg_loss_14d
  from feat
  window w14 as (partition by ticker order by bar_date asc nulls last rows between 13 preceding and current row))
select ticker, bar_date, close, volume, return_1d, return_5d, return_20d, ma_5d, ma_20d, ma_50d,
       volatility_20d, volume_ratio_20d,
       case when avg_loss_14d = 0 then 100.0
            else 100.0 - 100.0 / (1.0 + avg_gain_14d / avg_loss_14d) end as rsi_14,
       p1, p5, p20, gain, loss, avg_gain_14d, avg_loss_14d
from rs
"""


def features_sql(silver_sql: str) -> str:
    """Equivalent DuckDB SQL of every gold feature and helper column over a silver query."""
    return f"with silver as ({silver_sql}), all_features as ({_FEATURES_SQL.strip()})"


def _over_silver(select_list: str) -> str:
    from daybars.operators.silver import SILVER_DEDUP_SQL

    return f"{features_sql(SILVER_DEDUP_SQL)}\nselect {select_list} from all_features"


# Equivalent DuckDB SQL of each feature query, over a view named bar_loads.
LAGGED_CLOSES_SQL = _over_silver(
    "ticker, bar_date, close, p1 as prev_close_1d, p5 as prev_close_5d, p20 as prev_close_20d"
)
RETURNS_SQL = _over_silver("ticker, bar_date, return_1d, return_5d, return_20d")
MOVING_AVERAGES_SQL = _over_silver("ticker, bar_date, ma_5d, ma_20d, ma_50d")
VOLATILITY_SQL = _over_silver("ticker, bar_date, volatility_20d")
VOLUME_RATIO_SQL = _over_silver("ticker, bar_date, volume, volume_ratio_20d")
GAIN_LOSS_SQL = _over_silver("ticker, bar_date, gain, loss, avg_gain_14d, avg_loss_14d")
RSI_SQL = _over_silver("ticker, bar_date, rsi_14")
GOLD_FEATURES_SQL = _over_silver(", ".join(GOLD_COLUMNS))
