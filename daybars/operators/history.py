"""History-provider frames: validation per ticker, dated decimal bars, history documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybars.schemas import PRICE

PRICE_COLUMNS = ["open", "high", "low", "close"]
HISTORY_PROVIDERS = ("history", "both")


def shortest_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the double, in plain (non-exponent) form."""
    text = x.cast("string")
    # Exponent form is d.dddE±n; moving the point in the text keeps every digit.
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(text, "^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
    fraction = F.substr(padded, power + 2, F.length(padded))
    large = F.concat(sign, F.substr(padded, F.lit(1), power + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.when(text.contains("E"), F.when(power < 0, small).otherwise(large)).otherwise(text)


def _bad_row(rows: DataFrame) -> Column:
    bad = F.col("volume").isNull()
    for c in PRICE_COLUMNS:
        bad = bad | F.col(c).isNull() | F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))
    return bad


def requested_tickers(watchlist: DataFrame) -> DataFrame:
    """Tickers asked of the history provider."""
    return watchlist.where(F.col("provider").isin(*HISTORY_PROVIDERS)).select("ticker").distinct()


def backfill_outcomes(watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """One row per requested ticker: ok, or empty_history / bad_row, with bar count and last day.

    History rows are reduced per ticker before the join, so the join moves one row per
    ticker; the ticker text is matched exactly.
    """
    per_ticker = history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(_bad_row(history)).alias("any_bad"),
        F.max(F.to_date("ts")).alias("last_day"),
    )
    joined = requested_tickers(watchlist).join(per_ticker, "ticker", "left")
    error = F.when(F.col("n_rows").isNull(), F.lit("empty_history")).when(
        F.col("any_bad"), F.lit("bad_row")
    )
    ok = error.isNull()
    return joined.select(
        "ticker",
        ok.alias("ok"),
        error.alias("error_type"),
        F.when(ok, F.col("n_rows")).cast("bigint").alias("n_bars"),
        F.when(ok, F.col("last_day")).alias("last_refreshed"),
        F.when(ok, F.concat(F.lit("historical/"), F.col("ticker"), F.lit(".json"))).alias("blob_path"),
    )


def ok_history(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    """History rows of the tickers whose backfill succeeded (a semi-join on one row per ticker)."""
    return history.join(outcomes.where(F.col("ok")).select("ticker"), "ticker", "left_semi")


def history_normalize(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Dated decimal bars of the tickers whose backfill succeeded; repeated rows kept.

    The bar date is the timestamp's own calendar date (no zone shift). A double becomes
    a decimal through its shortest text, rounded half away from zero to 6 places, which
    is what Spark's double-to-decimal cast does.
    """
    return ok_history(history, outcomes).select(
        "ticker",
        F.to_date("ts").alias("bar_date"),
        *[F.col(c).try_cast(PRICE).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
    )


def history_envelope(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One history-array document per successful ticker: bars by ascending date, prices as text.

    A ticker's rows are at most a few per trading day, so the gathered array is bounded
    by the length of its listing, not by the size of the table.
    """
    rows = ok_history(history, outcomes)
    bar = F.struct(
        F.to_date("ts").alias("_d"),
        F.col("ts").alias("_t"),
        F.date_format(F.to_date("ts"), "yyyy-MM-dd").alias("date"),
        *[shortest_text(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
    )
    grouped = rows.groupBy("ticker").agg(
        F.max(F.to_date("ts")).alias("last_refreshed"),
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
        F.sort_array(F.collect_list(bar)).alias("_bars"),
    )
    bars = F.transform(
        "_bars",
        lambda b: F.struct(
            b["date"].alias("date"), *[b[c].alias(c) for c in PRICE_COLUMNS], b["volume"].alias("volume")
        ),
    )
    document = F.to_json(
        F.struct(
            F.lit("yahoo_finance").alias("source"),
            F.col("ticker").alias("ticker"),
            F.lit("max").alias("period"),
            F.date_format("last_refreshed", "yyyy-MM-dd").alias("last_refreshed"),
            bars.alias("bars"),
        )
    )
    return grouped.select("ticker", "last_refreshed", "n_bars", document.alias("document"))


# Equivalent DuckDB SQL over views named watchlist and history_rows.
_BACKFILL_CTE = """
with requested as (select distinct ticker from watchlist where provider in ('history', 'both')),
per_ticker as (
  select ticker, count(*) as n_rows, max(cast(ts as date)) as last_day,
         bool_or(volume is null
                 or coalesce(not isfinite(open), true) or coalesce(not isfinite(high), true)
                 or coalesce(not isfinite(low), true) or coalesce(not isfinite(close), true))
           as any_bad
  from history_rows group by ticker),
outcomes as (
  select r.ticker, p.n_rows is not null and not p.any_bad as ok,
         case when p.n_rows is null then 'empty_history' when p.any_bad then 'bad_row' end as error_type,
         case when p.n_rows is not null and not p.any_bad then cast(p.n_rows as bigint) end as n_bars,
         case when p.n_rows is not null and not p.any_bad then p.last_day end as last_refreshed,
         case when p.n_rows is not null and not p.any_bad then 'historical/' || r.ticker || '.json' end as blob_path
  from requested r left join per_ticker p on p.ticker = r.ticker)
"""

JOB_BACKFILL_SQL = _BACKFILL_CTE + "select * from outcomes"

HISTORY_NORMALIZE_SQL = _BACKFILL_CTE + """
select h.ticker, cast(h.ts as date) as bar_date,
       cast(cast(h.open as varchar) as decimal(18,6)) as open,
       cast(cast(h.high as varchar) as decimal(18,6)) as high,
       cast(cast(h.low as varchar) as decimal(18,6)) as low,
       cast(cast(h.close as varchar) as decimal(18,6)) as close,
       cast(h.volume as bigint) as volume
from history_rows h join outcomes o on o.ticker = h.ticker and o.ok
"""

BACKFILL_RUN_SUMMARY_SQL = _BACKFILL_CTE + """
select cast(count(*) as bigint) as n_items, cast(count_if(ok) as bigint) as n_ok,
       cast(count_if(not ok) as bigint) as n_failed, count_if(not ok) > 0 as any_failed,
       coalesce((select map(list(error_type order by error_type), list(n order by error_type))
                 from (select error_type, cast(count(*) as bigint) as n from outcomes
                       where not ok group by error_type)), map()) as failures
from outcomes
"""
