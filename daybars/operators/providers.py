"""Comparison of the two providers' bars of the same ticker and day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybars.operators.payloads import DAILY, HISTORY
from daybars.operators.silver import WINNER_ORDER, silver_cast

TOLERANCE = Decimal("0.001")


def provider_reconcile(loads: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Per ticker: days with both providers' bars or only one, and how far the closes lie apart.

    Each provider's version of a day is chosen as in silver, from its own loads alone. A difference
    is relative to the daily provider's close. Days where a close is missing or that close is 0
    have none. The tolerance is compared without dividing, so it holds exactly. Loads are reduced
    per day before anything is shuffled by ticker.
    """

    def close(source: str):
        version = F.when(F.col("source") == source, F.struct(*WINNER_ORDER))
        return F.max_by(F.struct("close"), version).alias(source)

    days = silver_cast(loads).where(F.col("source").isin(DAILY, HISTORY)).groupBy("ticker", "bar_date").agg(close(DAILY), close(HISTORY))
    both = F.col(DAILY).isNotNull() & F.col(HISTORY).isNotNull()
    apart, size = F.abs(F.col(f"{HISTORY}.close") - F.col(f"{DAILY}.close")), F.abs(f"{DAILY}.close")
    return days.groupBy("ticker").agg(
        F.count_if(both).alias("n_both"),
        F.count_if(F.col(HISTORY).isNull()).alias("n_alpha_only"),
        F.count_if(F.col(DAILY).isNull()).alias("n_yahoo_only"),
        F.count_if((size > 0) & (apart > size * F.lit(tolerance))).alias("n_differ"),
        F.max(F.try_divide(apart, size)).cast("double").alias("max_difference"),
    )


# Equivalent DuckDB SQL over a view named bar_loads.
PROVIDER_RECONCILE_SQL = """
with versions as (
  select ticker, bar_date, source, close, row_number() over (
      partition by ticker, bar_date, source
      order by loaded_at desc nulls last, close desc nulls last, high desc nulls last,
               low desc nulls last, open desc nulls last, volume desc nulls last) as rn
  from bar_loads),
alpha as (select * from versions where rn = 1 and source = 'alpha_vantage'),
yahoo as (select * from versions where rn = 1 and source = 'yahoo_finance'),
days as (
  select coalesce(a.ticker, y.ticker) as ticker, a.ticker is not null as has_alpha, y.ticker is not null as has_yahoo,
         case when a.close <> 0 then cast(abs(y.close - a.close) as double) / cast(abs(a.close) as double) end as difference
  from alpha a full join yahoo y on a.ticker = y.ticker and a.bar_date = y.bar_date)
select ticker, count_if(has_alpha and has_yahoo)::bigint as n_both, count_if(not has_yahoo)::bigint as n_alpha_only,
       count_if(not has_alpha)::bigint as n_yahoo_only, count_if(difference > 0.001)::bigint as n_differ,
       max(difference) as max_difference
from days group by ticker
"""
