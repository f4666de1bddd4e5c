"""Bars with impossible prices or one-day spikes, told from the sound ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybars.operators.features import with_features
from daybars.operators.silver import SILVER_DEDUP_SQL
from daybars.schemas import BRONZE_COLUMNS

SPIKE_VOLATILITIES = 5.0


def with_faults(silver: DataFrame, spike_volatilities: float = SPIKE_VOLATILITIES) -> DataFrame:
    """Silver bars with ``faults``, an array of 'price', 'range' and 'spike' in this order.

    'price': a price is 0 or less. 'range': the high is below the low, or the open or close lies
    outside them. 'spike': the close moves by more than ``spike_volatilities`` times the volatility
    up to the row before, and the next close is back at least half of the way. Missing values show
    no fault. Every bar is judged beside all of its neighbours, faulty ones included.
    """
    order = Window.partitionBy("ticker").orderBy(F.col("bar_date").asc_nulls_last())
    before, after = F.lag("close").over(order), F.lead("close").over(order)
    usual = F.lag("volatility_20d").over(order)
    low, high = F.col("low"), F.col("high")
    faults = {
        "price": F.least("open", "high", "low", "close") <= 0,
        "range": (high < low) | (F.col("open") > high) | (F.col("open") < low) | (F.col("close") > high) | (F.col("close") < low),
        "spike": (usual > 0)
        & (F.abs("return_1d") > F.lit(spike_volatilities) * usual)
        & (F.abs(after - before) * 2 <= F.abs(F.col("close") - before)),
    }
    found = F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in faults.items())))
    return with_features(silver).select(*BRONZE_COLUMNS, found.alias("faults"))


# Equivalent DuckDB SQL for the faulty bars, over a view named bar_loads.
FAULTY_BARS_SQL = f"""
with silver as ({SILVER_DEDUP_SQL}),
moves as (
  select *, lag(close) over w as before, lead(close) over w as after,
         cast(close - lag(close) over w as double) / nullif(cast(lag(close) over w as double), 0) as move
  from silver window w as (partition by ticker order by bar_date nulls last)),
spreads as (
  select *, stddev_samp(move) over (partition by ticker order by bar_date nulls last
                                    rows between 19 preceding and current row) as spread
  from moves),
judged as (
  select *, lag(spread) over (partition by ticker order by bar_date nulls last) as usual from spreads),
listed as (
  select ticker, bar_date, open, high, low, close, volume, source, loaded_at,
         list_filter([
           case when open <= 0 or high <= 0 or low <= 0 or close <= 0 then 'price' end,
           case when high < low or greatest(open, close) > high or least(open, close) < low then 'range' end,
           case when usual > 0 and abs(move) > 5 * usual and 2 * abs(after - before) <= abs(close - before) then 'spike' end
         ], lambda fault: fault is not null) as faults
  from judged)
select * from listed where len(faults) > 0
"""
