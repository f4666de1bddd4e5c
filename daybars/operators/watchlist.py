"""State of every watched ticker: how far its bars reach and how its last requests went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybars.operators.history import backfill_outcomes
from daybars.operators.responses import ingest_outcomes
from daybars.operators.silver import silver_dedup


def watchlist_status(watchlist: DataFrame, loads: DataFrame, responses: DataFrame, history: DataFrame) -> DataFrame:
    """One row per watchlist row, with NULLs where a ticker has no bars, requests or backfill.

    Every input is reduced to one row per ticker before it is joined. Only the replies of a
    ticker's last run date are decoded.
    """
    bars = silver_dedup(loads).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("bar_date").alias("first_bar"),
        F.max("bar_date").alias("last_bar"),
        F.max_by("close", "bar_date").alias("last_close"),
    )
    newest = loads.agg(F.max("bar_date").alias("newest"))
    last_day = responses.groupBy("ticker").agg(F.max("requested_on").alias("requested_on"))
    requests = ingest_outcomes(responses.join(last_day, ["ticker", "requested_on"], "left_semi"))
    requests = requests.select("ticker", F.col("requested_on").alias("last_requested_on"), F.col("outcome").alias("last_outcome"))
    backfills = backfill_outcomes(watchlist, history).select("ticker", F.coalesce("error_type", F.lit("ok")).alias("backfill"))
    joined = watchlist.select("ticker", "provider", "active")
    for side in (bars, requests, backfills):
        joined = joined.join(side, "ticker", "left")
    return joined.crossJoin(F.broadcast(newest)).select(
        "ticker",
        "provider",
        "active",
        F.coalesce("n_bars", F.lit(0)).alias("n_bars"),
        "first_bar",
        "last_bar",
        "last_close",
        F.datediff("newest", "last_bar").alias("days_behind"),
        "last_requested_on",
        "last_outcome",
        "backfill",
    )
