"""Captured replies of the daily-price provider: outcome per reply and per request day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybars.operators.payloads import DAILY, inspect_documents, keep_where

RETRYABLE_TRANSPORT = ("connect_error", "read_timeout")
RETRYABLE_OUTCOMES = ("rate_limited", "server_error")


def response_classify(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Outcome of each reply, first rule that applies.

    No status is a transport error; 429 is rate-limited; 5xx a server error; other 4xx a
    client error; a body that is not exactly one JSON value is malformed; a top-level
    ``Note`` or ``Information`` key is rate-limited even beside data; a body that is not a
    valid daily map is malformed; else ok. Only rate limits, server errors, connection
    errors and read timeouts may be retried.
    """
    keep = keep or []
    base = responses.select(
        *keep,
        "request_id",
        "ticker",
        "requested_on",
        "status_code",
        "transport_error",
        F.col("request_id").cast("string").alias("blob_path"),
        F.col("body").alias("content"),
    )
    inspected = inspect_documents(
        base, keep=[*keep, "request_id", "requested_on", "status_code", "transport_error"]
    )
    joined = inspected
    status = F.col("status_code")
    outcome = (
        F.when(status.isNull(), F.lit("transport_error"))
        .when(status == 429, F.lit("rate_limited"))
        .when(status.between(500, 599), F.lit("server_error"))
        .when(status.between(400, 499), F.lit("client_error"))
        .when(F.col("detect_reason") == "invalid_json", F.lit("malformed"))
        .when(F.col("notice"), F.lit("rate_limited"))
        .when((F.col("detected") != DAILY) | F.col("detected").isNull() | F.col("malformed"), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    retryable = F.col("outcome").isin(*RETRYABLE_OUTCOMES) | (
        (F.col("outcome") == "transport_error") & F.col("transport_error").isin(*RETRYABLE_TRANSPORT)
    )
    return (
        joined.withColumn("outcome", outcome)
        .withColumn("retryable", F.coalesce(retryable, F.lit(False)))
        .select(
            *keep,
            "request_id",
            "ticker",
            "requested_on",
            "outcome",
            "retryable",
            F.when(F.col("outcome") == "ok", F.col("last_refreshed")).alias("last_refreshed"),
            F.when(F.col("outcome") == "ok", F.size("bars")).cast("int").alias("n_bars"),
        )
    )


def final_attempts(responses: DataFrame) -> DataFrame:
    """The attempt that decides each (ticker, requested_on): latest received_at, then request_id."""
    w = Window.partitionBy("ticker", "requested_on").orderBy(
        F.col("received_at").desc_nulls_last(), F.col("request_id").desc_nulls_last()
    )
    return responses.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dated_path(last_refreshed, ticker) -> F.Column:
    """``YYYY/MM/DD/TICKER.json`` from the document's own last refreshed day."""
    return F.concat(F.date_format(last_refreshed, "yyyy/MM/dd/"), ticker, F.lit(".json"))


def ingest_outcomes(responses: DataFrame) -> DataFrame:
    """One outcome per (ticker, requested_on), decided by the final attempt.

    Keeps the final attempt's ``body`` and ``received_at`` for landing.
    """
    final = final_attempts(responses)
    classified = response_classify(final, keep=["body", "received_at"])
    ok = F.col("outcome") == "ok"
    return classified.select(
        "ticker",
        "requested_on",
        "request_id",
        ok.alias("ok"),
        "outcome",
        "last_refreshed",
        "n_bars",
        F.when(ok, dated_path(F.col("last_refreshed"), F.col("ticker"))).alias("blob_path"),
        F.when(ok, F.col("last_refreshed") < F.col("requested_on")).alias("stale"),
        "body",
        "received_at",
    )


INGEST_COLUMNS = [
    "ticker", "requested_on", "request_id", "ok", "outcome", "last_refreshed", "n_bars", "blob_path", "stale",
]


def files_to_land(outcomes: DataFrame) -> DataFrame:
    """One body per dated path: among ok rows sharing a path, the latest reply wins."""
    w = Window.partitionBy("blob_path").orderBy(
        F.col("received_at").desc_nulls_last(), F.col("request_id").desc_nulls_last()
    )
    return (
        outcomes.where(F.col("ok"))
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select(
            "blob_path",
            "ticker",
            "last_refreshed",
            "request_id",
            F.col("body").alias("content"),
        )
    )


def stale_series(outcomes: DataFrame) -> DataFrame:
    """Successful series refreshed before their run date, with how many days behind."""
    days_behind = F.datediff("requested_on", "last_refreshed").cast("int").alias("days_behind")
    return keep_where(outcomes, F.col("ok"), ["ticker", "requested_on", "last_refreshed", days_behind, "stale"])
