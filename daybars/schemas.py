"""Declared schemas of the stored tables and the document shapes.

JSON is never inferred: the daily map is keyed by date, so inference would make one
column per date.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)

BAR_COLUMNS = ["ticker", "bar_date", "open", "high", "low", "close", "volume"]
BRONZE_COLUMNS = BAR_COLUMNS + ["source", "loaded_at"]

BRONZE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRICE_DOCUMENTS = T.StructType(
    [
        T.StructField("blob_path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

PRICE_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("requested_on", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("transport_error", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("output_size", T.StringType()),
    ]
)

BAR_STRUCT = T.StructType(
    [
        T.StructField("bar_date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
    ]
)

FEATURES = [
    "return_1d",
    "return_5d",
    "return_20d",
    "ma_5d",
    "ma_20d",
    "ma_50d",
    "volatility_20d",
    "volume_ratio_20d",
    "rsi_14",
]

GOLD_COLUMNS = ["ticker", "bar_date", "close", "volume"] + FEATURES

GOLD = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_date", T.DateType()),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
    ]
)

BRONZE_WITH_PATHS = T.StructType(
    [f for f in BRONZE.fields if f.name != "loaded_at"]
    + [
        T.StructField("blob_path", T.StringType()),
        T.StructField("bar_pos", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

INGEST_STATE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("requested_on", T.DateType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("last_refreshed", T.DateType()),
        T.StructField("n_bars", T.IntegerType()),
        T.StructField("blob_path", T.StringType()),
        T.StructField("stale", T.BooleanType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LANDED = T.StructType(
    [
        T.StructField("blob_path", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("last_refreshed", T.DateType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("content_length", T.LongType()),
    ]
)
