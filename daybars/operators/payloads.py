"""Raw price documents: listing, shape detection, validation and typed bars.

Two document shapes are read:

* daily map (``alpha_vantage``): ``"Meta Data"`` plus ``"Time Series (Daily)"``, an object
  keyed by ``yyyy-MM-dd`` whose entries hold ``"1. open"`` … ``"5. volume"`` as text;
* history array (``yahoo_finance``): ``source``, ``last_refreshed`` and ``bars``, an array
  of ``{date, open, high, low, close, volume}``.

Each document is decoded once into a VARIANT inside the JVM, checked field by field,
and accepted or rejected whole. Everything is narrow (no shuffle), so listing, parsing
and validation run as one stage per file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybars.functions import numbers
from daybars.functions.json_values import get, has_key, json_type, unwrap_json, utf8_text, wrapped_json

DAILY = "alpha_vantage"
HISTORY = "yahoo_finance"
DAILY_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
HISTORY_FIELDS = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]
MAX_TICKER_LENGTH = 10


def ticker_from_path(path: Column) -> Column:
    """Last path segment without one trailing ``.json``; nothing else is changed."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.json$", "")


def raw_scan(documents: DataFrame, prefix: str = "") -> DataFrame:
    """Stored documents whose path starts with ``prefix`` and ends with ``.json`` (exact case).

    Both tests are pushed to the Parquet scan as string predicates. Parsing is the costly
    step, so input that arrives in fewer partitions than the cluster has cores (one large
    row group, say) is spread round-robin first; large inputs keep their file splits.
    """
    path = F.col("blob_path")
    listed = documents.where(path.startswith(prefix) & path.endswith(".json")).select(
        "blob_path", "content"
    )
    return spread(listed)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when it has fewer partitions than cores."""
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the RDD API keep the input's own splits.
        return df
    return df.repartition(cores) if partitions < cores else df


# Equivalent DuckDB SQL over a view named price_documents.
RAW_SCAN_SQL = """
select blob_path, content from price_documents where suffix(blob_path, '.json')
"""
TICKER_FROM_PATH_SQL = """
select blob_path, regexp_replace(string_split(blob_path, '/')[-1], '\\.json$', '') as ticker
from price_documents where suffix(blob_path, '.json')
"""


def _elements(doc: Column, is_daily: Column) -> Column:
    """Bars as array<struct<pos, date_text, kind/text per field, volume_long>>."""

    def fields(value: Column, names: list[str]) -> list[Column]:
        out = []
        for name, target in zip(names, PRICES + ["volume"]):
            v = get(value, name)
            out += [json_type(v).alias(f"{target}_kind"), F.try_variant_get(v, "$", "string").alias(f"{target}_text")]
            if target == "volume":
                out.append(F.try_variant_get(v, "$", "bigint").alias("volume_long"))
        return out

    entries = F.map_entries(get(doc, "Time Series (Daily)", as_type="map<string,variant>"))
    daily = F.transform(
        entries,
        lambda e, i: F.struct(
            i.alias("pos"), e["key"].alias("date_text"), *fields(e["value"], DAILY_FIELDS)
        ),
    )
    history = F.transform(
        get(doc, "bars", as_type="array<variant>"),
        lambda x, i: F.struct(
            i.alias("pos"), get(x, "date", as_type="string").alias("date_text"), *fields(x, HISTORY_FIELDS)
        ),
    )
    return F.when(is_daily, daily).otherwise(history)


def _typed_bar(e: Column, is_daily: Column) -> Column:
    bar_date = numbers.iso_date(e["date_text"])
    parts = {p: numbers.price(e[f"{p}_kind"], e[f"{p}_text"]) for p in PRICES}
    vol = numbers.volume(e["volume_kind"], e["volume_text"], e["volume_long"], ~is_daily)
    bad = bar_date.isNull()
    big = F.lit(False)
    for value, is_bad, is_big in list(parts.values()) + [vol]:
        bad = bad | is_bad
        big = big | is_big
    return F.struct(
        e["pos"].alias("bar_pos"),
        e["date_text"].alias("date_text"),
        bar_date.alias("bar_date"),
        *[parts[p][0].alias(p) for p in PRICES],
        vol[0].alias("volume"),
        bad.alias("bad"),
        big.alias("too_big"),
    )


def inspect_documents(listing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per listed document with its shape, typed bars and acceptance.

    Columns: blob_path, ticker, detected (shape label or NULL), detect_reason, symbol,
    last_refreshed, bars, malformed, accepted, source, reason, detail, rows_sent, plus
    the ``keep`` columns of the input. ``reason`` is the first that applies of
    invalid_json, unknown_shape, malformed and storage. The ticker is the listing's own
    ``ticker`` column when present, else it comes from the path.
    """
    keep = keep or []
    ticker = F.col("ticker") if "ticker" in listing.columns else ticker_from_path(F.col("blob_path"))
    base = listing.select(
        *keep,
        "blob_path",
        ticker.alias("ticker"),
        wrapped_json(utf8_text(F.col("content"))).alias("_wrapped"),
    ).select(
        *keep, "blob_path", "ticker", unwrap_json(F.col("_wrapped")).alias("doc")
    ).select(
        "*",
        F.when(F.col("doc").isNull(), F.lit(None))
        .when(has_key(F.col("doc"), "Time Series (Daily)"), F.lit(DAILY))
        .when(get(F.col("doc"), "source", as_type="string") == F.lit(HISTORY), F.lit(HISTORY))
        .alias("detected"),
    )
    doc = F.col("doc")
    is_daily = F.col("detected") == DAILY
    lr_text = F.when(is_daily, get(doc, "Meta Data", "3. Last Refreshed", as_type="string")).otherwise(
        get(doc, "last_refreshed", as_type="string")
    )
    symbol = F.when(is_daily, get(doc, "Meta Data", "2. Symbol", as_type="string")).otherwise(
        F.col("ticker")
    )
    container_ok = F.when(
        is_daily, get(doc, "Time Series (Daily)", as_type="map<string,variant>").isNotNull()
    ).otherwise(get(doc, "bars", as_type="array<variant>").isNotNull())
    staged = base.select(
        *keep,
        "blob_path",
        "ticker",
        "detected",
        F.when(doc.isNull(), F.lit("invalid_json"))
        .when(F.col("detected").isNull(), F.lit("unknown_shape"))
        .alias("detect_reason"),
        symbol.alias("symbol"),
        lr_text.alias("lr_text"),
        numbers.iso_date(lr_text).alias("last_refreshed"),
        container_ok.alias("container_ok"),
        F.transform(_elements(doc, is_daily), lambda e: _typed_bar(e, is_daily)).alias("bars"),
        (has_key(doc, "Note") | has_key(doc, "Information")).alias("notice"),
    )
    first_bad = F.try_element_at(F.filter("bars", lambda b: b["bad"]), F.lit(1))
    first_big = F.try_element_at(F.filter("bars", lambda b: b["too_big"]), F.lit(1))
    long_ticker = F.char_length("ticker") > MAX_TICKER_LENGTH
    detail = (
        F.when(F.col("detect_reason") == "invalid_json", F.lit("content is not exactly one UTF-8 JSON value"))
        .when(F.col("detect_reason") == "unknown_shape", F.lit("neither a daily map nor a history array"))
        .when(F.col("symbol").isNull(), F.lit("missing symbol"))
        .when(F.col("lr_text").isNull(), F.lit("missing last refreshed date"))
        .when(F.col("last_refreshed").isNull(), F.concat(F.lit("bad last refreshed date: "), F.col("lr_text")))
        .when(~F.col("container_ok"), F.lit("missing or malformed bar collection"))
        .when(first_bad.isNotNull(), F.concat(F.lit("bad bar at position "), first_bad["bar_pos"].cast("string"),
                                              F.lit(", date "), F.coalesce(first_bad["date_text"], F.lit("?"))))
        .when(long_ticker, F.lit("ticker longer than 10 characters"))
        .when(first_big.isNotNull(), F.concat(F.lit("value out of storable range at position "),
                                              first_big["bar_pos"].cast("string")))
    )
    malformed = (
        F.col("symbol").isNull()
        | F.col("last_refreshed").isNull()
        | ~F.col("container_ok")
        | first_bad.isNotNull()
    )
    storage = long_ticker | first_big.isNotNull()
    reason = F.coalesce(
        F.col("detect_reason"),
        F.when(malformed, F.lit("malformed")),
        F.when(storage, F.lit("storage")),
    )
    return staged.select(
        *keep,
        "blob_path",
        "ticker",
        "detected",
        "detect_reason",
        "symbol",
        "last_refreshed",
        "bars",
        (F.col("detect_reason").isNull() & malformed).alias("malformed"),
        "notice",
        reason.isNull().alias("accepted"),
        F.when(reason.isNull(), F.col("detected")).alias("source"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), detail).alias("detail"),
        F.when(reason.isNull(), F.size("bars")).otherwise(F.lit(0)).cast("int").alias("rows_sent"),
    )


def payload_detect_source(inspected: DataFrame) -> DataFrame:
    return inspected.select(
        "blob_path", F.col("detected").alias("source"), F.col("detect_reason").alias("reason")
    )


def payload_quarantine(inspected: DataFrame) -> DataFrame:
    return inspected.select("blob_path", "ticker", "accepted", "source", "reason", "rows_sent")


def keep_where(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``, without a Filter node.

    Catalyst pushes a filter below the projection that computes its inputs and inlines
    them there, which would decode every document a second time just to test it; a
    generator over a zero- or one-element array keeps the decode single.
    """
    packed = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.explode(F.when(condition, F.array(packed))).alias("_row")).select("_row.*")


def rejected_documents(inspected: DataFrame) -> DataFrame:
    """Rejected documents kept apart with their reason and a readable detail."""
    return keep_where(inspected, ~F.col("accepted"), ["blob_path", "ticker", "reason", "detail"])


def accepted_bars(inspected: DataFrame, source: str | None = None) -> DataFrame:
    """One row per bar of every accepted document (of one shape when ``source`` is given).

    Rejected documents explode an empty array rather than being filtered out: a filter
    on acceptance would be pushed below the parse and evaluate it a second time.
    """
    keep = F.col("accepted") if source is None else F.col("accepted") & (F.col("source") == source)
    return inspected.select(
        "blob_path", "ticker", "symbol", "source", "last_refreshed",
        F.explode(F.when(keep, F.col("bars"))).alias("b"),
    ).select(
        "blob_path",
        "ticker",
        "symbol",
        "source",
        "last_refreshed",
        F.col("b.bar_pos").cast("int").alias("bar_pos"),
        F.col("b.bar_date").alias("bar_date"),
        *[F.col(f"b.{p}").alias(p) for p in PRICES],
        F.col("b.volume").alias("volume"),
    )


def parse_daily_map(inspected: DataFrame) -> DataFrame:
    return accepted_bars(inspected, DAILY).select(
        "blob_path", "ticker", "symbol", "last_refreshed", "bar_date", *PRICES, "volume"
    )


def parse_history_array(inspected: DataFrame) -> DataFrame:
    return accepted_bars(inspected, HISTORY).select(
        "blob_path", "ticker", "last_refreshed", "bar_pos", "bar_date", *PRICES, "volume"
    )


def series_assemble(inspected: DataFrame) -> DataFrame:
    """One nested series per accepted document, bars newest first (document order on ties)."""

    def newest_first(left: Column, right: Column) -> Column:
        return (
            F.when(left["bar_date"] > right["bar_date"], F.lit(-1))
            .when(left["bar_date"] < right["bar_date"], F.lit(1))
            .when(left["bar_pos"] < right["bar_pos"], F.lit(-1))
            .when(left["bar_pos"] > right["bar_pos"], F.lit(1))
            .otherwise(F.lit(0))
        )

    bars = F.transform(
        F.array_sort("bars", newest_first),
        lambda b: F.struct(
            b["bar_date"].alias("bar_date"), *[b[p].alias(p) for p in PRICES], b["volume"].alias("volume")
        ),
    )
    return keep_where(
        inspected, F.col("accepted"), ["blob_path", "ticker", "symbol", "last_refreshed", bars.alias("bars")]
    )
