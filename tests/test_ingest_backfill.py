import datetime as dt
import json
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from daybars.operators import history, payloads, responses
from daybars.plans.backfill import history_to_bronze, run_backfill
from daybars.plans.ingest import run_ingest
from daybars.schemas import PRICE_RESPONSES


def body(last="2026-04-30", extra=None):
    doc = {"Meta Data": {"2. Symbol": "MSFT", "3. Last Refreshed": last},
           "Time Series (Daily)": {"2026-04-30": {"1. open": "1", "2. high": "2", "3. low": "0.5",
                                                  "4. close": "1.5", "5. volume": "10"},
                                   "2026-04-29": {"1. open": "1", "2. high": "2", "3. low": "0.5",
                                                  "4. close": "1.5", "5. volume": "10"}}}
    doc.update(extra or {})
    return json.dumps(doc, indent=4).encode()


def reply(rid, ticker, status, content, attempt=1, transport=None, day=dt.date(2026, 5, 3), minute=0):
    return (rid, ticker, day, attempt, dt.datetime(2026, 5, 3, 6, minute), status, transport, content, "compact")


def test_reply_classification_order(spark):
    rows = [
        reply(1, "OK", 200, body()),
        reply(2, "RL", 429, b"Too Many Requests"),
        reply(3, "NOTE", 200, json.dumps({"Note": "limit"}).encode()),
        reply(4, "INFO", 200, body(extra={"Information": "x"})),
        reply(5, "AUTH", 401, b"denied"),
        reply(6, "SRV", 500, b"oops"),
        reply(7, "JUNK", 200, b"<html>"),
        reply(8, "TIMEOUT", None, None, transport="read_timeout"),
        reply(9, "CONN", None, None, transport="connect_timeout"),
        reply(10, "HIST", 200, json.dumps({"source": "yahoo_finance", "last_refreshed": "2026-01-01", "bars": []}).encode()),
    ]
    out = {r.ticker: (r.outcome, r.retryable) for r in responses.response_classify(spark.createDataFrame(rows, PRICE_RESPONSES)).collect()}
    assert out == {
        "OK": ("ok", False), "RL": ("rate_limited", True), "NOTE": ("rate_limited", True),
        "INFO": ("rate_limited", True), "AUTH": ("client_error", False), "SRV": ("server_error", True),
        "JUNK": ("malformed", False), "TIMEOUT": ("transport_error", True), "CONN": ("transport_error", False),
        "HIST": ("malformed", False),
    }


def test_final_attempt_decides_and_ok_bodies_land_byte_for_byte(spark, scratch):
    good = body()
    rows = [
        reply(1, "MSFT", 429, b"limit", attempt=1, minute=0),
        reply(2, "MSFT", 200, good, attempt=2, minute=1),
        reply(3, "AAPL", 500, b"x", attempt=1, minute=0),
        reply(4, "GOOGL", 200, body(last="2026-05-03"), attempt=1, minute=0),
    ]
    result = run_ingest(spark, spark.createDataFrame(rows, PRICE_RESPONSES), f"{scratch}/store", f"{scratch}/t")
    out = {r.ticker: r for r in result.outcomes.collect()}
    assert out["MSFT"].ok and out["MSFT"].blob_path == "2026/04/30/MSFT.json" and out["MSFT"].stale
    assert out["MSFT"].n_bars == 2 and out["MSFT"].request_id == 2
    assert not out["AAPL"].ok and out["AAPL"].blob_path is None
    assert out["GOOGL"].stale is False
    with open(f"{scratch}/store/2026/04/30/MSFT.json", "rb") as f:
        assert f.read() == good
    assert not os.path.exists(f"{scratch}/store/2026/05/03/AAPL.json")
    summary = result.summary.first()
    assert (summary.n_items, summary.n_ok, summary.n_failed, summary.n_stale) == (3, 2, 1, 1)
    assert summary.failures == {"server_error": 1} and summary.any_failed


def _history_rows(spark):
    rows = [
        ("KLMN", dt.datetime(2025, 11, 12), 2.5, 3.0, 2.25, 2.75, 10, 0.0, 0.0),
        ("KLMN", dt.datetime(2025, 11, 14), 2.75, 4.0, 2.5, 3.5, 30, 0.0, 0.0),
        ("KLMN", dt.datetime(2025, 11, 13, 5), 0.0009999999776482583, 12345678.0, 0.5, 41.44679946899414, 20, 0.0, 0.0),
        ("BADT", dt.datetime(2025, 11, 13), float("nan"), 1.0, 1.0, 1.0, 1, 0.0, 0.0),
    ]
    hist = spark.createDataFrame(
        rows, "ticker string, ts timestamp_ntz, open double, high double, low double, close double, "
              "volume bigint, dividends double, stock_splits double")
    watch = spark.createDataFrame(
        [("KLMN", "history"), ("BADT", "both"), ("NONE", "history"), ("DAILY", "daily")],
        "ticker string, provider string")
    return watch, hist


def test_backfill_outcomes_and_document_round_trip(spark, scratch):
    watch, hist = _history_rows(spark)
    result = run_backfill(spark, watch, hist, f"{scratch}/store", f"{scratch}/t")
    out = {r.ticker: (r.ok, r.error_type, r.n_bars, r.last_refreshed) for r in result.outcomes.collect()}
    assert out == {"KLMN": (True, None, 3, dt.date(2025, 11, 14)), "BADT": (False, "bad_row", None, None),
                   "NONE": (False, "empty_history", None, None)}
    with open(f"{scratch}/store/historical/KLMN.json", "rb") as f:
        content = f.read()
    doc = json.loads(content)
    assert doc["last_refreshed"] == "2025-11-14" and [b["date"] for b in doc["bars"]] == ["2025-11-12", "2025-11-13", "2025-11-14"]
    assert doc["bars"][1]["close"] == "41.44679946899414"
    assert doc["bars"][1]["open"] == "0.0009999999776482583" and doc["bars"][1]["high"] == "12345678.0"
    parsed = payloads.parse_history_array(payloads.inspect_documents(
        spark.createDataFrame([("historical/KLMN.json", content)], "blob_path string, content binary")))
    normalized = history.history_normalize(hist, result.outcomes)
    assert sorted(parsed.select("bar_date", "open", "high", "low", "close", "volume").collect()) == sorted(
        normalized.select("bar_date", "open", "high", "low", "close", "volume").collect())
    series = payloads.series_assemble(payloads.inspect_documents(
        spark.createDataFrame([("historical/KLMN.json", content)], "blob_path string, content binary"))).first()
    assert [b.bar_date.day for b in series.bars] == [14, 13, 12]
    assert normalized.where(F.col("bar_date") == dt.date(2025, 11, 13)).first().close == D("41.446799")


def test_tickers_with_dots_and_underscores_reach_bronze(spark, scratch):
    names = ["AB", "CD.", "_EF", "A..B"]
    _, hist = _history_rows(spark)
    one = hist.where("ticker = 'KLMN'").drop("ticker")
    hist = spark.createDataFrame([(n,) for n in names], "ticker string").crossJoin(one).select(*hist.columns)
    watch = spark.createDataFrame([(n, "history") for n in names], "ticker string, provider string")
    _, load = history_to_bronze(spark, watch, hist, f"{scratch}/store", f"{scratch}/t", dt.datetime(2026, 1, 1))
    assert {r.ticker: r["count"] for r in load.bronze.groupBy("ticker").count().collect()} == dict.fromkeys(names, 3)
    assert all(os.path.exists(f"{scratch}/store/historical/{n}.json") for n in names)
