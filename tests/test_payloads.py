import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest

from daybars.operators import payloads
from tests.doc_model import inspect as model_inspect

SCHEMA = "blob_path string, content binary"


def daily(symbol="QRST", last="2025-11-14", bars=None, extra=None):
    bars = bars if bars is not None else {
        "2025-11-14": ["7", "+7.25", ".875", "7.", "0"],  # every accepted spelling of a price
        "2025-11-13": ["6.5", "7.5", "6.25", "6.75", "12"],
    }
    series = {d: dict(zip(["1. open", "2. high", "3. low", "4. close", "5. volume"], v)) for d, v in bars.items()}
    doc = {"Meta Data": {"1. Information": "made up", "2. Symbol": symbol, "3. Last Refreshed": last,
                         "4. Output Size": "Compact", "5. Time Zone": "US/Eastern"},
           "Time Series (Daily)": series}
    doc.update(extra or {})
    return json.dumps(doc, indent=4).encode()


def history(ticker="KLMN", last="2025-11-14", bars=None):
    bars = bars if bars is not None else [
        {"date": "2025-11-14", "open": "3.5", "high": "4", "low": "3.25", "close": "3.999999", "volume": 12}]
    return json.dumps({"source": "yahoo_finance", "ticker": ticker, "period": "max",
                       "last_refreshed": last, "bars": bars}, indent=2).encode()


CASES = {
    "2025/11/14/QRST.json": (daily(), None, 2),
    "2025/11/14/KLMN.json": (history(), None, 1),
    "2026/01/01/BAD.json": (b"{not json", "invalid_json", 0),
    "2026/01/01/EMPTY.json": (b"", "invalid_json", 0),
    "2026/01/01/TRAIL.json": (daily() + b" {}", "invalid_json", 0),
    "2026/01/01/UTF.json": (b'{"a": "\xff"}', "invalid_json", 0),
    "2026/01/01/SHAPE.json": (b'{"Error Message": "Invalid"}', "unknown_shape", 0),
    "2026/01/01/ARR.json": (b"[]", "unknown_shape", 0),
    "2026/01/01/META.json": (json.dumps({"Meta Data": {}, "Time Series (Daily)": {}}).encode(), "malformed", 0),
    "historical/NOLR.json": (json.dumps({"source": "yahoo_finance", "bars": []}).encode(), "malformed", 0),
    "2026/01/01/ABC.json": (daily(bars={"2026-01-01": ["1", "2", "0.5", "abc", "10"],
                                        "2026-01-02": ["1", "2", "0.5", "1.5", "10"]}), "malformed", 0),
    "2026/01/01/NANC.json": (daily(bars={"2026-01-01": ["1", "2", "0.5", "nan", "10"]}), "malformed", 0),
    "2026/01/01/ELEVENCHARS.json": (daily(), "storage", 0),
    "2026/01/01/HUGE.json": (daily(bars={"2026-01-01": ["1", "1000000000000", "0.5", "1", "10"]}), "storage", 0),
    "2026/01/01/VOLT.json": (daily(bars={"2026-01-01": ["1", "2", "0.5", "1", "1.5"]}), "malformed", 0),
    "2026/01/01/VOLD.json": (daily(bars={"2026-01-01": ["1", "2", "0.5", "1", 12]}), "malformed", 0),
    "2026/01/01/LINE.json": (daily(bars={"2026-01-01": ["1\n", "2", "0.5", "1", "10"]}), "malformed", 0),
    "historical/VOLN.json": (history(bars=[{"date": "2026-01-01", "open": "1", "high": "2", "low": "0.5",
                                            "close": "1", "volume": 1.5}]), None, 1),
    "historical/EMPTYBARS.json": (history(bars=[]), None, 0),
    "historical/TWICE.json": (history(bars=[
        {"date": "2026-01-01", "open": "1", "high": "2", "low": "0.5", "close": "1", "volume": 1},
        {"date": "2026-01-01", "open": "1", "high": "2", "low": "0.5", "close": "7", "volume": 1}]), None, 2),
    "2026/01/01/ROUND.json": (daily(bars={"2026-01-01": ["1.0000005", "2", "0.5", "1", "10"]}), None, 1),
    "2026/01/01/INFO.json": (daily(extra={"Information": "rate note"}), None, 2),
    "2026/01/01/qrst.json": (daily(symbol="QRST"), None, 2),
}


@pytest.fixture(scope="module")
def inspected(spark):
    rows = [(p, c) for p, (c, _, _) in CASES.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    return payloads.inspect_documents(payloads.raw_scan(docs)).cache()


def test_each_case_gets_its_reason(inspected):
    got = {r.blob_path: (r.reason, r.rows_sent, r.accepted) for r in inspected.collect()}
    for path, (_, reason, rows_sent) in CASES.items():
        assert got[path] == (reason, rows_sent, reason is None), path


def test_rejected_documents_have_readable_details(inspected):
    rejected = payloads.rejected_documents(inspected).collect()
    assert rejected and all(r.detail for r in rejected)


def test_values_are_rounded_half_away_from_zero_and_coerced(inspected):
    bars = {(r.blob_path, r.bar_pos): r for r in payloads.accepted_bars(inspected).collect()}
    assert bars[("2026/01/01/ROUND.json", 0)].open == D("1.000001")
    assert bars[("historical/VOLN.json", 0)].volume == 1
    assert bars[("2025/11/14/KLMN.json", 0)].close == D("3.999999")


def test_symbol_from_payload_but_ticker_from_path(inspected):
    rows = payloads.parse_daily_map(inspected).where("blob_path = '2026/01/01/qrst.json'").collect()
    assert {r.ticker for r in rows} == {"qrst"} and {r.symbol for r in rows} == {"QRST"}


def test_series_newest_first(inspected):
    row = payloads.series_assemble(inspected).where("blob_path = '2025/11/14/QRST.json'").first()
    assert [b.bar_date for b in row.bars] == [dt.date(2025, 11, 14), dt.date(2025, 11, 13)]
    empty = payloads.series_assemble(inspected).where("blob_path = 'historical/EMPTYBARS.json'").first()
    assert empty.bars == []


def test_listing_keeps_exact_suffix_and_prefix(spark):
    paths = ["a/X.json", "a/X.JSON", "a/X.json.tmp", "a/X.parquet", "a/_U.json", "b/E.json", "notes/x.txt"]
    docs = spark.createDataFrame([(p, b"") for p in paths], SCHEMA)
    assert sorted(r.blob_path for r in payloads.raw_scan(docs).collect()) == ["a/X.json", "a/_U.json", "b/E.json"]
    assert [r.blob_path for r in payloads.raw_scan(docs, "b/").collect()] == ["b/E.json"]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_stored_documents_match_the_plain_python_rules(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "price_documents.parquet"))
    listing = payloads.raw_scan(docs)
    inspected = payloads.inspect_documents(listing).cache()
    got = {r.blob_path: (r.ticker, r.reason, r.source) for r in inspected.collect()}
    bars = {}
    for r in payloads.accepted_bars(inspected).collect():
        bars.setdefault(r.blob_path, []).append((r.bar_date, r.open, r.high, r.low, r.close, r.volume))
    for row in listing.collect():
        ticker, reason, source, want = model_inspect(row.blob_path, row.content)
        assert got[row.blob_path] == (ticker, reason, source), row.blob_path
        if reason is None:
            assert sorted(bars.get(row.blob_path, [])) == sorted(b[1:] for b in want), row.blob_path
