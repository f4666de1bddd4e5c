"""Provider comparison, watchlist status and backtest against hand-computed values on made-up rows."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from daybars.operators.providers import provider_reconcile
from daybars.operators.watchlist import watchlist_status
from daybars.schemas import BRONZE, PRICE_RESPONSES

DAYS = [dt.date(2026, 5, k) for k in range(1, 7)]
AT = dt.datetime(2026, 6, 1)


def load(ticker, day, close, source, hours=0):
    return ticker, day, D(1), D(1), D(1), None if close is None else D(close), 1, source, AT + dt.timedelta(hours=hours)


def test_providers(spark):
    rows = [
        load("A", DAYS[0], "100", "alpha_vantage"), load("A", DAYS[0], "100.1", "yahoo_finance"),  # exactly the tolerance
        load("A", DAYS[1], "100", "alpha_vantage"), load("A", DAYS[1], "100.100001", "yahoo_finance"),
        load("A", DAYS[2], "0", "alpha_vantage"), load("A", DAYS[2], "5", "yahoo_finance"),
        load("A", DAYS[3], "90", "alpha_vantage"), load("A", DAYS[3], "100", "alpha_vantage", 1), load("A", DAYS[3], "100", "yahoo_finance"),
        load("A", DAYS[4], None, "alpha_vantage"), load("A", DAYS[5], "3", "yahoo_finance"),
        load("B", DAYS[0], "1", "yahoo_finance"), load("C", DAYS[0], "1", "another"),
    ]
    found = {r.ticker: tuple(r)[1:] for r in provider_reconcile(spark.createDataFrame(rows, BRONZE)).collect()}
    assert found == {"A": (4, 1, 1, 1, pytest.approx(0.00100001)), "B": (0, 0, 1, 0, None)}


def test_watchlist(spark):
    body = json.dumps({"Meta Data": {"2. Symbol": "A", "3. Last Refreshed": "2026-05-05"}, "Time Series (Daily)": {}}).encode()
    watched = spark.createDataFrame([("A", "both", True), ("a", "daily", None), ("H", "history", False)], "ticker string, provider string, active boolean")
    loads = spark.createDataFrame([load("A", DAYS[0], "7", "x"), load("A", DAYS[2], None, "x"), load("Z", DAYS[5], "1", "x")], BRONZE)
    replies = [(1, "A", DAYS[3], 1, AT, 200, None, body, "full"), (2, "A", DAYS[4], 1, AT, 200, None, body, "full"), (3, "A", DAYS[4], 2, AT + dt.timedelta(1), 429, None, b"", "full")]
    history = spark.createDataFrame([("A", dt.datetime(2026, 5, 1), 1.0, 1.0, 1.0, 1.0, 5)], "ticker string, ts timestamp_ntz, open double, high double, low double, close double, volume long")
    found = {r.ticker: tuple(r)[1:] for r in watchlist_status(watched, loads, spark.createDataFrame(replies, PRICE_RESPONSES), history).collect()}
    assert found == {
        "A": ("both", True, 2, DAYS[0], DAYS[2], None, 3, DAYS[4], "rate_limited", "ok"),
        "a": ("daily", None, 0, None, None, None, None, None, None, None),
        "H": ("history", False, 0, None, None, None, None, None, None, "empty_history"),
    }
