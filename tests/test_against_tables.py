"""Brute-force restatements of the loaders, run over the stored tables."""

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from daybars.operators import history, responses
from tests.doc_model import decode, inspect as model_inspect

FOLDERS = ["odd", "sf0.1"]
RUN_AT = dt.datetime(2027, 1, 10)


def _table(spark, data_root, folder, name):
    return spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))


def _model_outcome(status, transport, body):
    if status is None:
        return "transport_error", transport in ("connect_error", "read_timeout")
    if status == 429:
        return "rate_limited", True
    if 500 <= status <= 599:
        return "server_error", True
    if 400 <= status <= 499:
        return "client_error", False
    doc, reason = decode(body)
    if reason:
        return "malformed", False
    if isinstance(doc, dict) and ("Note" in doc or "Information" in doc):
        return "rate_limited", True
    if not (isinstance(doc, dict) and "Time Series (Daily)" in doc):
        return "malformed", False
    # Storage limits (ticker length, price range) do not apply to replies.
    _, why, _, _ = model_inspect("x/T.json", body)
    return ("ok", False) if why in (None, "storage") else ("malformed", False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reply_outcomes_match_brute_force(spark, data_root, folder):
    replies = _table(spark, data_root, folder, "price_responses")
    got = {r.request_id: (r.outcome, r.retryable, r.n_bars) for r in responses.response_classify(replies).collect()}
    for row in replies.collect():
        outcome, retry = _model_outcome(row.status_code, row.transport_error, row.body)
        n_bars = None
        if outcome == "ok":
            n_bars = len(json.loads(bytes(row.body))["Time Series (Daily)"])
        assert got[row.request_id] == (outcome, retry, n_bars), row.request_id
    finals = {}
    for row in replies.collect():
        key = (row.ticker, row.requested_on)
        if key not in finals or (row.received_at, row.request_id) > (finals[key].received_at, finals[key].request_id):
            finals[key] = row
    outcomes = {(r.ticker, r.requested_on): r for r in responses.ingest_outcomes(replies).collect()}
    assert set(outcomes) == set(finals)
    for key, row in finals.items():
        assert outcomes[key].request_id == row.request_id


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_normalize_matches_brute_force(spark, data_root, folder):
    rows = _table(spark, data_root, folder, "history_rows")
    watch = _table(spark, data_root, folder, "watchlist")
    outcomes = {r.ticker: r for r in history.backfill_outcomes(watch, rows).collect()}
    data = rows.collect()
    requested = {r.ticker for r in watch.collect() if r.provider in ("history", "both")}
    assert set(outcomes) == requested
    by_ticker = {}
    for r in data:
        by_ticker.setdefault(r.ticker, []).append(r)
    for ticker in requested:
        hist = by_ticker.get(ticker, [])
        bad = any(
            r.volume is None or any(v is None or v != v or abs(v) == float("inf") for v in (r.open, r.high, r.low, r.close))
            for r in hist
        )
        want = "empty_history" if not hist else "bad_row" if bad else None
        assert outcomes[ticker].error_type == want, ticker
    got = sorted(tuple(r) for r in history.history_normalize(rows, history.backfill_outcomes(watch, rows)).collect())
    six = Decimal("0.000001")
    expected = sorted(
        (r.ticker, r.ts.date(), *[Decimal(repr(v)).quantize(six, rounding=ROUND_HALF_UP) for v in (r.open, r.high, r.low, r.close)], r.volume)
        for r in data
        if r.ticker in outcomes and outcomes[r.ticker].ok
    )
    assert got == expected
