"""Stream batches that stop after any write and are run again; all rows are made up for the tests."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from daybars.operators.features import gold_features
from daybars.operators.payloads import accepted_bars, inspect_documents, raw_scan
from daybars.operators.responses import INGEST_COLUMNS, files_to_land, ingest_outcomes
from daybars.operators.silver import silver_dedup
from daybars.schemas import BRONZE, PRICE_RESPONSES
from daybars.session import fresh_dir
from daybars.sources import partitioned, snapshots
from daybars.streaming import gold_updates, streams

RUN_AT = dt.datetime(2026, 6, 1, 12)


class Stopped(Exception):
    pass


@pytest.fixture()
def stops(monkeypatch):
    """Call a function so that it stops before its k-th switch of a table; tell whether it came to its end."""
    replace = snapshots.replace_text_file

    def run(k, function):
        left = [k]

        def switch(*args):
            if left[0] == 0:
                raise Stopped
            left[0] -= 1
            replace(*args)

        for module in (snapshots, partitioned):
            monkeypatch.setattr(module, "replace_text_file", switch)
        try:
            function()
            return True
        except Stopped:
            return False
        finally:
            for module in (snapshots, partitioned):
                monkeypatch.setattr(module, "replace_text_file", replace)

    return run


def replayed(spark, stops, batches, apply):
    """A folder in which each batch was stopped before its first switch, run again and stopped before its second, and so on."""
    root = fresh_dir(spark, "restart")
    for batch in batches:
        k = 0
        while not stops(k, lambda: apply(batch, root)):
            k += 1
        assert k > 0
    return root


def document(symbol, last, days):
    series = {d: {"1. open": "1", "2. high": "9", "3. low": "0.5", "4. close": c, "5. volume": "10"} for d, c in days.items()}
    return json.dumps({"Meta Data": {"2. Symbol": symbol, "3. Last Refreshed": last}, "Time Series (Daily)": series}).encode()


def test_silver_and_gold(spark, stops):
    def loads(ticker, first, n, at, close):
        days = [first + dt.timedelta(days=k) for k in range(n)]
        return [(ticker, d, None, None, None, Decimal(close + k % 7), 10 + k, "alpha_vantage", at) for k, d in enumerate(days)]

    old = loads("A", dt.date(2023, 1, 1), 120, RUN_AT, 50) + loads("B", dt.date(2023, 3, 1), 5, RUN_AT, 9)
    new = loads("A", dt.date(2023, 2, 10), 2, RUN_AT + dt.timedelta(1), 90) + loads("C", dt.date(2022, 1, 1), 2, RUN_AT, 5)
    batches = [spark.createDataFrame(x, BRONZE).cache() for x in (old, new)]
    silver = silver_dedup(spark.createDataFrame(old + new, BRONZE))
    expected = sorted(silver.collect()), sorted(gold_features(silver).collect())

    root = replayed(spark, stops, batches, lambda b, root: gold_updates.apply_loads(spark, b, root))
    assert (sorted(gold_updates.read_silver(spark, root).collect()), sorted(gold_updates.read_gold(spark, root).collect())) == expected


def test_replies_into_files(spark, stops):
    def reply(number, ticker, day, status, body):
        return number, ticker, day, 1, dt.datetime(2026, 5, 6) + dt.timedelta(hours=number), status, None, body, "compact"

    days = [dt.date(2026, 5, 5), dt.date(2026, 5, 6)]
    rows = [
        [reply(1, "X", days[0], 200, document("X", "2026-05-05", {"2026-05-05": "1"})), reply(2, "Y", days[0], 200, document("Y", "2026-04-30", {"2026-04-30": "2"}))],
        [reply(3, "X", days[1], 200, document("X", "2026-05-05", {"2026-05-05": "7"})), reply(4, "Y", days[0], 500, None)],
    ]
    batches = [spark.createDataFrame(x, PRICE_RESPONSES).cache() for x in rows]
    outcomes = ingest_outcomes(batches[0].union(batches[1]))
    files = {r.blob_path: bytes(r.content) for r in files_to_land(outcomes).collect()}
    expected = sorted(outcomes.select(*INGEST_COLUMNS).collect(), key=str)
    assert list(files) == ["2026/05/05/X.json"]  # the reply for Y was overruled

    root, landed = replayed(spark, stops, batches, lambda b, root: streams.ingest_batch(spark, b, f"{root}/store", root)), {}
    for row in streams.stream_landed_files(spark, root).collect():
        with open(os.path.join(root, "store", row.blob_path), "rb") as file:
            landed[row.blob_path] = file.read()
    assert (sorted(streams.stream_ingest_outcomes(spark, root).collect(), key=str), landed) == (expected, files)
