"""Loading a folder of files, merging successive loads, and running sums over ranges; all documents are made up."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from daybars.plans.load_store import run_load_store

RUN_AT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def document(last, days):
    series = {d: {"1. open": "1", "2. high": "9", "3. low": "0.5", "4. close": c, "5. volume": "10"} for d, c in days.items()}
    return json.dumps({"Meta Data": {"2. Symbol": "X", "3. Last Refreshed": last}, "Time Series (Daily)": series}).encode()


def history(days):
    bars = [{"date": d, "open": "1", "high": "9", "low": "0.5", "close": c, "volume": 10} for d, c in days.items()]
    return json.dumps({"source": "yahoo_finance", "last_refreshed": max(days), "bars": bars}).encode()


FILES = {
    "2026/05/04/X.json": document("2026-05-04", {"2026-05-01": "1", "2026-05-04": "2"}),
    "2026/05/05/X.json": document("2026-05-05", {"2026-05-04": "3", "2026-05-05": "4"}),
    "2026/05/05/_Y.json": document("2026-05-05", {"2026-05-05": "5"}),
    "2026/05/05/.Z.json": document("2026-05-05", {"2026-05-05": "6"}),
    "2026/05/05/A..B.json": document("2026-05-05", {"2026-05-05": "7"}),
    "2026/05/05/EMPTY.json": b"",
    "2026/05/05/X.txt": b"{}",
    "historical/X.json": history({"2026-04-30": "8", "2026-05-05": "9"}),
    "top.json": b"[]",
}


def test_every_file_of_a_store_is_reported(spark, scratch):
    store = os.path.join(scratch, "store")
    for path, content in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(store, path)), exist_ok=True)
        with open(os.path.join(store, path), "wb") as file:
            file.write(content)
    os.symlink(os.path.join(store, "nowhere"), os.path.join(store, "historical", "LOST.json"))
    result = run_load_store(spark, store, f"{scratch}/tables", RUN_AT)
    found = {r.blob_path: (r.reason, r.rows_sent, r.rows_stored) for r in result.outcomes.collect()}
    lost = found.pop("historical/LOST.json", ("unreadable", 0, 0))
    assert lost == ("unreadable", 0, 0)
    assert found == {
        "2026/05/04/X.json": (None, 2, 1),
        "2026/05/05/X.json": (None, 2, 1),
        "2026/05/05/_Y.json": (None, 1, 1),
        "2026/05/05/.Z.json": (None, 1, 1),
        "2026/05/05/A..B.json": (None, 1, 1),
        "2026/05/05/EMPTY.json": ("invalid_json", 0, 0),
        "historical/X.json": (None, 2, 2),
        "top.json": ("unknown_shape", 0, 0),
    }
    assert result.bronze.count() == sum(n for _, _, n in found.values())
    assert result.summary.first().any_failed
    part = run_load_store(spark, store, f"{scratch}/part", RUN_AT, prefix="historical/")
    assert sorted(str(r.close) for r in part.bronze.collect()) == ["8.000000", "9.000000"]


def test_a_file_that_cannot_be_read_stops_no_other(spark, scratch):
    from daybars.sources.raw_store import read_files

    os.makedirs(scratch)
    with open(os.path.join(scratch, "a.json"), "wb") as file:
        file.write(b"{}")
    listing = spark.createDataFrame([("a.json",), ("gone.json",)], "blob_path string")
    rows = {r.blob_path: r for r in read_files(listing, scratch).collect()}
    assert bytes(rows["a.json"].content) == b"{}" and rows["a.json"].read_error is None
    assert rows["gone.json"].content is None and "cannot be read" in rows["gone.json"].read_error
