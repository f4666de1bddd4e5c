import datetime as dt
import json
import os

from daybars.operators import payloads
from daybars.sources.snapshots import read_snapshot, write_snapshot

RUN_AT = dt.datetime(2026, 6, 1, 12, 0)
SCHEMA = "blob_path string, content binary"


def doc(symbol, last, close):
    return json.dumps({"Meta Data": {"2. Symbol": symbol, "3. Last Refreshed": last},
                       "Time Series (Daily)": {"2026-05-04": {"1. open": "1", "2. high": "9", "3. low": "0.5",
                                                              "4. close": close, "5. volume": "10"}}}).encode()


def hist(close, last="2026-01-01"):
    return json.dumps({"source": "yahoo_finance", "last_refreshed": last,
                       "bars": [{"date": "2026-05-04", "open": "1", "high": "9", "low": "0.5",
                                 "close": close, "volume": 10}]}).encode()


def _bars(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return payloads.accepted_bars(payloads.inspect_documents(payloads.raw_scan(docs)))


def test_snapshot_replace_keeps_old_version_readable_until_switch(spark, scratch):
    table = f"{scratch}/t"
    write_snapshot(spark.range(3), table)
    old = read_snapshot(spark, table)
    write_snapshot(old.selectExpr("id * 10 as id"), table)
    assert sorted(r.id for r in read_snapshot(spark, table).collect()) == [0, 10, 20]
    assert len([p for p in os.listdir(table) if p.startswith("snapshot-")]) == 2
