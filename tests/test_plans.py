"""Physical-plan checks: pushdown, map-side reduction, single exchanges, no Python."""

import datetime as dt
import os

from daybars.operators import features, payloads
from daybars.operators.silver import silver_dedup


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _loads(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "bar_loads.parquet"))


def test_ticker_and_end_date_reach_the_scan_through_the_windows(spark, data_root):
    silver = silver_dedup(_loads(spark, data_root))
    df = features.gold_features_window(silver, dt.date(2025, 1, 1), dt.date(2025, 6, 30), ["XQZV"])
    scan = [line for line in _plan(df).split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(ticker,XQZV)" in scan or "In(ticker" in scan
    assert "LessThanOrEqual(bar_date,2025-06-30)" in scan
    # The start date must not be pushed: windows need the earlier rows.
    assert "GreaterThanOrEqual(bar_date" not in scan


def test_silver_top1_also_runs_before_the_shuffle(spark, data_root):
    plan = _plan(silver_dedup(_loads(spark, data_root)))
    assert "WindowGroupLimit" in plan and ", Partial" in plan and ", Final" in plan
    assert plan.count("Exchange hashpartitioning(ticker") == 1


def test_documents_are_decoded_once(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "price_documents.parquet"))
    plan = _plan(payloads.accepted_bars(payloads.inspect_documents(payloads.raw_scan(docs))))
    assert plan.count("parseJson") == 1
