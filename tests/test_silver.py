import datetime as dt
from decimal import Decimal as D

from daybars.operators.quality import check_unique_key, quality_report
from daybars.operators.silver import silver_dedup
from daybars.operators.features import gold_features
from daybars.schemas import BRONZE

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)
DAY = dt.date(2024, 5, 1)


def _row(ticker, close, loaded_at, volume=10, source="alpha_vantage", day=DAY, open_=D("1")):
    return (ticker, day, open_, D("2"), D("0.5"), close, volume, source, loaded_at)


def test_latest_load_wins_whatever_its_source(spark):
    df = spark.createDataFrame(
        [_row("X", D("1.5"), T1, source="yahoo_finance"), _row("X", D("9.9"), T0)], BRONZE
    )
    rows = silver_dedup(df).collect()
    assert len(rows) == 1 and rows[0].close == D("1.5") and rows[0].source == "yahoo_finance"


def test_ties_break_on_greatest_values_nulls_lowest(spark):
    df = spark.createDataFrame(
        [_row("X", None, T0), _row("X", D("1.0"), T0), _row("X", D("1.0"), T0, volume=None)], BRONZE
    )
    rows = silver_dedup(df).collect()
    assert len(rows) == 1 and rows[0].close == D("1.0") and rows[0].volume == 10


def test_case_and_space_make_different_tickers_and_nulls_are_kept(spark):
    df = spark.createDataFrame(
        [_row("abc", D("1"), T0), _row("ABC", D("1"), T0), _row("ABC ", D("1"), T0, open_=None),
         _row("ABC", D("1"), T0)],
        BRONZE,
    )
    out = silver_dedup(df)
    assert out.count() == 3
    assert out.where("open is null").count() == 1


def test_dedup_is_idempotent_and_checks_pass(spark):
    df = spark.createDataFrame([_row("X", D("1"), T0), _row("X", D("2"), T1), _row("Y", D("3"), T0)], BRONZE)
    once = silver_dedup(df)
    assert sorted(silver_dedup(once).collect()) == sorted(once.collect())
    report = {(r.table_name, r.check_name): r for r in quality_report(once, gold_features(once)).collect()}
    assert len(report) == 13
    assert report[("silver", "not_null_close")].passed
    keys = {r.table_name: r.violations for r in check_unique_key({"loads": df, "silver": once}).collect()}
    assert keys == {"loads": 1, "silver": 0}


def test_quality_report_finds_planted_faults(spark):
    df = spark.createDataFrame([_row("X", None, T0), _row("Y", D("1"), T0)], BRONZE)
    silver = silver_dedup(df)
    doubled = silver.unionByName(silver)
    report = {(r.table_name, r.check_name): r.violations for r in quality_report(doubled, gold_features(silver)).collect()}
    assert report[("silver", "not_null_close")] == 2
    assert report[("silver", "unique_ticker_bar_date")] == 2
    assert report[("gold", "not_null_close")] == 1
    assert report[("gold", "rsi_bounds")] == 0
