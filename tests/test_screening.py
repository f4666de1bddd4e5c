import datetime as dt
import os
from decimal import Decimal as D

import duckdb
import pytest

from daybars.operators.screening import FAULTY_BARS_SQL, with_faults
from daybars.operators.silver import silver_dedup
from daybars.plans.screening import run_screening
from daybars.schemas import BRONZE

START = dt.date(2024, 1, 1)
LOADED = dt.datetime(2025, 1, 1)


def _bars(ticker, closes, **changes):
    """Bars with made-up closes; ``changes`` maps d<number> to other prices of that day."""
    rows = []
    for k, close in enumerate(closes):
        price = {"open": close, "high": close, "low": close, "close": close} | changes.get(f"d{k}", {})
        prices = [None if price[x] is None else D(str(price[x])) for x in ("open", "high", "low", "close")]
        rows.append((ticker, START + dt.timedelta(days=k), *prices, 0, "alpha_vantage", LOADED))
    return rows


def test_each_fault_and_its_limits(spark, scratch):
    calm = [100, 101, 100, 101, 100, 101]
    rows = (
        _bars("SPIKE", [*calm, 200, 101, 100])
        + _bars("STEP", [*calm, 200, 199, 200])  # stays up, so it is no spike
        + _bars("LAST", [*calm, 200])
        + _bars("FLAT", [100, 100, 100, 100, 200, 100])  # no volatility before the jump
        + _bars("ODD", calm, d1={"low": 0}, d2={"high": 99}, d3={"low": -1, "high": -2}, d4={"open": None, "high": None})
    )
    silver, faulty = run_screening(spark, spark.createDataFrame(rows, BRONZE), scratch)
    found = {(r.ticker, (r.bar_date - START).days): r.faults for r in faulty.collect()}
    assert found == {("SPIKE", 6): ["spike"], ("ODD", 1): ["price"], ("ODD", 2): ["range"], ("ODD", 3): ["price", "range"]}
    assert silver.count() == len(rows) - len(found) and silver.columns == BRONZE.fieldNames()
    assert with_faults(silver.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_faulty_bars_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder, "bar_loads.parquet")
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    con.execute(f"create view bar_loads as select * from read_parquet('{path}')")
    want = con.execute(f"select ticker, bar_date, close, faults from ({FAULTY_BARS_SQL})").fetchall()
    got = with_faults(silver_dedup(spark.read.parquet(path))).where("size(faults) > 0").select("ticker", "bar_date", "close", "faults")
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got.collect())
    assert want
