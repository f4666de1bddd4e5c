import datetime as dt
from decimal import Decimal

from daybars.operators.features import gold_features
from daybars.operators.silver import silver_dedup
from daybars.schemas import BRONZE
from daybars.sources.partitioned import live_folders
from daybars.streaming import gold_updates

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def _loads(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def _series(ticker, start, days, loaded_at, bump=0):
    out = []
    day = start
    for i in range(days):
        close = Decimal(100 + (i * 7) % 13 + bump)
        out.append((ticker, day, close, close, close, close, 1000 + i, "alpha_vantage", loaded_at))
        day += dt.timedelta(days=1)
        if day.weekday() == 5:
            day += dt.timedelta(days=2)
    return out


def test_incremental_update_equals_full_rebuild_and_leaves_other_months(spark, scratch):
    base = _series("A", dt.date(2023, 1, 2), 200, T0) + _series("B", dt.date(2023, 1, 2), 200, T0)
    gold_updates.build_tables(spark, _loads(spark, base), scratch)
    before = live_folders(spark, f"{scratch}/gold")
    newer = [
        ("A", dt.date(2023, 3, 1), Decimal(1), Decimal(1), Decimal(1), Decimal("55.5"), 7, "yahoo_finance", T1),
        ("A", dt.date(2023, 3, 4), Decimal(1), Decimal(1), Decimal(1), Decimal("66"), 8, "alpha_vantage", T1),
        ("C", dt.date(2023, 5, 1), Decimal(1), Decimal(1), Decimal(1), Decimal("10"), 9, "alpha_vantage", T1),
    ] + _series("B", dt.date(2023, 10, 10), 3, T1)
    _, gold = gold_updates.apply_loads(spark, _loads(spark, newer), scratch)
    full = gold_features(silver_dedup(_loads(spark, base + newer)))
    assert sorted(gold.collect()) == sorted(full.collect())
    after = live_folders(spark, f"{scratch}/gold")
    assert {m for m in before if after[m] == before[m]} == {"2023-01", "2023-02", "2023-06", "2023-07", "2023-08", "2023-09"}
    assert gold_updates.stored_cutoff(spark, scratch) == T1
    # Applying the same loads again changes nothing.
    _, again = gold_updates.apply_loads(spark, _loads(spark, newer), scratch)
    assert sorted(again.collect()) == sorted(full.collect())
