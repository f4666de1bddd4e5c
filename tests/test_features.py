import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybars.operators import features
from daybars.operators.labels import next_day_label
from daybars.schemas import BRONZE

NAN = None


def _bars(spark, ticker, closes, volumes, step_days=1, start=dt.date(2024, 1, 1)):
    rows = []
    day = start
    for close, volume in zip(closes, volumes):
        rows.append((ticker, day, None, None, None, Decimal(str(close)), volume, "alpha_vantage",
                     dt.datetime(2025, 1, 1)))
        day += dt.timedelta(days=step_days)
    return spark.createDataFrame(rows, BRONZE)


EDGE_CLOSES = [100, 110, 99, 99, 0, 50, 55]
EDGE_VOLUMES = [0, 200, 100, 300, 400, 200, 200]
# Expected values, rounded to 6 places (None stands for NULL).
EDGE_EXPECTED = [
    (None, None, None, 100, 100, 100, None, None, 100),
    (0.1, None, None, 105, 105, 105, None, 2, 100),
    (-0.1, None, None, 103, 103, 103, 0.141421, 1, 50),
    (0, None, None, 102, 102, 102, 0.1, 2, 50),
    (-1, None, None, 81.6, 81.6, 81.6, 0.506623, 2, 8.333333),
    (None, -0.5, None, 71.6, 76.333333, 76.333333, 0.506623, 1, 8.333333),
    (0.1, -0.5, None, 60.6, 73.285714, 73.285714, 0.465833, 1, 15.384615),
]


def _check(rows, expected):
    for row, want in zip(rows, expected):
        got = [row[f] for f in features.GOLD_COLUMNS[4:]]
        for name, g, w in zip(features.GOLD_COLUMNS[4:], got, want):
            if w is None:
                assert g is None, (name, row)
            else:
                assert g == pytest.approx(w, abs=5e-7), (name, row["bar_date"], g, w)


@pytest.mark.parametrize("step_days", [1, 3])
def test_edge_series_values_and_gaps(spark, step_days):
    silver = _bars(spark, "EDGE", EDGE_CLOSES, EDGE_VOLUMES, step_days)
    rows = features.gold_features(silver).orderBy("bar_date").collect()
    _check(rows, EDGE_EXPECTED)


def test_edge_series_labels(spark):
    silver = _bars(spark, "EDGE", EDGE_CLOSES, EDGE_VOLUMES)
    labels = [r.target for r in next_day_label(silver).orderBy("bar_date").collect()]
    assert labels == [1, 0, 0, 0, 1, 1, 0]


def _boundary(spark):
    closes = [100 + i + (3 if i % 3 == 0 else 0) for i in range(1, 53)]
    volumes = [1000 + 10 * i for i in range(1, 53)]
    return _bars(spark, "BOUND", closes, volumes)


BOUNDARY_EXPECTED = {
    14: (0.00885, 0.017857, None, 112.6, 108.357143, 108.357143, 0.022759, 1.060465, 73.126439),
    15: (0.035088, 0.072727, None, 114.2, 109, 109, 0.022903, 1.064815, 76.220663),
    20: (0.008403, 0.016949, None, 118.6, 111.4, 111.4, 0.022184, 1.085973, 68.189901),
    21: (0.033333, 0.068966, 0.227723, 120.2, 112.55, 112, 0.022249, 1.085202, 76.19605),
    22: (-0.016129, 0.042735, 0.196078, 121.2, 113.55, 112.454545, 0.023036, 1.084444, 71.284292),
    50: (0.006711, 0.013514, 0.12782, 148.6, 141.4, 126.46, 0.017688, 1.067616, 68.097828),
    51: (0.026667, 0.054795, 0.175573, 150.2, 142.55, 127.52, 0.017513, 1.067138, 76.104022),
}


def test_frame_boundary_values(spark):
    rows = features.gold_features(_boundary(spark)).orderBy("bar_date").collect()
    for i, want in BOUNDARY_EXPECTED.items():
        _check([rows[i - 1]], [want])


def test_future_rows_never_change_earlier_features(spark):
    full = features.gold_features(_boundary(spark)).orderBy("bar_date").collect()
    cut = features.gold_features(_boundary(spark).where(F.col("bar_date") < dt.date(2024, 1, 31)))
    earlier = cut.orderBy("bar_date").collect()
    assert earlier == full[: len(earlier)]


def test_results_do_not_depend_on_partitioning(spark):
    silver = _bars(spark, "A", EDGE_CLOSES, EDGE_VOLUMES).unionByName(_boundary(spark))
    one = sorted(features.gold_features(silver.coalesce(1)).collect())
    many = sorted(features.gold_features(silver.repartition(7)).collect())
    assert one == many


def test_window_query_equals_filtered_full_table(spark):
    silver = _boundary(spark)
    start, end = dt.date(2024, 1, 25), dt.date(2024, 2, 5)
    window = sorted(features.gold_features_window(silver, start, end).collect())
    full = features.gold_features(silver).where(F.col("bar_date").between(start, end))
    assert window == sorted(full.collect())
    assert window[0]["ma_20d"] is not None
    assert features.gold_features_window(silver, end, start).count() == 0


def test_rsi_stays_in_range_and_is_never_null(spark):
    rows = features.rsi(_boundary(spark).unionByName(_bars(spark, "E", EDGE_CLOSES, EDGE_VOLUMES))).collect()
    assert all(r.rsi_14 is not None and 0 <= r.rsi_14 <= 100 for r in rows)


def test_gold_over_stored_silver_uses_one_exchange(spark, scratch):
    _boundary(spark).write.parquet(f"{scratch}/silver")
    plan = features.gold_features(spark.read.parquet(f"{scratch}/silver"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_means_and_volumes_take_the_same_work_for_any_length(spark):
    silver = _bars(spark, "GAPS", [10, 20, 30, 40, 50, 60, 70], [1, None, 3, None, None, None, None])
    silver = silver.withColumn("close", F.when(~F.col("close").isin(10, 40), F.col("close")))
    gold = features.gold_features(silver)
    # A moving frame would add up its 50 rows again for every row.
    assert "RowFrame, -49" not in gold._jdf.queryExecution().optimizedPlan().toString()
    rows = gold.orderBy("bar_date").collect()
    assert [r.ma_5d for r in rows] == [None, 20, 25, 25, 100 / 3, 40, 52.5]
    assert [r.volume_ratio_20d for r in rows] == [1, None, 1.5, None, None, None, None]
