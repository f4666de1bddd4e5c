import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from daybars.operators import evaluation as ev


def _scored(spark, pairs, year=2025):
    rows = [(year, f"T{i}", dt.date(year, 1, 1) + dt.timedelta(days=i), t, float(p), int(p > 0.5))
            for i, (p, t) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "test_year int, ticker string, bar_date date, target int, probability double, predicted int")


def _folds(spark, n_train=10, train_pos=4, n_test=5, balance=0.6, year=2025):
    return spark.createDataFrame(
        [(year, year - 1, n_train, max(1, int(0.2 * n_train)), n_test, balance, train_pos)],
        "test_year int, train_end_year int, n_train bigint, n_holdout bigint, n_test bigint, "
        "class_balance double, train_pos bigint")


PAIRS = [(0.9, 1), (0.7, 0), (0.7, 1), (0.5, 1), (0.2, 0)]


def test_metrics_example(spark):
    scored = _scored(spark, PAIRS)
    m = ev.classification_metrics(scored, _folds(spark)).first()
    assert m.accuracy == pytest.approx(0.6) and m.precision == pytest.approx(2 / 3)
    assert m.baseline_accuracy == pytest.approx(0.4) and m.lift == pytest.approx(0.2)
    auc = ev.roc_auc(scored).first()
    assert (auc.n_pos, auc.n_neg) == (3, 2) and auc.roc_auc == pytest.approx(0.75)


def _brute_auc(pairs):
    pos = [p for p, t in pairs if t == 1]
    neg = [p for p, t in pairs if t == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_pair_counting_and_binned_is_close(spark, seed):
    rnd = random.Random(seed)
    pairs = [(round(rnd.random() ** 2, rnd.choice([2, 3, 6])), rnd.randint(0, 1)) for _ in range(400)]
    scored = _scored(spark, pairs)
    exact = ev.roc_auc(scored).first().roc_auc
    assert exact == pytest.approx(_brute_auc(pairs), abs=1e-12)
    assert ev.roc_auc_binned(scored).first().roc_auc_approx == pytest.approx(exact, abs=0.005)
    # Any strictly increasing transform leaves the area unchanged.
    shifted = scored.withColumn("probability", F.col("probability") * 3 + 7)
    assert ev.roc_auc(shifted, buckets=5).first().roc_auc == pytest.approx(exact, abs=1e-12)


def test_one_class_year_gives_null_auc_and_summary_skips_it(spark):
    scored = _scored(spark, [(0.4, 1), (0.6, 1)], year=2026).unionByName(_scored(spark, PAIRS))
    auc = {r.test_year: r.roc_auc for r in ev.roc_auc(scored).collect()}
    assert auc[2026] is None and auc[2025] == pytest.approx(0.75)
    assert ev.roc_auc_binned(scored).where("test_year = 2026").first().roc_auc_approx is None
    metrics = spark.createDataFrame([(0.5, None, 0.4), (0.7, 0.8, 0.6)], "accuracy double, roc_auc double, baseline_accuracy double")
    s = ev.fold_summary(metrics).first()
    assert (s.n_folds, s.mean_accuracy, s.mean_roc_auc, s.mean_baseline_accuracy) == (2, pytest.approx(0.6), pytest.approx(0.8), pytest.approx(0.5))
    empty = ev.fold_summary(metrics.limit(0)).first()
    assert (empty.n_folds, empty.mean_accuracy, empty.mean_roc_auc) == (0, 0.0, 0.0)


def _training(spark, tickers=("A", "B"), per_ticker=5, year=2020):
    rows = []
    for t in tickers:
        for i in range(per_ticker):
            rows.append((t, dt.date(year, 1, 1) + dt.timedelta(days=i), year, i % 2))
    test_rows = [(t, dt.date(year + 1, 1, 1), year + 1, 1) for t in tickers]
    return spark.createDataFrame(rows + test_rows, "ticker string, bar_date date, year int, target int")


def test_holdout_is_the_tail_of_ticker_then_date_order(spark):
    training = _training(spark)
    folds = ev.walk_forward_folds(training, 2020, 2021)
    fold = folds.first()
    assert (fold.test_year, fold.n_train, fold.n_holdout, fold.n_test) == (2021, 10, 2, 2)
    split = {r.ticker: (r.n_fit, r.n_holdout) for r in ev.holdout_split(training, folds, 2020).collect()}
    assert split == {"A": (5, 0), "B": (3, 2)}
    marked = ev.mark_holdout(training, folds, 2020).where("is_holdout").collect()
    assert sorted((r.ticker, r.bar_date.day) for r in marked) == [("B", 4), ("B", 5)]
    by_date = {r.ticker: (r.n_fit, r.n_holdout) for r in ev.holdout_split_by_date(training, folds, 2020).collect()}
    assert by_date == {"A": (4, 1), "B": (4, 1)}


def test_folds_skip_empty_sides_and_baseline_ties_pick_zero(spark):
    training = _training(spark)
    assert ev.walk_forward_folds(training, 2021, 2021).count() == 0
    base = ev.majority_baseline(ev.walk_forward_folds(training, 2020, 2020 + 1)).first()
    assert base.majority_class == 0 and base.baseline_accuracy == pytest.approx(0.0)


def test_rsi_score_floors_after_rounding(spark):
    df = spark.createDataFrame([(49.9999999999,), (50.5,), (100.0,), (0.0,)], "rsi_14 double")
    assert [r.p for r in df.select(ev.rsi_score().alias("p")).collect()] == [0.5, 0.5, 0.0, 1.0]
