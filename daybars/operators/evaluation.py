"""Walk-forward evaluation: training frame, folds, holdout tails, baselines and metrics.

Folds are laid out from per-year counts, which are bounded by the calendar, so no step
here replicates rows per fold or gathers a fold's rows into one task. Per-fold metrics
are grouped aggregations over the scored test rows; positions across a fold are running sums
over ranges of about equal size, so that no single task has to sort a whole fold.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybars.operators.labels import with_next_day_label
from daybars.operators.prefix_sums import with_sum_before
from daybars.schemas import FEATURES

LOG = logging.getLogger(__name__)

HOLDOUT_SHARE = 0.2
TRAIN_START_YEAR = 2010
FIRST_TEST_YEAR = 2024


def training_set(gold: DataFrame) -> DataFrame:
    """Gold features as doubles with year and next-day label.

    Labels are computed over all gold rows first, then rows missing any feature are
    dropped, so a ticker's last row stays (target 0) while its first 20 rows go.
    """
    labelled = with_next_day_label(gold)
    return labelled.select(
        "ticker",
        "bar_date",
        F.col("close").cast("double").alias("close"),
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
        F.year("bar_date").cast("int").alias("year"),
        "next_close",
        F.col("target").cast("int").alias("target"),
    ).dropna(subset=FEATURES)


def training_counts(training: DataFrame) -> DataFrame:
    """Row count and distinct tickers of a training frame, as one row."""
    return training.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ticker").alias("n_tickers")
    )


def require_rows(training: DataFrame) -> DataFrame:
    """Log the row and distinct-ticker counts; fail when the frame is empty.

    Returns the frame unchanged. One aggregation pass gives both counts.
    """
    counts = training_counts(training).first()
    LOG.info("training set: %d rows, %d tickers", counts["n_rows"], counts["n_tickers"])
    if counts["n_rows"] == 0:
        raise ValueError("the training set has no rows")
    return training


def year_counts(training: DataFrame) -> DataFrame:
    """Rows and positive labels per year: one row per calendar year present."""
    return training.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("target").cast("bigint").alias("n_pos")
    )


def walk_forward_folds(
    training: DataFrame,
    train_start_year: int = TRAIN_START_YEAR,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Expanding yearly folds: train on ``train_start_year <= year < Y``, test on ``Y``.

    Also carries the training positives (``train_pos``) that the majority baseline needs.
    The window below runs over one row per year, so it is tiny whatever the data size.
    """
    years = year_counts(training)
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    in_train = F.when(F.col("year") >= train_start_year, F.col("n_rows")).otherwise(0)
    pos_in_train = F.when(F.col("year") >= train_start_year, F.col("n_pos")).otherwise(0)
    folds = (
        years.withColumn("n_train", F.coalesce(F.sum(in_train).over(before), F.lit(0)))
        .withColumn("train_pos", F.coalesce(F.sum(pos_in_train).over(before), F.lit(0)))
        .where((F.col("year") >= first_test_year) & (F.col("n_train") > 0) & (F.col("n_rows") > 0))
    )
    return folds.select(
        F.col("year").cast("int").alias("test_year"),
        (F.col("year") - 1).cast("int").alias("train_end_year"),
        F.col("n_train").cast("bigint").alias("n_train"),
        F.greatest(F.lit(1), F.floor(F.col("n_train") * HOLDOUT_SHARE)).cast("bigint").alias("n_holdout"),
        F.col("n_rows").cast("bigint").alias("n_test"),
        (F.col("n_pos") / F.col("n_rows")).alias("class_balance"),
        F.col("train_pos").cast("bigint").alias("train_pos"),
    )


FOLD_COLUMNS = ["test_year", "train_end_year", "n_train", "n_holdout", "n_test", "class_balance"]


def fold_rows(training: DataFrame, folds: DataFrame, train_start_year: int, role: str) -> DataFrame:
    """Rows of each fold's ``train`` or ``test`` side, tagged with ``test_year``.

    The fold table has one row per test year, so it is broadcast; test rows match one
    fold each, while train rows are repeated once per fold that uses them.
    """
    f = F.broadcast(folds.select("test_year"))
    if role == "test":
        return training.join(f, training["year"] == f["test_year"])
    cond = (training["year"] >= train_start_year) & (training["year"] < f["test_year"])
    return training.join(f, cond)


def _ticker_year_counts(training: DataFrame, train_start_year: int) -> DataFrame:
    return (
        training.where(F.col("year") >= train_start_year)
        .groupBy("ticker", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def holdout_split(
    training: DataFrame,
    folds: DataFrame,
    train_start_year: int = TRAIN_START_YEAR,
) -> DataFrame:
    """Per fold and ticker, how many train rows are fit rows and how many are holdout.

    Train rows are ordered by ticker (binary order) then bar_date and the last
    ``n_holdout`` rows are held out. Only per-(ticker, year) counts move: a ticker's
    holdout share follows from the rows of the tickers that sort after it.
    """
    counts = _ticker_year_counts(training, train_start_year)
    f = F.broadcast(folds.select("test_year", F.col("n_holdout").alias("fold_holdout")))
    per_ticker = (
        counts.join(f, counts["year"] < f["test_year"])
        .groupBy("test_year", "fold_holdout", "ticker")
        .agg(F.sum("n").alias("n_rows"))
    )
    per_ticker = with_sum_before(per_ticker, "test_year", F.col("ticker").desc(), "n_rows", "after")
    held = F.least(F.col("n_rows"), F.greatest(F.lit(0), F.col("fold_holdout") - F.col("after")))
    return per_ticker.select(
        F.col("test_year").cast("int").alias("test_year"),
        "ticker",
        (F.col("n_rows") - held).cast("bigint").alias("n_fit"),
        held.cast("bigint").alias("n_holdout"),
    )


def mark_holdout(
    training: DataFrame, folds: DataFrame, train_start_year: int = TRAIN_START_YEAR
) -> DataFrame:
    """Train rows of every fold with ``is_holdout`` set by the ticker-then-date rule.

    Each ticker's rows of a fold are a date-ordered prefix of its rows, so the position of
    a row within its ticker is computed once (a window per ticker) and compared with the
    per-fold split counts.
    """
    split = holdout_split(training, folds, train_start_year)
    rows = training.where(F.col("year") >= train_start_year).withColumn(
        "_pos", F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("bar_date").asc_nulls_last()))
    )
    train = fold_rows(rows, folds, train_start_year, "train")
    marked = train.join(split, ["test_year", "ticker"])
    return marked.withColumn("is_holdout", F.col("_pos") > F.col("n_fit")).drop(
        "_pos", "n_fit", "n_holdout"
    )


def holdout_split_by_date(
    training: DataFrame,
    folds: DataFrame,
    train_start_year: int = TRAIN_START_YEAR,
) -> DataFrame:
    """As :func:`holdout_split` but ordered by bar_date then ticker.

    Per fold the cut date is found from per-date counts (bounded by the calendar); rows
    after it are held out, and on the cut date itself the tickers that sort last. Only
    rows on or after a fold's cut date (its holdout tail) are matched to that fold;
    each ticker's total comes from per-(ticker, year) counts.
    """
    rows = training.where(F.col("year") >= train_start_year).select("ticker", "bar_date", "year")
    f = F.broadcast(folds.select("test_year", F.col("n_holdout").alias("fold_holdout")))
    per_date = (
        rows.groupBy("bar_date", "year")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(f, F.col("year") < F.col("test_year"))
    )
    later = Window.partitionBy("test_year").orderBy(F.col("bar_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cut = (
        per_date.withColumn("after", F.coalesce(F.sum("n").over(later), F.lit(0)))
        .where((F.col("after") < F.col("fold_holdout")) & (F.col("after") + F.col("n") >= F.col("fold_holdout")))
        .select(
            "test_year",
            F.col("bar_date").alias("cut_date"),
            (F.col("fold_holdout") - F.col("after")).alias("on_cut"),
        )
    )
    cut_b = F.broadcast(cut)
    tail = rows.join(cut_b, (rows["year"] < cut_b["test_year"]) & (rows["bar_date"] >= cut_b["cut_date"]))
    on_cut_rank = F.row_number().over(
        Window.partitionBy("test_year", "bar_date").orderBy(F.col("ticker").desc())
    )
    held = (
        tail.withColumn(
            "is_holdout",
            (F.col("bar_date") > F.col("cut_date")) | (on_cut_rank <= F.col("on_cut")),
        )
        .groupBy("test_year", "ticker")
        .agg(F.count_if("is_holdout").alias("held"))
    )
    counts = _ticker_year_counts(training, train_start_year)
    per_ticker = (
        counts.join(f, counts["year"] < f["test_year"]).groupBy("test_year", "ticker").agg(F.sum("n").alias("n_rows"))
    )
    held_n = F.coalesce(F.col("held"), F.lit(0))
    return per_ticker.join(held, ["test_year", "ticker"], "left").select(
        F.col("test_year").cast("int").alias("test_year"),
        "ticker",
        (F.col("n_rows") - held_n).cast("bigint").alias("n_fit"),
        held_n.cast("bigint").alias("n_holdout"),
    )


def majority_baseline(folds: DataFrame) -> DataFrame:
    """Accuracy of always predicting the training majority (a tie gives 0) on the test year."""
    majority = F.when(F.col("train_pos") * 2 > F.col("n_train"), F.lit(1)).otherwise(F.lit(0))
    return folds.select(
        "test_year",
        majority.cast("int").alias("majority_class"),
        F.when(majority == 1, F.col("class_balance"))
        .otherwise(F.lit(1.0) - F.col("class_balance"))
        .alias("baseline_accuracy"),
        "class_balance",
    )


def rsi_score(rsi_col: str = "rsi_14") -> Column:
    """A fixed score for checking metrics without a model: (100 - floor(rsi)) / 100.

    The index is first rounded half up to 6 places, which absorbs floating-point noise
    around whole numbers.
    """
    return (F.lit(100.0) - F.floor(F.round(F.col(rsi_col), 6))) / F.lit(100.0)


def score_test_rows(training: DataFrame, folds: DataFrame, score: Column) -> DataFrame:
    """Test rows of every fold with ``probability`` from ``score`` and ``predicted``."""
    test = fold_rows(training, folds, 0, "test")
    return test.select(
        F.col("test_year").cast("int").alias("test_year"),
        "ticker",
        "bar_date",
        "target",
        score.cast("double").alias("probability"),
    ).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def classification_metrics(scored: DataFrame, folds: DataFrame) -> DataFrame:
    """Accuracy, class-1 precision (0 when nothing is predicted 1) and lift per fold."""
    per_fold = scored.groupBy("test_year").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("predicted") == F.col("target")).alias("n_right"),
        F.count_if((F.col("predicted") == 1) & (F.col("target") == 1)).alias("tp"),
        F.count_if(F.col("predicted") == 1).alias("n_predicted_pos"),
    )
    base = F.broadcast(majority_baseline(folds).select("test_year", "baseline_accuracy"))
    return per_fold.join(base, "test_year").select(
        F.col("test_year").cast("int").alias("test_year"),
        F.col("n_test").cast("bigint").alias("n_test"),
        (F.col("n_right") / F.col("n_test")).alias("accuracy"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("n_predicted_pos")).cast("double"), F.lit(0.0)).alias(
            "precision"
        ),
        "baseline_accuracy",
        (F.col("n_right") / F.col("n_test") - F.col("baseline_accuracy")).alias("lift"),
    )


def _score_position(scored: DataFrame, group: str, score: str, buckets: int) -> DataFrame:
    """Bucket of each score in [0, buckets) from its fold's score range."""
    span = scored.groupBy(group).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    joined = scored.join(F.broadcast(span), group)
    width = F.col("_hi") - F.col("_lo")
    pos = F.when(width > 0, (F.col(score) - F.col("_lo")) / width).otherwise(F.lit(0.0))
    return joined.withColumn(
        "_bucket", F.least(F.floor(pos * buckets), F.lit(buckets - 1)).cast("int")
    ).drop("_lo", "_hi")


def roc_auc(
    scored: DataFrame,
    group: str = "test_year",
    score: str = "probability",
    label: str = "target",
    buckets: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve per group, tied scores counting one half.

    AUC = (sum over positives of negatives scored lower, plus half the ties) / (P * N).
    Rows are first reduced to one count pair per distinct score; the running count of lower
    negatives is taken over ``buckets`` ranges of scores of about equal size (default: as many as
    shuffle partitions), so no task sorts a fold.
    Arithmetic stays in integers until the final division. NULL for a one-class group.
    """
    per_score = scored.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    ranked = with_sum_before(per_score, group, F.col(score).asc(), "_neg", "_neg_before", buckets)
    twice_wins = F.col("_pos").cast("decimal(38,0)") * (F.col("_neg_before") * 2 + F.col("_neg")).cast("decimal(38,0)")
    per_group = ranked.groupBy(group).agg(
        F.sum(twice_wins).alias("_twice_wins"),
        F.sum("_pos").cast("bigint").alias("n_pos"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
    )
    pairs = (F.col("n_pos").cast("decimal(38,0)") * F.col("n_neg").cast("decimal(38,0)")) * 2
    return per_group.select(
        F.col(group),
        "n_pos",
        "n_neg",
        F.when(pairs > 0, F.col("_twice_wins").cast("double") / pairs.cast("double")).alias("roc_auc"),
    )


def roc_auc_binned(
    scored: DataFrame,
    group: str = "test_year",
    score: str = "probability",
    label: str = "target",
    bins: int = 1 << 16,
) -> DataFrame:
    """Approximate ROC area from ``bins`` equal-width score ranges per group.

    Scores in the same range count as ties, so the error is at most half the share of
    (positive, negative) pairs that fall in one range with different scores; with 65,536
    ranges that stays far below 0.005 unless nearly all scores lie within 1/65,536 of the
    fold's score range. Each group reduces to at most ``bins`` rows before its prefix sum.
    """
    positioned = _score_position(scored, group, score, bins)
    per_bin = positioned.groupBy(group, "_bucket").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    lower = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    twice_wins = F.col("_pos").cast("decimal(38,0)") * (
        F.coalesce(F.sum("_neg").over(lower), F.lit(0)) * 2 + F.col("_neg")
    ).cast("decimal(38,0)")
    per_group = per_bin.select(group, "_pos", "_neg", twice_wins.alias("_tw")).groupBy(group).agg(
        F.sum("_tw").alias("_twice_wins"),
        F.sum("_pos").cast("bigint").alias("n_pos"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
    )
    pairs = (F.col("n_pos").cast("decimal(38,0)") * F.col("n_neg").cast("decimal(38,0)")) * 2
    return per_group.select(
        F.col(group),
        "n_pos",
        "n_neg",
        F.when(pairs > 0, F.col("_twice_wins").cast("double") / pairs.cast("double")).alias(
            "roc_auc_approx"
        ),
    )


def fold_metrics(scored: DataFrame, folds: DataFrame) -> DataFrame:
    """The nine-column metrics row of each fold for any scored test set."""
    metrics = classification_metrics(scored, folds)
    auc = roc_auc(scored).select("test_year", "roc_auc")
    f = folds.select("test_year", "train_end_year", "class_balance", "n_train", "n_test")
    return (
        metrics.drop("n_test", "lift")
        .join(auc, "test_year")
        .join(f, "test_year")
        .select(
            F.col("train_end_year").cast("int"),
            F.col("test_year").cast("int"),
            "accuracy",
            "precision",
            "roc_auc",
            "baseline_accuracy",
            "class_balance",
            F.col("n_train").cast("bigint"),
            F.col("n_test").cast("bigint"),
        )
    )


def fold_summary(metrics: DataFrame) -> DataFrame:
    """Fold count and unweighted means over folds; 0.0 where there is nothing to average."""
    return metrics.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_folds"),
        F.coalesce(F.avg("accuracy"), F.lit(0.0)).alias("mean_accuracy"),
        F.coalesce(F.avg("roc_auc"), F.lit(0.0)).alias("mean_roc_auc"),
        F.coalesce(F.avg("baseline_accuracy"), F.lit(0.0)).alias("mean_baseline_accuracy"),
    )


def training_coverage_approx(training: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows per year (exact) and distinct tickers per year (HyperLogLog, ~1% error)."""
    return training.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("ticker", relative_error).cast("double").alias("n_tickers_approx"),
    ).select(F.col("year").cast("int"), "n_rows", "n_tickers_approx")


# Equivalent DuckDB SQL. The training frame is stated over a view named gold; the fold queries
# take the start and first test years and count rows directly, without the shortcuts
# used above, so they also serve as a brute-force check.
TRAINING_SET_OVER_GOLD_SQL = """
select ticker, bar_date, cast(close as double) as close,
       return_1d, return_5d, return_20d, ma_5d, ma_20d, ma_50d, volatility_20d,
       volume_ratio_20d, rsi_14, cast(year(bar_date) as integer) as year,
       cast(next_close as double) as next_close,
       case when next_close > close then 1 else 0 end as target
from (select *, lead(close) over (partition by ticker order by bar_date asc nulls last) as next_close from gold) g
where return_1d is not null and return_5d is not null and return_20d is not null
  and ma_5d is not null and ma_20d is not null and ma_50d is not null
  and volatility_20d is not null and volume_ratio_20d is not null and rsi_14 is not null
"""


def training_sql(gold_sql: str) -> str:
    """Equivalent DuckDB SQL of the training frame over a gold query, as a CTE named training."""
    return f"with gold as ({gold_sql}), training as ({TRAINING_SET_OVER_GOLD_SQL})"


def folds_sql(train_start_year: int, first_test_year: int) -> str:
    """Fold table over a relation named training, as a CTE named folds (append to a WITH)."""
    return f""", folds as (
  select y.year as test_year, y.year - 1 as train_end_year,
         (select count(*) from training t where t.year >= {train_start_year} and t.year < y.year)
           as n_train,
         (select count(*) from training t where t.year = y.year) as n_test,
         (select avg(target) from training t where t.year = y.year) as class_balance,
         (select coalesce(sum(target), 0) from training t
            where t.year >= {train_start_year} and t.year < y.year) as train_pos
  from (select distinct year from training where year >= {first_test_year}) y),
kept_folds as (
  select test_year, train_end_year, cast(n_train as bigint) as n_train,
         cast(greatest(1, floor(0.2 * n_train)) as bigint) as n_holdout,
         cast(n_test as bigint) as n_test, class_balance, train_pos
  from folds where n_train > 0 and n_test > 0)"""


def folds_query_sql(gold_sql: str, train_start_year: int, first_test_year: int) -> str:
    return (
        training_sql(gold_sql)
        + folds_sql(train_start_year, first_test_year)
        + "\nselect test_year, train_end_year, n_train, n_holdout, n_test, class_balance from kept_folds"
    )


def holdout_split_sql(gold_sql: str, start: int, first: int, by_date: bool = False) -> str:
    order = "t.bar_date, t.ticker" if by_date else "t.ticker, t.bar_date"
    return (
        training_sql(gold_sql)
        + folds_sql(start, first)
        + f"""
, ranked as (
  select f.test_year, t.ticker, f.n_train, f.n_holdout,
         row_number() over (partition by f.test_year order by {order}) as pos
  from kept_folds f join training t on t.year >= {start} and t.year < f.test_year)
select test_year, ticker,
       cast(count_if(pos <= n_train - n_holdout) as bigint) as n_fit,
       cast(count_if(pos > n_train - n_holdout) as bigint) as n_holdout
from ranked group by test_year, ticker"""
    )


def majority_baseline_sql(gold_sql: str, start: int, first: int) -> str:
    return (
        training_sql(gold_sql)
        + folds_sql(start, first)
        + """
select test_year, case when train_pos * 2 > n_train then 1 else 0 end as majority_class,
       case when train_pos * 2 > n_train then class_balance else 1 - class_balance end
         as baseline_accuracy,
       class_balance
from kept_folds"""
    )


def _rsi_scored_sql(gold_sql: str, start: int, first: int) -> str:
    return (
        training_sql(gold_sql)
        + folds_sql(start, first)
        + """
, scored as (
  select f.test_year, t.target,
         (100.0 - floor(floor(t.rsi_14 * 1e6 + 0.5) / 1e6)) / 100.0 as probability
  from kept_folds f join training t on t.year = f.test_year),
pred as (select *, case when probability > 0.5 then 1 else 0 end as predicted from scored),
cls as (
  select p.test_year, count(*) as n_test,
         avg(case when predicted = target then 1.0 else 0.0 end) as accuracy,
         coalesce(count_if(predicted = 1 and target = 1) * 1.0 / nullif(count_if(predicted = 1), 0), 0.0)
           as precision
  from pred p group by p.test_year),
base as (
  select test_year,
         case when train_pos * 2 > n_train then class_balance else 1 - class_balance end
           as baseline_accuracy
  from kept_folds),
per_score as (
  select test_year, probability, count_if(target = 1) as pos, count_if(target = 0) as neg
  from pred group by 1, 2),
auc as (
  select test_year, cast(sum(pos) as bigint) as n_pos, cast(sum(neg) as bigint) as n_neg,
         case when sum(pos) * sum(neg) > 0 then
           sum(pos * (2 * coalesce(neg_below, 0) + neg)) / (2.0 * sum(pos) * sum(neg)) end as roc_auc
  from (select *, sum(neg) over (partition by test_year order by probability
                                 rows between unbounded preceding and 1 preceding) as neg_below
        from per_score) r
  group by test_year)"""
    )


def classification_metrics_sql(gold_sql: str, start: int, first: int) -> str:
    return _rsi_scored_sql(gold_sql, start, first) + """
select c.test_year, cast(c.n_test as bigint) as n_test, c.accuracy, c.precision,
       b.baseline_accuracy, c.accuracy - b.baseline_accuracy as lift
from cls c join base b using (test_year)"""


def roc_auc_sql(gold_sql: str, start: int, first: int) -> str:
    return _rsi_scored_sql(gold_sql, start, first) + "\nselect test_year, n_pos, n_neg, roc_auc from auc"


def fold_metrics_sql(gold_sql: str, start: int, first: int) -> str:
    return _rsi_scored_sql(gold_sql, start, first) + """
, metrics as (
  select f.train_end_year, f.test_year, c.accuracy, c.precision, a.roc_auc, b.baseline_accuracy,
         f.class_balance, f.n_train, f.n_test
  from kept_folds f join cls c using (test_year) join auc a using (test_year)
  join base b using (test_year))"""


def fold_summary_sql(gold_sql: str, start: int, first: int) -> str:
    return fold_metrics_sql(gold_sql, start, first) + """
select cast(count(*) as bigint) as n_folds, coalesce(avg(accuracy), 0.0) as mean_accuracy,
       coalesce(avg(roc_auc), 0.0) as mean_roc_auc,
       coalesce(avg(baseline_accuracy), 0.0) as mean_baseline_accuracy
from metrics"""


def _gold_over_loads() -> str:
    from daybars.operators.features import GOLD_FEATURES_SQL

    return GOLD_FEATURES_SQL


# Equivalent DuckDB SQL of the evaluation queries over a view named bar_loads, default years.
TRAINING_SET_SQL = training_sql(_gold_over_loads()) + "\nselect * from training"
WALK_FORWARD_FOLDS_SQL = folds_query_sql(_gold_over_loads(), TRAIN_START_YEAR, FIRST_TEST_YEAR)
HOLDOUT_SPLIT_SQL = holdout_split_sql(_gold_over_loads(), TRAIN_START_YEAR, FIRST_TEST_YEAR)
HOLDOUT_SPLIT_BY_DATE_SQL = holdout_split_sql(
    _gold_over_loads(), TRAIN_START_YEAR, FIRST_TEST_YEAR, by_date=True
)
MAJORITY_BASELINE_SQL = majority_baseline_sql(_gold_over_loads(), TRAIN_START_YEAR, FIRST_TEST_YEAR)
CLASSIFICATION_METRICS_SQL = classification_metrics_sql(
    _gold_over_loads(), TRAIN_START_YEAR, FIRST_TEST_YEAR
)
ROC_AUC_SQL = roc_auc_sql(_gold_over_loads(), TRAIN_START_YEAR, FIRST_TEST_YEAR)
FOLD_SUMMARY_SQL = fold_summary_sql(_gold_over_loads(), TRAIN_START_YEAR, FIRST_TEST_YEAR)
