"""Runnable queries: each takes a session and a data folder holding the input tables.

These are the named entry points a scheduler or notebook calls. Each reads its tables
with ``spark.read.parquet`` (so scans are pruned and filters pushed), composes the
operators, and returns a DataFrame; jobs that must store tables or files write them
below the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybars.operators import evaluation as ev
from daybars.operators import features as feat
from daybars.operators import history as hist
from daybars.operators import backtest, labels, load_audit, merge, payloads, point_in_time, providers, quality, responses, watchlist
from daybars.operators.outcomes import run_summary as _run_summary
from daybars.plans import backfill as backfill_plan
from daybars.plans import daily_refresh as refresh_plan
from daybars.plans import ingest as ingest_plan
from daybars.plans import load as load_plan
from daybars.plans import model_store, screening, signals
from daybars.plans import walk_forward as wf
from daybars.operators.silver import silver_cast as _silver_cast
from daybars.operators.silver import silver_dedup as _silver_dedup
from daybars.plans import transform
from daybars.session import apply_conf, checkpoint_root, fresh_dir
from daybars.sources.snapshots import read_snapshot, staged, write_snapshot
from daybars.sources.tables import read_table

# Default run clock for the load jobs; pass another to the plan functions.
DEFAULT_RUN_AT = dt.datetime(2027, 1, 10, tzinfo=dt.timezone.utc)
# The backfilled histories first, then all dated documents, whose paths begin with their year.
LOAD_RUNS = [("historical/", DEFAULT_RUN_AT), ("20", DEFAULT_RUN_AT + dt.timedelta(days=1))]


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return _silver_dedup(read_table(spark, data_dir, "bar_loads"))


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.gold_features(_silver(spark, data_dir))


def silver_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load typed as the silver table stores it, lineage columns kept (no dedup)."""
    return _silver_cast(read_table(spark, data_dir, "bar_loads"))


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver bars, written as the silver table and read back."""
    return transform.write_silver(
        spark, read_table(spark, data_dir, "bar_loads"), fresh_dir(spark, "silver_dedup")
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the load log that were loaded in more than one price version."""
    return load_audit.bar_revisions(read_table(spark, data_dir, "bar_loads"))


def provider_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the days that both providers have and how far their closes differ."""
    return providers.provider_reconcile(read_table(spark, data_dir, "bar_loads"))


def job_watchlist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table: bars, last request and backfill of every watched ticker."""
    apply_conf(spark)
    tables = (read_table(spark, data_dir, x) for x in ("watchlist", "bar_loads", "price_responses", "history_rows"))
    root = fresh_dir(spark, "job_watchlist_status")
    write_snapshot(watchlist.watchlist_status(*tables), f"{root}/watchlist_status")
    return read_snapshot(spark, f"{root}/watchlist_status")


def job_screen_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with impossible prices or one-day spikes, set aside from the silver table."""
    apply_conf(spark)
    return screening.run_screening(spark, read_table(spark, data_dir, "bar_loads"), fresh_dir(spark, "job_screen_bars"))[1]


def load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late bars are loaded, per source and load year."""
    apply_conf(spark)
    return load_audit.load_lag(read_table(spark, data_dir, "bar_loads"))


def lagged_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes 1, 5 and 20 rows earlier for each silver bar."""
    return feat.lagged_closes(_silver(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-, 5- and 20-row simple returns of the close for each silver bar."""
    return feat.returns(_silver(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5-, 20- and 50-row mean closes, partial windows included."""
    return feat.moving_averages(_silver(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row sample standard deviation of daily returns."""
    return feat.volatility(_silver(spark, data_dir))


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's volume over its trailing 20-row mean volume."""
    return feat.volume_ratio(_silver(spark, data_dir))


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gain and loss and their trailing 14-row means."""
    return feat.gain_loss(_silver(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-row strength index from simple means of percentage gains and losses."""
    return feat.rsi(_silver(spark, data_dir))


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold feature table, written (replacing any earlier version) and read back."""
    apply_conf(spark)
    root = fresh_dir(spark, "gold_features")
    silver = transform.write_silver(spark, read_table(spark, data_dir, "bar_loads"), root)
    return transform.write_gold(spark, silver, root)


GOLD_WINDOW_FROM = dt.date(2025, 1, 1)
GOLD_WINDOW_TO = dt.date(2025, 6, 30)


def gold_features_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of the first half of 2025, each from its ticker's full earlier history."""
    return feat.gold_features_window(_silver(spark, data_dir), GOLD_WINDOW_FROM, GOLD_WINDOW_TO)


def next_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next close and 0/1 up-day target for each silver bar; the last row is labelled 0."""
    return labels.next_day_label(_silver(spark, data_dir))


def next_day_label_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """As next_day_label, dropping rows without a next close."""
    return labels.next_day_label(_silver(spark, data_dir), drop_unlabelled=True)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of silver's key and prices and gold's key and close."""
    silver = _silver(spark, data_dir)
    return quality.check_not_null(silver, feat.gold_features(silver))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (ticker, bar_date) keys in the load log, silver and gold."""
    apply_conf(spark)
    loads, root = read_table(spark, data_dir, "bar_loads"), fresh_dir(spark, "check_unique_key")
    silver = transform.write_silver(spark, loads, root)
    gold = transform.write_gold(spark, silver, root)
    return quality.check_unique_key({"bar_loads": loads, "silver": silver, "gold": gold})


def check_rsi_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows whose strength index lies outside [0, 100]."""
    return quality.check_rsi_bounds(_gold(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen assertions of the transform as violations and pass/fail, stored beside the tables."""
    apply_conf(spark)
    root = fresh_dir(spark, "quality_report")
    return transform.run_transform(spark, read_table(spark, data_dir, "bar_loads"), root).quality


def job_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the load log, write the assertion results; return gold."""
    apply_conf(spark)
    result = transform.run_transform(
        spark, read_table(spark, data_dir, "bar_loads"), fresh_dir(spark, "job_transform")
    )
    return result.gold


def table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold in full; rows and tickers written to each."""
    apply_conf(spark)
    return transform.table_materialize(
        spark, read_table(spark, data_dir, "bar_loads"), fresh_dir(spark, "table_materialize")
    )


def job_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold from only what had been loaded 48 hours after the start of each day, stored like gold."""
    apply_conf(spark)
    root = fresh_dir(spark, "point_in_time_features")
    write_snapshot(point_in_time.point_in_time_features(read_table(spark, data_dir, "bar_loads")), f"{root}/gold")
    return read_snapshot(spark, f"{root}/gold")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's training frame, stored; logs its size and fails when it is empty."""
    root = fresh_dir(spark, "training_set")
    write_snapshot(ev.training_set(_gold(spark, data_dir)), f"{root}/training_set")
    return ev.require_rows(read_snapshot(spark, f"{root}/training_set"))


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.training_set(_gold(spark, data_dir)).cache()


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding yearly folds with train, holdout and test sizes."""
    return ev.walk_forward_folds(_training(spark, data_dir)).select(*ev.FOLD_COLUMNS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and ticker, fit and holdout rows under ticker-then-date order."""
    training = _training(spark, data_dir)
    return ev.holdout_split(training, ev.walk_forward_folds(training))


def holdout_split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and ticker, fit and holdout rows under date-then-ticker order."""
    training = _training(spark, data_dir)
    return ev.holdout_split_by_date(training, ev.walk_forward_folds(training))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, the training majority class and its test accuracy."""
    return ev.majority_baseline(ev.walk_forward_folds(_training(spark, data_dir)))


def _rsi_scored(spark: SparkSession, data_dir: str):
    training = _training(spark, data_dir)
    folds = ev.walk_forward_folds(training)
    return ev.score_test_rows(training, folds, ev.rsi_score()), folds


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold accuracy, precision and lift of the fixed stand-in score."""
    scored, folds = _rsi_scored(spark, data_dir)
    return ev.classification_metrics(scored, folds)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold exact ROC area of the fixed stand-in score."""
    scored, _ = _rsi_scored(spark, data_dir)
    return ev.roc_auc(scored)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold ROC area from score ranges, within 0.005 of the exact value."""
    scored, _ = _rsi_scored(spark, data_dir)
    return ev.roc_auc_binned(scored)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold count and unweighted mean accuracy, ROC area and baseline."""
    scored, folds = _rsi_scored(spark, data_dir)
    return ev.fold_summary(ev.fold_metrics(scored, folds))


def training_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, training rows and approximate distinct tickers."""
    return ev.training_coverage_approx(ev.training_set(_gold(spark, data_dir)))


# --- raw documents and bronze -------------------------------------------------------------



def _inspected(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    apply_conf(spark)
    docs = read_table(spark, data_dir, "price_documents")
    return payloads.inspect_documents(payloads.raw_scan(docs, prefix))


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored JSON documents (exact '.json' suffix) and their bytes."""
    return payloads.raw_scan(read_table(spark, data_dir, "price_documents"))


def ticker_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The storage ticker of each listed document, from its file name."""
    listing = payloads.raw_scan(read_table(spark, data_dir, "price_documents"))
    return listing.select("blob_path", payloads.ticker_from_path(F.col("blob_path")).alias("ticker"))


def payload_detect_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape label of each listed document, or why it is unreadable."""
    return payloads.payload_detect_source(_inspected(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-document acceptance with a reason and the number of bars sent.

    Rejected documents are also stored apart, with their reason and a readable detail.
    """
    root = fresh_dir(spark, "payload_quarantine")
    outcomes = staged(_inspected(spark, data_dir).select(*load_plan.OUTCOME_COLUMNS), "document-outcomes")
    write_snapshot(payloads.rejected_documents(outcomes), f"{root}/rejected_documents")
    return payloads.payload_quarantine(outcomes)


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents the load rejects, each with its reason and the first failing field or bar."""
    return payloads.rejected_documents(_inspected(spark, data_dir))


def parse_daily_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed bar per date key of each accepted daily-map document."""
    return payloads.parse_daily_map(_inspected(spark, data_dir))


def parse_history_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed bar per element of each accepted history-array document."""
    return payloads.parse_history_array(_inspected(spark, data_dir))


def series_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted document's bars as one nested series, newest first."""
    return payloads.series_assemble(_inspected(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of listed, accepted and rejected documents, failures by reason, verdict."""
    return _run_summary(payloads.payload_quarantine(_inspected(spark, data_dir)), ok="accepted")


def _upsert(spark: SparkSession, data_dir: str, precedence: str) -> DataFrame:
    existing = _silver(spark, data_dir)
    bars = payloads.accepted_bars(_inspected(spark, data_dir))
    batch = merge.stamp(merge.reduce_batch(bars, precedence), DEFAULT_RUN_AT)
    root = fresh_dir(spark, f"bronze_upsert_{precedence}")
    write_snapshot(merge.bronze_upsert(existing, batch), f"{root}/bronze")
    return read_snapshot(spark, f"{root}/bronze")


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accepted documents into silver of the load log; the greatest path wins."""
    return _upsert(spark, data_dir, "path")


def bronze_upsert_freshest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As bronze_upsert, but the most recently refreshed document wins."""
    return _upsert(spark, data_dir, "last_refreshed")


def job_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every stored document into an empty bronze table."""
    apply_conf(spark)
    result = load_plan.run_load(
        spark, read_table(spark, data_dir, "price_documents"), fresh_dir(spark, "job_load"), DEFAULT_RUN_AT
    )
    return result.bronze


def job_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after the historical backfill and then all dated documents were merged into it."""
    apply_conf(spark)
    docs = read_table(spark, data_dir, "price_documents")
    return load_plan.run_loads(spark, docs, fresh_dir(spark, "job_load_merge"), LOAD_RUNS).bronze


# --- provider replies -------------------------------------------------------------------


def _ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_conf(spark)
    return responses.ingest_outcomes(read_table(spark, data_dir, "price_responses"))


def response_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and retry flag of every captured provider reply."""
    apply_conf(spark)
    return responses.response_classify(read_table(spark, data_dir, "price_responses"))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful series refreshed before their run date, and by how many days."""
    return responses.stale_series(_ingest_outcomes(spark, data_dir))


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date: tickers requested, ok, failed, stale, failures by outcome, verdict."""
    return ingest_plan.ingest_run_summary(_ingest_outcomes(spark, data_dir))


def _run_ingest(spark: SparkSession, data_dir: str) -> ingest_plan.IngestResult:
    apply_conf(spark)
    root = fresh_dir(spark, "job_ingest")
    return ingest_plan.run_ingest(
        spark, read_table(spark, data_dir, "price_responses"), f"{root}/store", f"{root}/tables"
    )


def job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per (ticker, run date); ok bodies are landed in a fresh store folder."""
    return _run_ingest(spark, data_dir).outcomes


def raw_land_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files landed by the ingest job: one row per dated path written."""
    return _run_ingest(spark, data_dir).landed.select(
        "blob_path", "ticker", "last_refreshed", "request_id", "content_length"
    )


def _backfill_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.backfill_outcomes(
        read_table(spark, data_dir, "watchlist"), read_table(spark, data_dir, "history_rows")
    )


def history_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated decimal bars of the tickers whose history is valid."""
    history = read_table(spark, data_dir, "history_rows")
    return hist.history_normalize(history, _backfill_outcomes(spark, data_dir))


def history_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history-array document per ticker whose history is valid."""
    history = read_table(spark, data_dir, "history_rows")
    return hist.history_envelope(history, _backfill_outcomes(spark, data_dir))


def backfill_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested, ok and failed tickers of the backfill, failures by type, verdict."""
    return backfill_plan.backfill_run_summary(_backfill_outcomes(spark, data_dir))


def _run_backfill(spark: SparkSession, data_dir: str) -> backfill_plan.BackfillResult:
    apply_conf(spark)
    root = fresh_dir(spark, "job_backfill")
    return backfill_plan.run_backfill(
        spark,
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "history_rows"),
        f"{root}/store",
        f"{root}/tables",
    )


def job_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per requested ticker; valid histories are landed as documents."""
    return _run_backfill(spark, data_dir).outcomes


def raw_land_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history documents landed by the backfill, one per ticker."""
    return _run_backfill(spark, data_dir).landed.select("blob_path", "ticker", "last_refreshed", "n_bars")


def history_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load: backfill documents loaded into an empty bronze table."""
    apply_conf(spark)
    root = fresh_dir(spark, "history_to_bronze")
    _, load = backfill_plan.history_to_bronze(
        spark,
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "history_rows"),
        f"{root}/store",
        f"{root}/tables",
        DEFAULT_RUN_AT,
    )
    return load.bronze


def job_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land replies, replay all documents into bronze, rebuild silver and gold; returns gold."""
    apply_conf(spark)
    root = fresh_dir(spark, "job_daily_refresh")
    result = refresh_plan.run_daily_refresh(
        spark,
        read_table(spark, data_dir, "price_responses"),
        read_table(spark, data_dir, "price_documents"),
        f"{root}/store",
        f"{root}/tables",
        DEFAULT_RUN_AT,
    )
    return result.transform.gold


# --- direction classifier -----------------------------------------------------------------


def _stored_training(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    write_snapshot(ev.training_set(_gold(spark, data_dir)), f"{root}/training_set")
    return read_snapshot(spark, f"{root}/training_set")


def _model_store(spark: SparkSession) -> str:
    """Where all model jobs of a cluster keep and find fold models."""
    return f"{checkpoint_root(spark)}/daybars/models"


def _fold_models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[model_store.FoldModel]]:
    training = _stored_training(spark, data_dir, fresh_dir(spark, "fold_models"))
    folds = staged(ev.walk_forward_folds(training), "folds")
    return training, model_store.fold_models(spark, training, folds, ev.TRAIN_START_YEAR, _model_store(spark))


def direction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: rows fitted and held out, best round and holdout log loss against the prior."""
    return wf.fit_rows_frame(spark, _fold_models(spark, data_dir)[1])


def direction_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's test year scored by that fold's saved model."""
    return model_store.score_folds(spark, *_fold_models(spark, data_dir))


def job_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, the return of the tickers predicted to rise and of all tickers.

    Both returns compounded per test year are stored beside the daily ones.
    """
    training, models = _fold_models(spark, data_dir)
    root = fresh_dir(spark, "job_backtest")
    write_snapshot(backtest.daily_returns(model_store.score_folds(spark, training, models), training), f"{root}/daily")
    daily = read_snapshot(spark, f"{root}/daily")
    write_snapshot(backtest.yearly_returns(daily), f"{root}/yearly")
    return daily


def job_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals of the latest trading day from the final model, which is fitted and saved first."""
    apply_conf(spark)
    root = fresh_dir(spark, "job_daily_signals")
    silver = transform.write_silver(spark, read_table(spark, data_dir, "bar_loads"), root)
    gold = transform.write_gold(spark, silver, root)
    wf.final_model(spark, staged(ev.training_set(gold), "training"), ev.TRAIN_START_YEAR, f"{root}/model")
    return signals.run_daily_signals(spark, gold, f"{root}/model", root)


def final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all rows from the start year with the holdout rule, save, reload and verify."""
    root = fresh_dir(spark, "final_model")
    training = _stored_training(spark, data_dir, root)
    return wf.final_model(spark, training, ev.TRAIN_START_YEAR, f"{root}/model")


def job_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per fold of the walk-forward evaluation (the final model is saved too)."""
    result = wf.run_walk_forward(spark, _gold(spark, data_dir), fresh_dir(spark, "job_walk_forward"), model_store=_model_store(spark))
    return result.metrics
