"""Signals for the next trading day, from the saved final model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybars.operators.boosted_trees import BoostedTrees
from daybars.operators.direction_model import load_model, probability_up
from daybars.schemas import FEATURES
from daybars.sources.snapshots import read_snapshot, write_snapshot


def score_day(gold: DataFrame, model: BoostedTrees, as_of: dt.date) -> DataFrame:
    """Probability of an up day for every gold row of ``as_of``; NULL where a feature is missing."""
    complete = F.forall(F.array(*FEATURES), lambda x: x.isNotNull())
    rows = gold.where(F.col("bar_date") == F.lit(as_of)).withColumn("complete", complete).fillna(0.0, FEATURES)
    scored = probability_up(model, rows)
    return scored.select("ticker", "bar_date", "close", *(F.when(F.col("complete"), F.col(x)).alias(x) for x in ("probability", "predicted")))


def run_daily_signals(spark: SparkSession, gold: DataFrame, model_path: str, table_root: str, as_of: dt.date | None = None) -> DataFrame:
    """Score the latest day, or ``as_of``, and store its signals, replacing only those of that day.

    ``gold`` must hold features that reach back over the full history. Nothing is fitted.
    """
    as_of = as_of or gold.agg(F.max("bar_date")).first()[0]
    table = f"{table_root}/signals/bar_date={as_of}"
    write_snapshot(score_day(gold, load_model(spark, model_path), as_of), table)
    return read_snapshot(spark, table)
