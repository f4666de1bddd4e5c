"""Command-line runner for the scheduled jobs; exits 1 when the run failed.

    spark-submit -m daybars.cli ingest    --responses P --store ROOT --tables ROOT
    spark-submit -m daybars.cli backfill  --watchlist P --history P --store ROOT --tables ROOT
    spark-submit -m daybars.cli load      --documents P --tables ROOT [--prefix 2026/]
    spark-submit -m daybars.cli transform --loads P --tables ROOT
    spark-submit -m daybars.cli train     --loads P --tables ROOT [--start 2010 --first-test 2024]
    spark-submit -m daybars.cli daily     --responses P --documents P --store ROOT --tables ROOT
    spark-submit -m daybars.cli initial   --watchlist P --history P --store ROOT --tables ROOT

Inputs are Parquet tables; outputs are snapshot tables (and raw files for ingest and
backfill). A run fails when any item failed (ingest, backfill, load) or when training
has no rows or no folds; data-quality failures are reported, not fatal.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from daybars.session import apply_conf


def _verdict(summary) -> bool:
    """True when the run failed, printing the summary rows."""
    rows = summary.collect()
    for row in rows:
        print(row.asDict())
    return any(row["any_failed"] for row in rows)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daybars")
    sub = parser.add_subparsers(dest="job", required=True)
    ingest = sub.add_parser("ingest")
    ingest.add_argument("--responses", required=True)
    ingest.add_argument("--store", required=True)
    ingest.add_argument("--tables", required=True)
    backfill = sub.add_parser("backfill")
    backfill.add_argument("--watchlist", required=True)
    backfill.add_argument("--history", required=True)
    backfill.add_argument("--store", required=True)
    backfill.add_argument("--tables", required=True)
    load = sub.add_parser("load")
    load.add_argument("--documents", required=True)
    load.add_argument("--tables", required=True)
    load.add_argument("--prefix", default="")
    load.add_argument("--precedence", choices=["path", "last_refreshed"], default="path")
    transform = sub.add_parser("transform")
    transform.add_argument("--loads", required=True)
    transform.add_argument("--tables", required=True)
    train = sub.add_parser("train")
    train.add_argument("--loads", required=True)
    train.add_argument("--tables", required=True)
    train.add_argument("--start", type=int, default=2010)
    train.add_argument("--first-test", type=int, default=2024)
    daily = sub.add_parser("daily")
    daily.add_argument("--responses", required=True)
    daily.add_argument("--documents", required=True)
    daily.add_argument("--store", required=True)
    daily.add_argument("--tables", required=True)
    initial = sub.add_parser("initial")
    initial.add_argument("--watchlist", required=True)
    initial.add_argument("--history", required=True)
    initial.add_argument("--store", required=True)
    initial.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    spark = apply_conf(SparkSession.builder.appName(f"daybars-{args.job}").getOrCreate())
    now = dt.datetime.now(dt.timezone.utc)
    if args.job == "ingest":
        from daybars.plans.ingest import run_ingest

        result = run_ingest(spark, spark.read.parquet(args.responses), args.store, args.tables)
        failed = _verdict(result.summary)
    elif args.job == "backfill":
        from daybars.plans.backfill import run_backfill

        result = run_backfill(
            spark, spark.read.parquet(args.watchlist), spark.read.parquet(args.history), args.store, args.tables
        )
        failed = _verdict(result.summary)
    elif args.job == "load":
        from daybars.plans.load import run_load
        from daybars.sources.snapshots import current_snapshot, read_snapshot

        # A prefix names a part of the documents, so stored bars of all others must stay.
        bronze = f"{args.tables}/bronze"
        existing = read_snapshot(spark, bronze) if args.prefix and current_snapshot(spark, bronze) else None
        result = run_load(
            spark, spark.read.parquet(args.documents), args.tables, now, args.prefix, args.precedence, existing
        )
        failed = _verdict(result.summary)
    elif args.job == "daily":
        from daybars.plans.daily_refresh import run_daily_refresh

        result = run_daily_refresh(
            spark, spark.read.parquet(args.responses), spark.read.parquet(args.documents), args.store, args.tables, now
        )
        result.transform.quality.show(truncate=False)
        failed = result.failed()
    elif args.job == "initial":
        from daybars.plans.backfill import history_to_bronze

        backfill, load = history_to_bronze(
            spark, spark.read.parquet(args.watchlist), spark.read.parquet(args.history), args.store, args.tables, now
        )
        failed = _verdict(backfill.summary) | _verdict(load.summary)
    elif args.job == "transform":
        from daybars.plans.transform import run_transform

        result = run_transform(spark, spark.read.parquet(args.loads), args.tables)
        result.quality.show(truncate=False)
        failed = False
    else:
        from daybars.operators.silver import silver_dedup
        from daybars.operators.features import gold_features
        from daybars.plans.walk_forward import run_walk_forward

        gold = gold_features(silver_dedup(spark.read.parquet(args.loads)))
        try:
            result = run_walk_forward(spark, gold, args.tables, args.start, args.first_test)
        except ValueError as error:
            print(f"training failed: {error}", file=sys.stderr)
            return 1
        result.metrics.show(truncate=False)
        result.summary.show(truncate=False)
        failed = False
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
