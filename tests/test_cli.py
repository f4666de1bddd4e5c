import os

from daybars import cli
from daybars.sources.snapshots import read_snapshot


def test_load_run_fails_when_a_document_fails(spark, data_root, scratch):
    documents = os.path.join(data_root, "sf0.001", "price_documents.parquet")
    assert cli.main(["load", "--documents", documents, "--tables", scratch]) == 1


def test_transform_run_reports_quality_without_failing(spark, data_root, scratch):
    loads = os.path.join(data_root, "sf0.001", "bar_loads.parquet")
    assert cli.main(["transform", "--loads", loads, "--tables", scratch]) == 0


def test_daily_refresh_run_fails_on_failed_items(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    args = ["daily", "--responses", os.path.join(sf, "price_responses.parquet"),
            "--documents", os.path.join(sf, "price_documents.parquet"),
            "--store", f"{scratch}/store", "--tables", f"{scratch}/tables"]
    assert cli.main(args) == 1


def test_load_of_a_prefix_keeps_all_other_bars(spark, data_root, scratch):
    documents = os.path.join(data_root, "sf0.001", "price_documents.parquet")
    cli.main(["load", "--documents", documents, "--tables", scratch])
    keys = {tuple(r) for r in read_snapshot(spark, f"{scratch}/bronze").select("ticker", "bar_date").collect()}
    cli.main(["load", "--documents", documents, "--tables", scratch, "--prefix", "2026/"])
    assert {tuple(r) for r in read_snapshot(spark, f"{scratch}/bronze").select("ticker", "bar_date").collect()} == keys
