"""Tables stored by the month of a date column and updated a few months at a time.

A table with a ``ticker`` column is a folder of version folders and a small manifest that names, for every month, the
version folder that holds it. A write fills a new version folder with the months that change
and then replaces the manifest in one step. So readers see all months of a write or none, a job
may read the months that it is about to replace, and a job stopped at any point leaves the last
complete table, on which it can be run again. Superseded folders are kept; retention is a
separate housekeeping task.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybars.sources.snapshots import file_system, read_text_file, replace_text_file

MONTH = "bar_month"
MANIFEST = "_MONTHS"
UNDATED = "undated"
LONG_HISTORY = 240


def _month(date_col: str) -> F.Column:
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(UNDATED))


def live_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each month; empty when the table was never written."""
    return json.loads(read_text_file(spark, f"{path}/{MANIFEST}") or "{}")


def exists(spark: SparkSession, path: str) -> bool:
    return read_text_file(spark, f"{path}/{MANIFEST}") is not None


def read_folders(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    """The rows of some month folders; without folders an empty table."""
    if not folders:
        return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    return spark.read.schema(schema).parquet(*sorted(folders))


def read_by_month(spark: SparkSession, path: str, schema: StructType, months: list[str] | None = None) -> DataFrame:
    """The table, or only some of its months; those it doesn't hold have no rows.

    Folders are read by name, so the store never lists the months that aren't needed.
    """
    live = live_folders(spark, path)
    wanted = live if months is None else set(months) & set(live)
    return read_folders(spark, [live[m] for m in wanted], schema)


def distinct_months(df: DataFrame, date_col: str = "bar_date") -> list[str]:
    """Months holding ``df``'s dates: bounded by the calendar, so fine on the driver."""
    return [r[0] for r in df.select(_month(date_col)).distinct().collect()]


def write_version(df: DataFrame, path: str, date_col: str = "bar_date") -> dict[str, str]:
    """Write rows to a new version folder that nothing reads yet; returns its folder for each month.

    Rows are gathered by month before they are written. With more shuffle partitions than
    ``LONG_HISTORY`` has months, each month is spread by ticker over several tasks and files.
    """
    spark, version = df.sparkSession, f"{path}/version-{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.hash("ticker"), F.lit(max(1, tasks // LONG_HISTORY)))
    dated = df.withColumn(MONTH, _month(date_col))
    dated.repartition(tasks, MONTH, share).write.partitionBy(MONTH).parquet(version)
    _, fs, folder = file_system(spark, version)
    names = [x.getPath().getName() for x in fs.listStatus(folder) if x.isDirectory()]
    return {name.split("=", 1)[1]: f"{version}/{name}" for name in names}


def publish(spark: SparkSession, path: str, folders: dict[str, str]) -> None:
    """Make ``folders`` the table: the one step that readers notice."""
    replace_text_file(spark, f"{path}/{MANIFEST}", json.dumps(folders, indent=1, sort_keys=True))


def write_by_month(df: DataFrame, path: str, date_col: str = "bar_date") -> None:
    """Write a whole table, replacing any earlier one."""
    publish(df.sparkSession, path, write_version(df, path, date_col))


def replace_months(df: DataFrame, path: str, date_col: str = "bar_date", months: list[str] | None = None) -> None:
    """Replace the months present in ``df``, and any others named in ``months``, with exactly its rows."""
    kept = {m: folder for m, folder in live_folders(df.sparkSession, path).items() if m not in (months or [])}
    publish(df.sparkSession, path, kept | write_version(df, path, date_col))
