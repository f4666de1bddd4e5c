"""Whole-table replacement with readers that never see a mix.

A table is a folder holding numbered snapshot folders and a small ``_CURRENT`` file that
names the live one. A write fills a new snapshot folder first and only then replaces the
pointer, so a failed or stopped write leaves the previous version readable, and a job
may read a table and write its next version in the same run. Old snapshots are kept;
retention is a separate housekeeping task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from daybars.session import fresh_dir

POINTER = "_CURRENT"


def file_system(spark: SparkSession, path: str):
    """The JVM, the Hadoop file system of ``path`` and ``path`` as its own path type."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hadoop_path


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    jvm, fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, switching from its old to its new content in one step."""
    folder, name = path.rsplit("/", 1)
    jvm, fs, target = file_system(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # FileContext.rename with OVERWRITE replaces the file in one step on HDFS and local
    # storage; object stores write a small object in one request anyway.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fc.rename(tmp, target, options)


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the live snapshot of ``table_dir``, or None when the table was never written."""
    name = read_text_file(spark, f"{table_dir}/{POINTER}")
    return None if name is None else f"{table_dir}/{name.strip()}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table_dir`` and switch readers to it."""
    name = f"snapshot-{uuid.uuid4().hex}"
    target = f"{table_dir}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    replace_text_file(df.sparkSession, f"{table_dir}/{POINTER}", name)
    return target


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the live snapshot of ``table_dir``."""
    path = current_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no snapshot written at {table_dir}")
    return spark.read.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps start from files that survive a lost executor, and several of them can use
    the table without computing it again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
