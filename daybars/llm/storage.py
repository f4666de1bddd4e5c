"""Intermediate tables on the shared storage that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybars.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of an executor, and several of
    them can use the table without computing it again.
    """
    path = f"{fresh_dir(df.sparkSession, name)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
