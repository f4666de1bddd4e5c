"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and writes what it keeps, so the documents
between any two stages can be looked into. Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybars.llm import queries
from daybars.llm.decontamination import leaked_items
from daybars.llm.lines import keep_lines, line_keep_bitmaps
from daybars.llm.near_duplicates import near_duplicate_groups
from daybars.llm.quality import score
from daybars.session import fresh_dir
from daybars.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return score(docs, queries.quality_weights(spark, data_dir)).where(F.col("score") >= queries.KEPT_SCORE).select(*docs.columns)


def frequent_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents hold from all of them but one."""
    kept = keep_lines(docs, line_keep_bitmaps(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; of repeated rows one stays."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    left = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return left.withColumn("row_key", F.xxhash64("text")).dropDuplicates(["doc_id", "row_key"]).select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = leaked_items(docs, read_table(spark, data_dir, "benchmark")).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak_id"]), "left_anti")


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of the remaining documents in sequences of 2048 tokens."""
    return queries.packed(docs)


STAGES = [
    ("quality", quality),
    ("frequent_lines", frequent_lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    root = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}.parquet")
        docs = read_table(spark, root, name)
    return docs
