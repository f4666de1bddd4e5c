"""Sensitivity of fingerprints to edits: each document against itself with a new last third."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybars.llm import blocks
from daybars.llm.fingerprints import fingerprints, likeness


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows (range, place, real, doc_id, text, next_text) in descending order of doc_id.

    The order is cut into ranges of about equally many documents. Each range also gets the
    first row of the following one, marked as not ``real``, so that every document finds its
    neighbour within its own range and no task sorts the whole table. The last document's
    neighbour is the first. A null doc_id comes last; rows that share a doc_id are ordered by
    text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = blocks.partitions(docs)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    cuts = F.array(*(F.lit(x).cast("long") for x in sorted(set(cuts))))
    docs = docs.withColumn("range", F.size(F.filter(cuts, lambda cut: cut < F.col("doc_id"))))

    heads = docs.groupBy("range").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy(F.desc("range"))  # one row per range
    heads = heads.select("head", F.coalesce(F.lag("range").over(order), F.min("range").over(Window.partitionBy())).alias("before"))
    same = docs["doc_id"].eqNullSafe(heads["head"])
    heads = docs.join(F.broadcast(heads), same).groupBy("before", "head").agg(F.max("text").alias("text"))
    rows = docs.withColumn("real", F.lit(True)).unionByName(
        heads.select(F.col("head").alias("doc_id"), "text", F.col("before").alias("range"), F.lit(False).alias("real"))
    )
    within = Window.partitionBy("range").orderBy(F.desc("real"), F.desc("doc_id"), F.desc("text"))
    return rows.select("*", F.row_number().over(within).alias("place"), F.lead("text").over(within).alias("next_text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and measure how alike they are.

    The edited text has its last third (rounded down, in characters) replaced by as many
    characters from the start of the next document in descending order of doc_id. Returns
    doc_id, n_chars, edited_text's SHA-256, both fingerprints, ``near_edited`` and
    ``near_next`` (likeness to the next document). Null texts count as empty; equal texts have
    equal fingerprints; an empty table gives an empty result. Other columns are not read.
    """
    rows = with_next_text(docs).withColumn("n_chars", F.length("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.expr("left(text, n_chars - int(floor(n_chars / 3)))"), F.substr("next_text", F.lit(1), third))
    rows = rows.withColumn("edited", F.coalesce(edited, F.lit("")))
    # Terms are grouped by two numbers only, as every sample of every term carries its keys.
    keys = ["range", "place"]
    signed = fingerprints(rows, keys, "text", "edited").withColumnRenamed("fingerprint_2", "edited_fingerprint")
    facts = rows.select(*keys, "real", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    signed = facts.join(signed, keys)
    following = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("place"))
    signed = signed.withColumn("next_fingerprint", following).where("real")
    return signed.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
