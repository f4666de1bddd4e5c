"""Each operator applied to a whole table of a data folder, with production parameters.

The results carry ids, counts and digests instead of texts, so that they stay small and two
runs can be compared.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybars.llm.byte_bpe import decode, encode
from daybars.llm.decontamination import leaked_items
from daybars.llm.edited_texts import fingerprint_edits
from daybars.llm.fill_in_middle import fill_in_middle, restored
from daybars.llm.language_model import score_texts
from daybars.llm.lines import keep_lines, line_keep_bitmaps
from daybars.llm.near_duplicates import near_duplicate_groups
from daybars.llm.packing import pack, token_pieces
from daybars.llm.passages import remove_repeated_passages
from daybars.llm.personal_data import find_personal_data, span_digests
from daybars.llm.quality import labelled_sample, score, train
from daybars.sources.tables import read_table

CAPACITY = 2048
QUALITY_FOLDS = 4
MODEL_FOLDS = 7
HELD_OUT_FOLD = 2
KEPT_SCORE = 0.7


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rank_file() -> str:
    """The byte-level vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in as few 2048-token sequences as possible."""
    return packed(read_table(spark, data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Pieces of the documents with a checksum of their ids and their place in a sequence."""
    pieces = token_pieces(docs, word_tokenizer(), CAPACITY)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), CAPACITY)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words seen earlier are removed."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of each document, at a similarity of 0.75 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=75)


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines found in three or more documents are removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = keep_lines(docs, line_keep_bitmaps(docs, min_docs=3, min_chars=20))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, with their estimated likeness."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold, verbatim or re-parameterised."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    docs = read_table(spark, data_dir, "documents")
    return span_digests(docs, find_personal_data(docs))


def _held_out(doc_id: str, folds: int) -> Column:
    """Whether a document stays out of training; a null id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == HELD_OUT_FOLD, F.lit(False))


def quality_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    """The quality classifier, learned from the labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out("doc_id", QUALITY_FOLDS))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    return train(labelled_sample(read_table(spark, data_dir, "documents"), labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a quarter of the labels is held out to measure it."""
    scored = score(read_table(spark, data_dir, "documents").select("doc_id", "text"), quality_weights(spark, data_dir))
    kept = (F.col("score") >= KEPT_SCORE).cast("int")
    return scored.select("doc_id", _held_out("doc_id", QUALITY_FOLDS).alias("held_out"), "score", kept.alias("predicted"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document; one in seven is held out of training."""
    held_out = _held_out("doc_id", MODEL_FOLDS)
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Number of runs and the longest one of each text, with digests of all runs and of what is left."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_for_filling_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of each document after the fill-in-the-middle transformation, and its way back."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level tokens, and a digest of the text they decode to."""
    decoded = decode(encode(read_table(spark, data_dir, "documents"), rank_file()), rank_file())
    n_tokens = F.floor(F.octet_length("ids") / 4).alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
