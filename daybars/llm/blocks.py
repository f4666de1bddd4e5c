"""Exchange of word features between documents and feature partitions in packed blocks.

Finding which features documents share means sending every feature to the task that owns
it, and the answer back. One row per feature would cost ten times its payload, so features
travel in blocks: all features that one bucket of documents sends to one feature partition
form a row of packed arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "part int, bucket int, keys binary, sizes binary, features binary"
BLOCK_SCHEMA = pa.schema(
    [("part", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("sizes", pa.binary()), ("features", pa.binary())]
)


def partitions(df: DataFrame) -> int:
    """As many buckets and feature partitions as the session has shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucketed(docs: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """``columns`` of the documents and a ``bucket``, spread by a hash of id and text.

    Equal rows share a bucket; hashing the text too keeps rows apart that only repeat an id.
    """
    key = F.xxhash64("doc_id", "text")
    return docs.select(*columns, F.pmod(key, F.lit(buckets)).cast("int").alias("bucket")).repartition(buckets, "bucket")


def pack(part: np.ndarray, key: np.ndarray, feature: np.ndarray, bucket: int) -> pa.RecordBatch:
    """One block per partition number; within a block the features are grouped by key."""
    order = np.lexsort((feature, key, part))
    part, key, feature = part[order], key[order], feature[order]
    new = np.ones(len(part), bool)
    new[1:] = (part[1:] != part[:-1]) | (key[1:] != key[:-1])
    runs = np.flatnonzero(new)
    sizes = np.diff(np.append(runs, len(part))).astype(np.uint32)
    run_part, run_key = part[runs], key[runs]
    edges = np.append(np.flatnonzero(np.diff(run_part, prepend=-1)), len(runs))
    cuts = np.append(runs, len(part))[edges]
    spans = list(zip(edges, edges[1:], cuts, cuts[1:]))
    return pa.record_batch(
        [
            pa.array([int(run_part[a]) for a, *_ in spans], pa.int32()),
            pa.array([bucket] * len(spans), pa.int32()),
            pa.array([run_key[a:b].tobytes() for a, b, *_ in spans], pa.binary()),
            pa.array([sizes[a:b].tobytes() for a, b, *_ in spans], pa.binary()),
            pa.array([feature[c:d].tobytes() for *_, c, d in spans], pa.binary()),
        ],
        schema=BLOCK_SCHEMA,
    )


def unpack(table: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, key and feature of every entry of the blocks."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    sizes = joined("sizes", np.uint32)
    lengths = pc.binary_length(table.column("keys")).to_numpy() // 8
    bucket = np.repeat(table.column("bucket").to_numpy(), lengths)
    return np.repeat(bucket, sizes), np.repeat(joined("keys", np.int64), sizes), joined("features", dtype)


def concat(batches: Iterator[pa.RecordBatch], schema: pa.Schema = BLOCK_SCHEMA) -> pa.Table:
    return pa.Table.from_batches(list(batches), schema)


def repacked(buckets: np.ndarray, keys: np.ndarray, features: np.ndarray) -> pa.Table:
    """Answers of one feature partition as blocks, one per bucket of documents."""
    batch = pack(buckets, keys, features, 0)
    return pa.table([batch["part"], batch["part"], batch["keys"], batch["sizes"], batch["features"]], schema=BLOCK_SCHEMA)


def with_answers(docs: DataFrame, answers: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply ``function(documents, answers)`` to each bucket of documents and the blocks sent back to it."""
    return docs.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(function, schema)
