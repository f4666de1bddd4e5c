"""A text quality classifier on learned subword embeddings.

A document is the mean of the vectors of its words, of its words with repeated ones marked, of
its 3- to 5-byte sequences and of an end mark, all hashed into ``BUCKETS`` rows; each of these
kinds has an equal part in the mean. A softmax layer on the mean gives the classes. Both are trained together by stochastic gradient descent on a
bounded sample of labelled documents. Because the layer is linear in the mean, each row reduces
to one number after training, and scoring is a table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybars.llm.words import Words, pieces

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3, 4, 5)
END, REPEAT = 0, 1
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: its rows in the table, and where each document's begin and end."""
    words = Words(texts)
    rows = len(texts)
    yield np.full(rows, END), np.arange(rows), np.arange(rows) + 1
    index = (words.hashes % np.uint64(BUCKETS)).astype(np.int32)
    yield index, words.rows[:-1], words.rows[1:]
    same = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(index)]
    yield np.where(same, REPEAT, index), words.rows[:-1], words.rows[1:]
    edges = np.append(0, np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False)))
    data = words.data.astype(np.uint32)
    for n in GRAMS:
        size = max(0, len(data) - n + 1)
        mixed = np.full(size, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ data[k : k + size]) * np.uint32(_MULTIPLIERS[k])
            mixed ^= mixed >> np.uint32(15)
        last = np.maximum(edges[1:] - n + 1, edges[:-1])
        yield (mixed % np.uint32(BUCKETS)).astype(np.int32), np.minimum(edges[:-1], size), np.minimum(last, size)


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows of one document and their shares in its mean."""
    kinds = [x[a[0] : b[0]] for x, a, b in _features(pa.array([text], pa.string()))]
    shares = np.concatenate([np.full(len(x), 1 / (len(kinds) * max(1, len(x)))) for x in kinds])
    index, which = np.unique(np.concatenate(kinds), return_inverse=True)
    return index.astype(np.int32), np.bincount(which, shares).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> DataFrame:
    """At most ``max_rows`` rows (text, label): the labelled texts with the least hash.

    ``labels`` has doc_id and label. The choice is made on hashes, so that only the chosen texts
    leave their place. Null texts count as empty; of texts that repeat with the same label one is
    taken. Documents without a label are ignored.
    """
    hashed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    chosen = hashed.select("doc_id", "text_key").join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
    chosen = chosen.select("text_key", "label").distinct().orderBy("text_key", "label").limit(max_rows)
    return hashed.select("text", "text_key").join(F.broadcast(chosen), "text_key").groupBy("text_key", "label").agg(F.first("text").alias("text")).select("text", "label")


def train(labelled: DataFrame, max_rows: int = 3000, epochs: int = 4, rate: float = 0.5) -> np.ndarray:
    """Learn from ``labelled`` (text, label 0 or 1): one weight per table row.

    At most ``max_rows`` documents are used, those with the least hash of their text, so that
    the fit takes the same memory for any table. One task fits them; only the weights leave it.
    Rows without a label are ignored. Without any labelled row all weights are 0 and every score
    is 0.5.
    """
    text = F.coalesce("text", F.lit(""))
    sample = labelled.where("label is not null").select(text.alias("text"), F.col("label").cast("int").alias("label"), F.xxhash64(text).alias("text_key"))
    sample = sample.orderBy("text_key", "label").limit(max_rows)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text_key", "ascending"), ("label", "ascending")])
        return pa.table({"weights": [_fitted(table.column("text").to_pylist(), table.column("label").to_pylist(), epochs, rate).tobytes()]})

    fitted = sample.groupBy().applyInArrow(fit, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32) if fitted else np.zeros(BUCKETS, np.float32)


def _fitted(texts: list[str], labels: list[int], epochs: int, rate: float) -> np.ndarray:
    """One weight per table row, from gradient descent over the texts in a shuffled order."""
    documents = [(*_counted(text), label) for text, label in zip(texts, labels)]
    random = np.random.Generator(np.random.PCG64(5))
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((2, DIMENSIONS), np.float32)
    steps, step = max(1, epochs * len(documents)), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            index, share, label = documents[i]
            now = rate * (1 - step / steps)
            own = vectors[index]
            mean = share @ own
            odds = np.exp(layer @ mean - (layer @ mean).max())
            error = odds / odds.sum()
            error[label] -= 1
            vectors[index] = own - now * (error @ layer)
            layer -= now * np.outer(error, mean)
            step += 1
    return vectors @ (layer[1] - layer[0])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score``: the probability of label 1 given the whole text alone.

    Null counts as empty; an empty text is judged by its end mark. All columns are kept, a
    former ``score`` is replaced.
    """
    docs = docs.drop("score")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                means = []
                for index, first, last in _features(piece.column("text")):
                    sums = np.append(0.0, np.cumsum(weights[index], dtype=np.float64))
                    means.append((sums[last] - sums[first]) / np.maximum(1, last - first))
                yield piece.append_column("score", pa.array(1 / (1 + np.exp(-np.mean(means, axis=0)))))

    return docs.mapInArrow(apply, docs.select("*", F.lit(0.0).alias("score")).schema)
