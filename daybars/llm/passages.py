"""Removal of passages that repeat across a corpus, found through difference-cover anchors.

Positions of a document are covered by the residues ``COVER`` modulo ``PERIOD``: for any
two positions i and j some shift below the period moves both onto the cover. So two equal
windows of ``window`` words always hold an equal, covered anchor of
``window - PERIOD + 1`` words at the same place. Only anchors (4 of 13 positions) are
compared across the corpus; windows are hashed only around shared anchors, and each window
sequence keeps its first place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybars.llm import blocks
from daybars.llm.words import Words, mix, pieces, window_hashes

PERIOD = 13
COVER = (0, 1, 3, 9)
RESULT = "doc_id long, n_words long, n_removed long, kept string"
_FIRST = -(2**63)


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").cast(pa.int64()).fill_null(_FIRST).to_numpy()


def _pair(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + hashes.astype(np.uint64))


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Covered anchor positions of documents that hold a whole window, and the anchors' hashes."""
    size = window - PERIOD + 1
    hashes = window_hashes(words.hashes, size)
    row = words.row_of()[: len(hashes)]
    place = np.arange(len(hashes)) - words.rows[row]
    long_enough = words.counts()[row] >= np.maximum(window, place + size)
    at = np.flatnonzero(np.isin(place % PERIOD, COVER) & long_enough)
    return at, hashes[at]


def _distinct(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.sort(np.unique(_pair(ids, hashes), return_index=True)[1])


def _packed(ids: np.ndarray, hashes: np.ndarray, kind: type, parts: int, bucket: int) -> pa.RecordBatch:
    once = _distinct(ids, hashes)
    ids, hashes = ids[once], hashes[once]
    return blocks.pack(((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32), ids, hashes.astype(kind), bucket)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that lies in a window of words which also starts earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Earlier means a
    smaller doc_id, or the same document at an earlier word. Windows are judged on the
    texts as given. Returns one row per input row: doc_id, n_words, n_removed and ``kept``,
    the remaining words joined by single spaces.

    Null and blank texts have no words and an empty ``kept``. A null doc_id sorts first.
    Rows that repeat a doc_id share one place in the order, so neither loses words to the
    other, and exact repeats get equal results.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    parts = blocks.partitions(docs)
    held = blocks.bucketed(docs, ["doc_id", "text"], parts)

    def anchors(table: pa.Table) -> pa.Table:
        out, bucket = [], table.column("bucket")[0].as_py() if table.num_rows else 0
        for piece in pieces(table):
            words = Words(piece.column("text"))
            at, hashes = _anchors(words, window)
            out.append(_packed(_ids(piece)[words.row_of()[at]], hashes, np.uint32, parts, bucket))
        return pa.Table.from_batches(out, blocks.BLOCK_SCHEMA)

    def shared(table: pa.Table) -> pa.Table:
        buckets, ids, hashes = blocks.unpack(table, np.uint32)
        _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
        hit = count[which] > 1
        return blocks.repacked(buckets[hit], ids[hit], hashes[hit])

    def windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        out, bucket = [], table.column("bucket")[0].as_py() if table.num_rows else 0
        _, ids, hashes = blocks.unpack(answers, np.uint32)
        known = np.unique(_pair(ids, hashes))
        for piece in pieces(table):
            words = Words(piece.column("text"))
            at, anchor = _anchors(words, window)
            row = words.row_of()
            at = at[np.isin(_pair(_ids(piece)[row[at]], anchor.astype(np.uint32)), known)]
            near = np.zeros(len(row) + 1, np.int32)
            np.add.at(near, np.maximum(at - PERIOD + 1, words.rows[row[at]]), 1)
            np.add.at(near, at + 1, -1)
            start = np.flatnonzero(np.cumsum(near)[:-1] > 0)
            start = start[start + window <= words.rows[row[start] + 1]]
            full = window_hashes(words.hashes, window)[start]
            out.append(_packed(_ids(piece)[row[start]], full, np.uint64, parts, bucket))
        return pa.Table.from_batches(out, blocks.BLOCK_SCHEMA)

    def later(table: pa.Table) -> pa.Table:
        buckets, ids, hashes = blocks.unpack(table, np.uint64)
        order = np.lexsort((ids, hashes))
        buckets, ids, hashes = buckets[order], ids[order], hashes[order]
        run = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, int)
        first = np.repeat(ids[run], np.diff(np.append(run, len(ids))))
        hit = ids > first
        return blocks.repacked(buckets[hit], ids[hit], hashes[hit])

    def keep(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, ids, hashes = blocks.unpack(answers, np.uint64)
        known = np.unique(_pair(ids, hashes))
        return pa.concat_tables([_kept(piece, known, window) for piece in pieces(table)] or [_kept(table, known, window)])

    found = held.groupBy("bucket").applyInArrow(anchors, blocks.BLOCKS).groupBy("part").applyInArrow(shared, blocks.BLOCKS)
    starts = blocks.with_answers(held, found, windows, blocks.BLOCKS)
    repeats = starts.groupBy("part").applyInArrow(later, blocks.BLOCKS)
    kept = blocks.with_answers(held, repeats, keep, RESULT)
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != F.lit(_FIRST), F.col("doc_id")))


def _kept(table: pa.Table, known: np.ndarray, window: int) -> pa.Table:
    """The rows' texts without the windows in ``known`` and those that the row itself repeats."""
    words, ids = Words(table.column("text")), _ids(table)
    row, counts = words.row_of(), words.counts()
    hashes = window_hashes(words.hashes, window)
    start = np.flatnonzero(np.arange(len(hashes)) + window <= words.rows[row[: len(hashes)] + 1])
    repeat = np.ones(len(start), bool)
    repeat[_distinct(row[start], hashes[start])] = False
    start = start[repeat | np.isin(_pair(ids[row[start]], hashes[start]), known)]
    change = np.zeros(len(row) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + window, -1)
    left = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    n_left = np.bincount(row[left], minlength=len(counts))
    # A kept word brings the separator before it, unless it is the first one left of its row.
    joined = np.diff(row[left], prepend=-1) == 0
    begin, end = words.starts[left] - joined, words.ends[left]
    data = words.data.copy()
    data[begin[joined]] = 32
    mark = np.zeros(len(data) + 1, np.int8)
    np.add.at(mark, begin, 1)
    np.add.at(mark, end, -1)
    data = data[np.cumsum(mark, dtype=np.int8)[:-1] > 0]
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(np.bincount(row[left], weights=end - begin, minlength=len(counts)), out=offsets[1:])
    kept = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
    return pa.table({"doc_id": ids, "n_words": counts, "n_removed": counts - n_left, "kept": kept})
