"""Stretches of text in which a phrase repeats over and over, found with a suffix array.

A run is a longest stretch of words with a period: each word equals the one ``period`` words
before. Runs are found from squares, a phrase followed by itself. Every run ends in a square that
can't be moved one word to the right, and such a square shows in the suffix array: the suffixes
that begin with its two halves have exactly the phrase in common. So for each interval of suffixes
with a common beginning of ``depth`` words, the suffixes of its smaller parts look up whether the
one ``depth`` words away lies in another part. Intervals are ranges of the array; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybars.llm.words import Words, mix, pieces

AT_A_TIME = 1 << 20
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a sequence in sorted order, and the place of each suffix in that order.

    Suffixes that agree on their first ``size`` words are sorted by what follows, with ``size``
    doubling until none agree.
    """
    n, size = len(codes), 1
    order = np.argsort(codes, kind="stable")
    new = np.append(True, codes[order[1:]] != codes[order[:-1]])[:n]
    place = np.zeros(n + 1, np.int64)
    place[n] = -1
    place[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    slots = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(slots):
        at = order[slots]
        key = place[at] * (n + 1) + place[np.minimum(at + size, n)] + 1
        sort = np.argsort(key, kind="stable")
        at, key = at[sort], key[sort]
        order[slots] = at
        new = np.append(True, key[1:] != key[:-1])
        place[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        size *= 2
    return order, place[:n]


def common_beginnings(codes: list[int], order: list[int], place: list[int]) -> list[int]:
    """For each place in the suffix array: how many words the suffix shares with the one before."""
    shared, size = [0] * len(codes), 0
    codes = [*codes, -1]
    for i, at in enumerate(place):
        if not at:
            size = 0
            continue
        j = order[at - 1]
        while codes[i + size] == codes[j + size]:
            size += 1
        shared[at] = size
        size -= size > 0
    return shared


def _intervals(shared: list[int]) -> tuple[np.ndarray, ...]:
    """Splits of intervals: (depth, begin of the left part, begin of the right part, end).

    Each place that shares ``depth`` words with the one before splits the range of suffixes with
    that beginning in two. An interval of many parts is split once before each part but the first.
    """
    splits, open_ = [], [(0, 0, 0)]  # depth, begin, split
    for k, depth in enumerate([*shared[1:], 0], 1):
        while open_[-1][0] > depth:
            splits.append((*open_.pop(), k))
        if depth:
            open_.append((depth, open_[-1][2], k))
        else:
            open_ = [(0, 0, k)]
    found = np.array(splits, np.int64).reshape(-1, 4)
    return found[:, 0], found[:, 1], found[:, 2], found[:, 3]


def branching_squares(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and phrase length of every square whose next word breaks the period."""
    order, place = suffix_array(codes)
    depth, begin, split, end = _intervals(common_beginnings(codes.tolist(), order.tolist(), place.tolist()))
    left = split - begin <= end - split
    small, other, stop = np.where(left, begin, split), np.where(left, split, begin), np.where(left, end, split)
    sizes = np.where(left, split - begin, end - split)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_A_TIME)) + 1
    for part in np.split(np.arange(len(sizes)), cuts):
        n = sizes[part]
        which = np.repeat(part, n)
        suffix = order[np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + small[which]]
        for away in (depth[which], -depth[which]):
            target = suffix + away
            inside = np.flatnonzero((target >= 0) & (target < len(codes)))
            at = place[target[inside]]
            hit = inside[(at >= other[which[inside]]) & (at < stop[which[inside]])]
            yield np.minimum(suffix[hit], target[hit]), depth[which[hit]]


def runs_of(codes: np.ndarray, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and least period of the runs of a sequence, in order of start and period.

    A square rotates to the left for as long as the period holds. Squares that end together
    belong to one run if their phrase is a multiple of its period.
    """
    found = [(start + 2 * period, period) for starts, periods in branching_squares(codes) for start, period in zip(starts.tolist(), periods.tolist())]
    words, runs = codes.tolist() if found else [], []
    for end, squares in groupby(sorted(set(found)), key=lambda x: x[0]):
        own: list[tuple[int, int]] = []
        for _, period in squares:
            if any(period % p == 0 and end - 2 * period >= s for s, p in own):
                continue
            start = end - 2 * period
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            own.append((start, period))
            if end - start >= max(min_length, min_repeats * period):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda x: (x[0], x[2]))


def collapse_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Find the runs of each text and collapse each of them to its first phrase.

    A run counts from ``min_length`` words and ``min_repeats`` periods on. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: doc_id,
    n_words, ``runs`` (start, length and period in words, ordered by start and period) and
    ``collapsed``: the words left, joined by single spaces, without those that lie in any run
    behind its first period. Null and blank texts have no words; repeated rows get equal results.
    """

    def collapsed(piece: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(piece.column("text"))
        row = words.row_of()
        # Words of different texts count as different, so no run crosses from one text into the next.
        codes = np.unique(mix(words.hashes + mix(row.astype(np.uint64) + np.uint64(1))), return_inverse=True)[1]
        runs = runs_of(codes, min_length, min_repeats)
        change = np.zeros(len(row) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        left = np.cumsum(change)[:-1] == 0
        raw, texts = words.data.tobytes(), []
        spans = list(zip(words.starts[left].tolist(), words.ends[left].tolist()))
        edges = np.append(0, np.cumsum(left))[words.rows].tolist()
        for a, b in zip(edges, edges[1:]):
            texts.append(b" ".join([raw[x:y] for x, y in spans[a:b]]))
        runs = np.array(runs, np.int64).reshape(-1, 3)
        of = row[runs[:, 0]]
        fields = [runs[:, 0] - words.rows[of], runs[:, 1], runs[:, 2]]
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(RUNS.value_type)))
        return pa.record_batch([piece.column("doc_id"), pa.array(words.counts(), pa.int64()), lists.cast(RUNS), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield collapsed(piece)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
