"""Fill-in-the-middle transformation of training texts.

A text is cut at two random places into prefix, middle and suffix, and the middle moves to the
end behind markers, so that a model learns to fill gaps. Cuts fall between units (a word with the
white space before it), never within a word.

The place of the k-th cut comes from a learned index: line segments with a bounded error predict
where a unit ends, and one signed byte per unit corrects the prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybars.llm.words import _SPACE, pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class RankIndex:
    """Ascending ``offsets`` by their rank, as line segments and a small residual for each.

    A segment that misses one of its offsets by more than ``BOUND`` is cut in half, until none does.
    """

    BOUND = 127

    def __init__(self, offsets: np.ndarray):
        self.first = np.zeros(min(1, len(offsets)), np.int64)
        rank = np.arange(len(offsets))
        while True:
            ends = np.append(self.first[1:], len(offsets))
            self.start = offsets[self.first]
            self.slope = (offsets[ends - 1] - self.start) / np.maximum(1, ends - 1 - self.first)
            missed = offsets - self._predict(rank)
            wide = np.maximum.reduceat(np.abs(missed), self.first) > self.BOUND if len(offsets) else np.zeros(0, bool)
            if not wide.any():
                break
            self.first = np.sort(np.append(self.first, (self.first + ends)[wide] // 2))
        self.residual = missed.astype(np.int8)

    def _predict(self, rank: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, rank, "right") - 1
        return self.start[segment] + np.floor(self.slope[segment] * (rank - self.first[segment])).astype(np.int64)

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        return self._predict(rank) + self.residual[rank]


def unit_boundaries(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of each text followed by the ends of its units, and the rank of each text's start.

    White space at the end of a text is a unit of its own.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    space = _SPACE[data]
    ends = np.flatnonzero(np.where(space, edge[1:], edge[1:] | np.append(space[1:], True))) + 1
    counts = np.diff(np.searchsorted(ends, rows, "right"))
    first = np.cumsum(counts + 1) - counts - 1
    boundaries = np.zeros(len(ends) + len(counts), np.int64)
    is_start = np.zeros(len(boundaries), bool)
    is_start[first] = True
    boundaries[is_start], boundaries[~is_start] = rows[:-1], ends
    return boundaries, np.append(first, len(boundaries))


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``suffix_first`` percent of these with the suffix first.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, n_units, ``form`` (plain, psm or spm), prefix_chars and middle_chars (null if
    plain) and ``output``. All choices depend on ``seed`` and doc_id alone, so rows that share a
    doc_id are cut alike. A null doc_id is a value like others. Null and empty texts, and texts
    that hold one of the markers already, stay as they are; null becomes empty.
    """
    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]

    def rearranged(piece: pa.RecordBatch) -> pa.RecordBatch:
        data, rows = text_bytes(piece.column("text"))
        ids = piece.column("doc_id").to_pylist()
        boundaries, first = unit_boundaries(data, rows)
        index = RankIndex(boundaries)
        n = np.diff(first) - 1
        digests = b"".join(sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
        draws = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)
        cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        low, high = (index[first[:-1] + cuts[:, k]] for k in (0, 1))
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        raw, forms, texts = data.tobytes(), [], []
        moved = (draws[:, 2] % 100 < rate) & (n > 0)
        for a, b, c, d, move, order in zip(rows.tolist(), low.tolist(), high.tolist(), rows[1:].tolist(), moved.tolist(), (draws[:, 3] % 100).tolist()):
            text = raw[a:d]
            if not move or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                forms.append(PLAIN)
                texts.append(text)
                continue
            prefix, middle, suffix = PREFIX.encode() + raw[a:b], MIDDLE.encode() + raw[b:c], SUFFIX.encode() + raw[c:d]
            forms.append(SUFFIX_FIRST if order < suffix_first else PREFIX_FIRST)
            texts.append(suffix + prefix + middle if order < suffix_first else prefix + suffix + middle)
        plain = np.array([x == PLAIN for x in forms], bool)
        sizes = [pa.array(chars[b] - chars[a], pa.int64(), mask=plain) for a, b in ((rows[:-1], low), (low, high))]
        return pa.record_batch([piece.column("doc_id"), pa.array(n, pa.int64()), pa.array(forms, pa.string()), *sizes, pa.array(texts, pa.binary()).cast(pa.string())], names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield rearranged(piece)

    kinds = [docs.schema["doc_id"].dataType.simpleString(), "long", "string", "long", "long", "string"]
    return docs.select("doc_id", "text").mapInArrow(apply, ", ".join(map(" ".join, zip(names, kinds))))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output; a column expression."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    first, second, last = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == PREFIX_FIRST, F.concat(first, last, second)).when(form == SUFFIX_FIRST, F.concat(second, last, first)).otherwise(output)
