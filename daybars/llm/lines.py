"""Removal of lines that many documents repeat, decided on sorted line hashes.

The hashes of all lines are spread over ranges of (hash, document) and sorted, the document
with the largest id first. One pass over each range then sees a line's documents together,
keeps the first and marks the others. Text never moves: the result is one compressed bitmap
of kept lines per document. A very frequent line spans several ranges; its counts are added
up over the ranges' ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybars.llm import blocks
from daybars.llm.storage import stored
from daybars.llm.words import _LOWER, _SPACE, pieces, span_hashes, text_bytes

_FIRST = -(2**63)


def _row_key() -> F.Column:
    """Identifies a row by id and text, so that rows which only repeat an id stay apart."""
    return F.xxhash64("doc_id", "text")


def _long_lines(min_chars: int):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                data, rows = text_bytes(piece.column("text"))
                solid = np.flatnonzero(~_SPACE[data])
                breaks = np.flatnonzero(data == 10)
                starts = np.sort(np.concatenate([rows[:-1], breaks + 1]))
                ends = np.sort(np.concatenate([rows[1:], breaks]))
                row = np.repeat(np.arange(len(rows) - 1), np.diff(np.searchsorted(breaks, rows)) + 1)
                line = np.arange(len(row)) - np.searchsorted(row, row)
                a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
                full = np.flatnonzero(b > a)
                starts, ends = solid[a[full]], solid[b[full] - 1] + 1
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                long = chars[ends] - chars[starts] >= min_chars
                full = full[long]
                hashes = span_hashes(_LOWER[data], starts[long], ends[long])
                yield pa.record_batch(
                    {
                        "line_hash": hashes.view(np.int64),
                        "doc_id": piece.column("doc_id").take(row[full]),
                        "row_key": piece.column("row_key").take(row[full]),
                        "line": line[full].astype(np.int32),
                    }
                )

    return extract


def _mark(min_docs: int):
    """Stream a sorted range. Lines between its first and last hash are decided here.

    Those two hashes may go on in the neighbouring ranges; their lines are passed on as
    undecided, with a 1 at the first line of each document.
    """
    schema = pa.schema([("row_key", pa.int64()), ("line", pa.int32()), ("open_hash", pa.int64()), ("doc_id", pa.int64()), ("new_doc", pa.int32())])

    def rows(held: np.ndarray, undecided: bool, previous: int | None) -> pa.RecordBatch:
        h, doc, key, line = held
        new = np.append(previous is None or doc[0] != previous, doc[1:] != doc[:-1]).astype(np.int32) if len(doc) else np.zeros(0, np.int32)
        return pa.record_batch([key, line.astype(np.int32), pa.array(h, mask=np.full(len(h), not undecided)), doc, new], schema=schema)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        first_doc = None
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            held = np.hstack([held, np.array([batch.column(k).to_numpy() for k in range(4)], np.int64)])
            if first is None:
                first = held[0, 0]
            cut = np.searchsorted(held[0], first, "right")
            if cut:  # the first hash of the range
                yield rows(held[:, :cut], True, first_doc)
                first_doc = held[1, cut - 1]
                held = held[:, cut:]
            if not held.shape[1]:
                continue
            cut = np.searchsorted(held[0], held[0, -1], "left")
            done, held = held[:, :cut], held[:, cut:]
            if cut:
                run = np.flatnonzero(np.append(True, done[0, 1:] != done[0, :-1]))
                sizes = np.diff(np.append(run, cut))
                new = np.append(True, (done[1, 1:] != done[1, :-1]) | (done[0, 1:] != done[0, :-1]))
                docs = np.repeat(np.add.reduceat(new.astype(np.int64), run), sizes)
                drop = (docs >= min_docs) & (done[1] != np.repeat(done[1, run], sizes))
                yield rows(done[:, drop], False, None)
        if held.shape[1]:
            yield rows(held, True, None)

    return stream


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, dropped = batch.column("n_lines").to_pylist(), batch.column("dropped").to_pylist()
        maps, sizes = [], []
        for n, lines in zip(counts, dropped):
            keep = np.ones(n, bool)
            if lines:
                keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            sizes.append(len(lines or ()))
        yield pa.record_batch({"row_key": batch.column("row_key"), "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(sizes, pa.int64()), "keep": pa.array(maps, pa.binary())})


def line_keep_bitmaps(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """One bitmap per document that says which of its lines stay.

    A line's key is the line stripped of white space at both ends, with A-Z lowered. Keys of
    at least ``min_chars`` characters found in at least ``min_docs`` documents lose all lines
    but those of the document with the largest doc_id.

    ``docs`` needs ``doc_id`` and ``text``. Returns row_key, n_lines, n_dropped and ``keep``
    (zlib-compressed bits, first line first), one row per distinct (doc_id, text); apply them
    with :func:`keep_lines`. A null or empty text is one empty line. Rows that share a doc_id
    count as one document; a null doc_id is the smallest.
    """
    parts = blocks.partitions(docs)
    keyed = docs.select(F.coalesce("doc_id", F.lit(_FIRST)).alias("doc_id"), "text", _row_key().alias("row_key"))
    lines = keyed.mapInArrow(_long_lines(min_chars), "line_hash long, doc_id long, row_key long, line int")
    order = ["line_hash", F.desc("doc_id")]
    ranges = lines.repartitionByRange(parts, *order).sortWithinPartitions(*order, "row_key", "line")
    marks = stored(ranges.mapInArrow(_mark(min_docs), "row_key long, line int, open_hash long, doc_id long, new_doc int"), "line_marks")

    undecided = marks.where("open_hash is not null")
    # At most two hashes per range are undecided, so this side is as small as the number of ranges.
    ends = undecided.groupBy("open_hash").agg(F.sum("new_doc").alias("docs"), F.max("doc_id").alias("top")).where(F.col("docs") >= min_docs)
    late = undecided.join(F.broadcast(ends), "open_hash").where("doc_id != top")
    dropped = marks.where("open_hash is null").select("row_key", "line").union(late.select("row_key", "line"))
    dropped = dropped.groupBy("row_key").agg(F.collect_set("line").alias("dropped"))

    text = F.coalesce("text", F.lit(""))
    counts = docs.select(_row_key().alias("row_key"), (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).alias("n_lines")).distinct()
    return counts.join(dropped, "row_key", "left").mapInArrow(_bitmaps, "row_key long, n_lines long, n_dropped long, keep binary")


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines in ``text`` and the columns n_lines and n_dropped added."""
    names = [x for x in docs.columns if x not in ("n_lines", "n_dropped")]
    same = F.xxhash64("d.doc_id", "d.text") == F.col("b.row_key")
    joined = docs.alias("d").join(bitmaps.alias("b"), same).select(*(f"d.`{x}`" for x in names), "b.n_lines", "b.n_dropped", "b.keep")
    place = names.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i, (n, keep) in enumerate(zip(batch.column(len(names)).to_pylist(), batch.column(len(names) + 2).to_pylist())):
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n)
                if not bits.all():
                    texts[i] = "\n".join(line for line, bit in zip(texts[i].split("\n"), bits) if bit)
            yield batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type)).remove_column(len(names) + 2)

    return joined.mapInArrow(apply, StructType(joined.schema.fields[:-1]))
