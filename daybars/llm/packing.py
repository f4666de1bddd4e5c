"""Packing of tokenised documents into training sequences of a fixed capacity.

Only the number of pieces of each length matters for the plan, and there are at most as many
lengths as the capacity. So the lengths are counted on Spark, the plan is made on that small
histogram, and the pieces are then dealt to their places by their rank among equal lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybars.llm import blocks
from daybars.llm.storage import stored
from daybars.llm.words import Words, pieces

PIECES = "doc_id long, piece int, start long, length long, ids binary"
# Words whose ids a worker remembers, and words that are tokenised at a time.
REMEMBERED, AT_A_TIME = 1_000_000, 5_000
_remembered: dict[int, tuple] = {}


def _word_ids(tokenizer_json: str, words: Words, place: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the ids of each distinct word begin, how many they are, and the array that holds them.

    ``place`` says which word has each of the ascending ``hashes``. A worker keeps the ids of the
    words that it has met in flat arrays, up to a fixed number of words.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    key = hash(tokenizer_json)
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
    tokenizer, *kept = _remembered.get(key) or (Tokenizer.from_str(tokenizer_json), *nothing)
    if len(kept[0]) > REMEMBERED:
        kept = nothing
    known, first, sizes, ids = kept
    new = np.flatnonzero(~np.isin(hashes, known, assume_unique=True))
    if len(new):
        raw, found, counts = words.data.tobytes(), [ids], []
        spans = list(zip(words.starts[place[new]].tolist(), words.ends[place[new]].tolist()))
        for k in range(0, len(spans), AT_A_TIME):
            texts = [raw[a:b].decode() for a, b in spans[k : k + AT_A_TIME]]
            own = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            counts += map(len, own)
            found.append(np.fromiter(chain.from_iterable(own), np.uint32))
        counts = np.array(counts, np.int64)
        first = np.append(first, len(ids) + np.cumsum(counts) - counts)
        known, sizes, ids = np.append(known, hashes[new]), np.append(sizes, counts), np.concatenate(found)
        order = np.argsort(known)
        known, first, sizes = known[order], first[order], sizes[order]
    _remembered[key] = tokenizer, known, first, sizes, ids
    at = np.searchsorted(known, hashes)
    return first[at], sizes[at], ids


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise each text, append ``end_id`` and cut what is longer than ``capacity``.

    The tokenizer must treat white space as a boundary that yields no ids, so that a text's
    ids are its words' ids end to end; then a worker tokenises each distinct word once.

    Returns doc_id, piece (from 0), start (ids before it), length and ``ids`` (little-endian
    unsigned 32-bit numbers). Null and empty texts give one piece that holds ``end_id`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                words = Words(part.column("text"))
                distinct, place, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                first, sizes, flat = _word_ids(tokenizer_json, words, place, distinct)
                n = sizes[which]
                ends = np.cumsum(n)
                ids = flat[np.repeat(first[which] - (ends - n), n) + np.arange(n.sum())]
                bounds = np.append(0, ends)[words.rows]
                out = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    out += [(doc_id, k, s, len(x := own[s : s + capacity]), x.tobytes()) for k, s in enumerate(range(0, len(own), capacity))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(tokenise, PIECES)


def _exact_fill(count: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the largest first."""
    if count[gap]:
        return (gap,)

    def pair(total: int) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        fits = (count[low] > 0) & (count[total - low] > (low * 2 == total))
        return (total - int(low[fits.argmax()]), int(low[fits.argmax()])) if fits.any() else None

    if found := pair(gap):
        return found
    for third in np.flatnonzero(count[: gap - 1])[::-1].tolist():
        count[third] -= 1
        found = pair(gap - third)
        count[third] += 1
        if found:
            return (third, *found)
    return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths, copies) that hold ``counts[length]`` pieces of each length.

    From the longest piece down, one to three other lengths that exactly fill the gap are
    looked up and used for as many sequences as their counts allow. Pieces without an exact
    complement go, longest first, into the fullest sequence that still has room.
    """
    count = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        count[length] = n
    full, rest = [], []
    for length in range(capacity, 0, -1):
        while count[length]:
            count[length] -= 1
            others = _exact_fill(count, capacity - length) if length < capacity else ()
            count[length] += 1
            if others is None:
                rest.append((length, int(count[length])))
                count[length] = 0
                break
            lengths = (length, *others)
            copies = min(int(count[x]) // lengths.count(x) for x in lengths)
            for x in lengths:
                count[x] -= copies
            full.append((lengths, copies))
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, n in rest:
        while n:
            gap = min((g for g in room if g >= length), default=None)
            lengths, copies = room[gap].pop() if gap is not None else ((), n)
            if gap is not None and not room[gap]:
                del room[gap]
            space = capacity if gap is None else gap
            each = min(n, space // length)
            used = min(copies, n // each)
            if gap is not None and used < copies:
                room.setdefault(gap, []).append((lengths, copies - used))
            room.setdefault(space - each * length, []).append((lengths + (length,) * each, used))
            n -= each * used
    return full + [x for group in room.values() for x in group]


def pack(parts: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    All other columns are kept. Equal rows get different places; an empty table stays empty.
    """
    shards = blocks.partitions(parts)
    names = [x for x in parts.columns if x not in ("sequence_id", "offset")]
    shard = F.pmod(F.xxhash64(*names), F.lit(shards)).cast("int")
    parts = stored(parts.select(F.struct(*names).alias("row"), F.col("length").cast("int").alias("size"), shard.alias("shard")), "pieces")

    counts = parts.groupBy("size", "shard").count()
    before = F.sum("count").over(Window.partitionBy("size").orderBy("shard")) - F.col("count")
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("size", "shard").orderBy("row")) - 1)
    ranked = ranked.join(counts.select("size", "shard", before.alias("before")), ["size", "shard"])
    ranked = ranked.select("row", "size", (F.col("rank") + F.col("before")).alias("rank"))

    histogram = {r["size"]: r["n"] for r in parts.groupBy("size").agg(F.count("*").alias("n")).collect()}
    slots, sequence, used = [], 0, dict.fromkeys(histogram, 0)
    for lengths, copies in plan(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        sequence += copies
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    edges = slots[:, 0] * 2**48 + slots[:, 1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(x).to_numpy().astype(np.int64) for x in ("size", "rank"))
            slot = slots[np.searchsorted(edges, size * 2**48 + rank, "right") - 1]
            yield pa.record_batch({"row": batch.column("row"), "sequence_id": slot[:, 2] + rank - slot[:, 1], "offset": slot[:, 3]})

    dealt = ranked.mapInArrow(deal, parts.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema)
    return dealt.select("row.*", "sequence_id", "offset")
