"""Byte-level BPE: texts to token ids and back, equal to what the tiktoken library gives.

A text is cut into pre-tokens (words with the space before them, numbers, punctuation, white
space). Most pre-tokens are tokens themselves: a minimal perfect hash over the vocabulary finds
their ids for a whole block of texts at once. The others are merged byte by byte: a linked list
holds the symbols of the pre-token and a heap the pairs that may merge, so a pre-token of n bytes
takes n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybars.llm.words import mix, pieces, span_hashes, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
# What may follow an apostrophe as a pre-token of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Merged pre-tokens that a worker remembers.
REMEMBERED = 400_000
_SEED_STEP = np.uint64(0x9E3779B97F4A7C15)
_remembered: dict[int, tuple[int, ...]] = {}


@cache
def character_kinds() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or none of them, as tiktoken has it."""
    import tiktoken

    ranks = {bytes([b]): b for b in range(256)}
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(characters)
        kinds[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), np.uint32)] = kind
    return kinds


def pre_tokens(codes: np.ndarray, rows: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of some texts begin.

    ``codes`` has the code points of all texts end to end and ``rows`` where each text begins. A
    run of letters, numbers or other characters takes one space before it along. White space is
    one pre-token up to its last character, which stands alone unless it is such a space.
    """
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = kinds[codes]
    edge = np.zeros(len(codes) + 3, bool)
    edge[rows[rows < len(codes)]] = True
    edge[len(codes) :] = True
    begins = np.append(True, kind[1:] != kind[:-1]) | edge[:-3]
    after_space = np.flatnonzero(begins & (kind != SPACE) & ~edge[:-3])
    after_space = after_space[kind[after_space - 1] == SPACE]
    begins[after_space - 1] = True
    begins[after_space[codes[after_space - 1] == 32]] = False

    marks = np.flatnonzero(begins & (codes == 39))
    follow = np.append(codes, [0, 0])
    for letters in CONTRACTIONS:
        found = marks
        for k, letter in enumerate(letters, 1):
            found = found[(follow[found + k] == ord(letter)) & ~edge[found + k]]
        begins[found + 1] = False
        ends = found + len(letters) + 1
        begins[ends[ends < len(codes)]] = True
    return np.flatnonzero(begins)


class PerfectHash:
    """A minimal perfect hash: each of n distinct 64-bit keys has a slot of its own below n.

    Keys fall into small buckets. From the largest bucket on, a seed is sought that sends all
    keys of the bucket to free slots; buckets of one key name their slot directly.
    """

    def __init__(self, keys: np.ndarray):
        self.size, n_buckets = len(keys), max(1, len(keys) // 3)
        bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
        grouped = keys[np.argsort(bucket, kind="stable")]
        sizes = np.bincount(bucket, minlength=n_buckets)
        first = np.cumsum(sizes) - sizes
        free = np.ones(self.size, bool)
        self.seeds = np.zeros(n_buckets, np.int64)
        self.keys = np.zeros(self.size, np.uint64)
        by_size = np.argsort(-sizes, kind="stable")
        for k in by_size[: np.count_nonzero(sizes > 1)].tolist():
            own, seed, tries = grouped[first[k] : first[k] + sizes[k]], 0, 8
            while True:
                slots = np.sort(self._slots(own, np.arange(seed, seed + tries)[:, None]), axis=1)
                fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    break
                seed, tries = seed + tries, min(4 * tries, 4096)
            self.seeds[k] = seed + int(fits.argmax())
            slots = self._slots(own, self.seeds[k])
            free[slots] = False
            self.keys[slots] = own
        single = np.flatnonzero(sizes == 1)
        slots = np.flatnonzero(free)
        self.seeds[single] = -1 - slots
        self.keys[slots] = grouped[first[single]]

    def _slots(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + np.asarray(seeds).astype(np.uint64) * _SEED_STEP) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that aren't in the set."""
        if not self.size:
            return np.full(len(keys), -1)
        seeds = self.seeds[(keys % np.uint64(len(self.seeds))).astype(np.int64)]
        slots = np.where(seeds < 0, -1 - seeds, self._slots(keys, np.maximum(seeds, 0)))
        return np.where(self.keys[slots] == keys, slots, -1)


class Vocabulary:
    """The tokens of a rank file: their ids by hash, by bytes, and their bytes by id."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = sorted(self.ranks, key=self.ranks.get)
        ids = np.array([self.ranks[x] for x in tokens], np.int64)
        sizes = np.array([len(x) for x in tokens], np.int64)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum(sizes)
        hashes = span_hashes(self.data, ends - sizes, ends)
        self.hash = PerfectHash(hashes)
        self.id_of_slot = np.zeros(len(ids), np.uint32)
        self.id_of_slot[self.hash.find(hashes)] = ids
        self.first, self.sizes = (np.zeros(ids.max() + 1, np.int64) for _ in range(2))
        self.first[ids], self.sizes[ids] = ends - sizes, sizes
        self.kinds = character_kinds()


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one pre-token: the pair of neighbours with the least rank merges first, the left one on ties."""
    n, get = len(word), ranks.get
    after, before = list(range(1, n + 1)), list(range(-1, n))
    # The rank of the pair that begins at each place, -1 where none does or it can't merge.
    pair = [get(word[i : i + 2], -1) for i in range(n - 1)] + [-1]
    heap = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]
    heapify(heap)
    while heap:
        rank, i = divmod(heappop(heap), n)
        if pair[i] != rank:
            continue
        middle = after[i]
        end = after[i] = after[middle]
        pair[middle] = pair[i] = -1
        if end < n:
            before[end] = i
            pair[i] = rank = get(word[i : after[end]], -1)
            if rank >= 0:
                heappush(heap, rank * n + i)
        left = before[i]
        if left >= 0:
            pair[left] = rank = get(word[left:end], -1)
            if rank >= 0:
                heappush(heap, rank * n + left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : after[i]]])
        i = after[i]
    return tuple(ids)


def _gather(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans of ``data`` that begin at ``first``, end to end."""
    ends = np.cumsum(sizes)
    return data[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _binary(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _encoded(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, rows = text_bytes(texts)
    place = np.flatnonzero((data & 0xC0) != 0x80)  # the byte where each character begins
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = place[pre_tokens(codes, np.searchsorted(place, rows), vocabulary.kinds)]
    hashes, at, which = np.unique(span_hashes(data, starts, np.append(starts[1:], len(data))[: len(starts)]), return_index=True, return_inverse=True)
    slots = vocabulary.hash.find(hashes)
    known = slots >= 0
    merged, ends = [], np.append(starts[1:], len(data))
    for key, i in zip(hashes[~known].tolist(), at[~known].tolist()):
        ids = _remembered.get(key)
        if ids is None:
            if len(_remembered) >= REMEMBERED:
                _remembered.clear()
            _remembered[key] = ids = merge_bytes(data[starts[i] : ends[i]].tobytes(), vocabulary.ranks)
        merged.append(ids)
    sizes = np.ones(len(hashes), np.int64)
    sizes[~known] = [len(x) for x in merged]
    first = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.uint32)
    ids[first[known]] = vocabulary.id_of_slot[slots[known]]
    ids[np.repeat(~known, sizes)] = np.fromiter(chain.from_iterable(merged), np.uint32)
    edges = np.append(0, np.cumsum(sizes[which]))[np.searchsorted(starts, rows)]
    return _binary(_gather(ids, first[which], sizes[which]).astype("<u4"), edges * 4)


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of each text: doc_id and ``ids``, little-endian unsigned 32-bit numbers.

    ``rank_file`` lists tokens in base 64 with their ranks and must hold all 256 single bytes.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. There is one row per input
    row, repeated rows included. Null and empty texts have no ids. An empty table stays empty.
    """
    vocabulary = Vocabulary(rank_file)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.record_batch({"doc_id": piece.column("doc_id"), "ids": _encoded(piece.column("text"), vocabulary)})

    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that ``ids`` stand for.

    All columns are kept, a former ``decoded`` is replaced. Null ids give no bytes. Ids that cut
    a character apart give bytes that aren't valid text, hence no string.
    """
    encoded = encoded.drop("decoded")
    vocabulary = Vocabulary(rank_file)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "ids"):
                held = piece.column("ids").cast(pa.large_binary()).fill_null(b"")
                edges = np.frombuffer(held.buffers()[1], np.int64)[held.offset : held.offset + len(held) + 1] if len(held) else np.zeros(1, np.int64)
                ids = np.frombuffer(b"".join(held.to_pylist()), "<u4")
                ends = np.append(0, np.cumsum(vocabulary.sizes[ids]))
                decoded = _binary(_gather(vocabulary.data, vocabulary.first[ids], vocabulary.sizes[ids]), ends[(edges - edges[0]) // 4])
                yield piece.append_column("decoded", decoded)

    return encoded.mapInArrow(apply, encoded.selectExpr("*", "cast(null as binary) as decoded").schema)
