"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct five-word shingles. Its signature holds ``SYMBOLS``
minima of random hash functions, each cut to 16 bits; two documents agree at a symbol with
a probability equal to their Jaccard similarity. At similarity 0.75 more than ``RADIUS``
symbols differ with a probability of about 2 in 100,000, and less often above it.

The join finds every pair of signatures within ``RADIUS``. Signatures are cut into 16 chunks
of 4 symbols. If at most 31 symbols differ, some chunk has at most one error, so the pair
agrees on that chunk with one symbol left out; each signature is filed under all of these
64 keys. Pairs from shared keys are first judged on the ``SKETCH`` least shingle hashes of each
document, which is the whole set of most, and then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybars.llm import blocks
from daybars.llm.storage import stored
from daybars.llm.words import Words, mix, pieces, window_hashes

SHINGLE = 5
SYMBOLS = 64
CHUNK = 4
ROUNDS = 3
RADIUS = 2 * (SYMBOLS // CHUNK) - 1
SKETCH = 256
# Standard errors by which the similarity of cut sketches may fall short of that of the sets.
SLACK = 4.5
_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 2**31, SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, SYMBOLS, dtype=np.uint32)


def _shingle_sets(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ascending within the row, and the rows' offsets."""
    words = Words(piece.column("text"), lower=True)
    row, counts = words.row_of(), words.counts()
    hashes = window_hashes(words.hashes, SHINGLE)
    start = np.flatnonzero(np.arange(len(hashes)) + SHINGLE <= words.rows[row[: len(hashes)] + 1])
    rows, hashes = [row[start]], [hashes[start]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        rows.append(short)
        hashes.append(mix(window_hashes(words.hashes, size)[words.rows[short]] + np.uint64(size)) if len(short) else np.zeros(0, np.uint64))
    row, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            hashes, offsets = _shingle_sets(piece)
            full = np.flatnonzero(np.diff(offsets))
            starts = offsets[full]
            key = np.zeros(len(offsets) - 1, np.uint64)
            signature = np.zeros((len(offsets) - 1, SYMBOLS), np.uint16)
            if len(full):
                key[full] = mix(np.add.reduceat(mix(hashes + np.uint64(99)), starts))
                small = (hashes >> np.uint64(32)).astype(np.uint32)
                for i in range(SYMBOLS):
                    least = np.minimum.reduceat(small * _FACTORS[i] + _SHIFTS[i], starts)
                    signature[full, i] = mix(least.astype(np.uint64)) >> np.uint64(48)
            yield pa.record_batch(
                {
                    "doc_id": piece.column("doc_id").cast(pa.int64()),
                    "n_shingles": np.diff(offsets),
                    "node": key.view(np.int64),
                    "signature": pa.array([x.tobytes() for x in signature], pa.binary()),
                }
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch):
            hashes, offsets = _shingle_sets(piece)
            full = np.flatnonzero(np.diff(offsets))
            key = mix(np.add.reduceat(mix(hashes + np.uint64(99)), offsets[full])) if len(full) else np.zeros(0, np.uint64)
            small = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.append(offsets[full], len(small)), pa.int32()), pa.array(small))
            yield pa.record_batch({"node": key.view(np.int64), "doc_id": piece.column("doc_id").cast(pa.int64()).take(full), "shingles": lists})


def _keys(chunk: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Key of each row of ``CHUNK`` symbols with one left out; ``slot`` tells the chunk and the symbol."""
    places = np.arange(CHUNK, dtype=np.uint64)
    kept = np.where(places == slot[:, None] % CHUNK, 0, chunk).astype(np.uint64)
    return mix((kept << (places * np.uint64(16))).sum(axis=1, dtype=np.uint64) ^ mix(slot.astype(np.uint64) + np.uint64(1))).view(np.int64)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 64 keys of each signature: every chunk with each of its symbols left out in turn."""
    for batch in batches:
        chunks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS // CHUNK, CHUNK)
        for slot in range(SYMBOLS):
            yield pa.record_batch({"key": _keys(chunks[:, slot // CHUNK], np.full(len(chunks), slot)), "node": batch.column("node")})


def _first_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first key that each pair of signatures within the radius shares."""
    wrong = (a != b).reshape(-1, SYMBOLS // CHUNK, CHUNK)
    chunk = (wrong.sum(axis=2) <= 1).argmax(axis=1)
    rows = np.arange(len(a))
    return _keys(a.reshape(wrong.shape)[rows, chunk], chunk * CHUNK + wrong[rows, chunk].argmax(axis=1))


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets behind two sketches can be similar enough.

    Up to the lower of the two last hashes, both sketches are complete. Sets that fit in their
    sketches are compared whole, but for one shingle in case two hashes are equal by chance.
    """
    whole = np.iinfo(np.uint32).max - 1
    end = np.minimum(np.minimum(a[:, -1], b[:, -1]), whole)[:, None]
    hashes = np.sort(np.concatenate([a, b], axis=1), axis=1)
    both = ((hashes[:, 1:] == hashes[:, :-1]) & (hashes[:, 1:] <= end)).sum(axis=1)
    either = (hashes <= end).sum(axis=1) - both
    share = percent / 100
    slack = np.where(end[:, 0] == whole, 1, SLACK * np.sqrt(either * share * (1 - share)))
    return both + slack >= share * either


def _near_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes in different components whose signatures lie within the radius and whose sketches are alike.

    Rows come sorted by key. A key's nodes are compared in blocks, and a pair leaves only under
    the first key that it shares.
    """

    def compare(key: int, nodes: np.ndarray, roots: np.ndarray, signatures: np.ndarray, sketches: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(nodes), 256):
            for j in range(i, len(nodes), 256):
                errors = (signatures[i : i + 256, None] != signatures[None, j : j + 256]).sum(axis=2, dtype=np.uint8)
                a, b = np.nonzero((errors <= RADIUS) & (roots[i : i + 256, None] < roots[None, j : j + 256]))
                a, b = a + i, b + j
                first = _first_keys(signatures[a], signatures[b]) == key
                a, b = a[first], b[first]
                for k in range(0, len(a), 4096):
                    x, y = a[k : k + 4096], b[k : k + 4096]
                    alike = _alike(sketches[x], sketches[y], percent)
                    if alike.any():
                        yield pa.record_batch({"a": nodes[x[alike]], "b": nodes[y[alike]]})

    held: list[np.ndarray] = []
    for batch in batches:
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        sketches = np.full((len(signatures), SKETCH), np.iinfo(np.uint32).max, np.uint32)
        lists = batch.column("sketch")
        sketches[np.arange(SKETCH) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy().view(np.uint32)
        own = [batch.column(x).to_numpy() for x in ("key", "node", "root")] + [signatures, sketches]
        held = [np.concatenate(x) for x in zip(held, own)] if held else own
        if not len(held[0]):
            continue
        cuts = np.flatnonzero(np.append(True, held[0][1:] != held[0][:-1]))
        for a, b in zip(cuts, cuts[1:]):
            yield from compare(held[0][a], *(x[a:b] for x in held[1:]))
        held = [x[cuts[-1] :] for x in held]
    if held and len(held[0]):
        yield from compare(held[0][0], *held[1:])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): each node with the smallest node it reaches, as (node, root).

    Alternates two steps on the edge table: every node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour. No step gathers a node's neighbours, and the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _apart(shared: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Keys whose nodes are not all in one component yet, as (key, node, root)."""
    if roots is None:
        return shared.select("key", "node", "popularity", F.col("node").alias("root"))
    placed = shared.join(roots, "node", "left").select("key", "node", "popularity", F.coalesce("root", "node").alias("root"))
    apart = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return placed.join(apart.select("key"), "key")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets are similar enough."""
    xa, xb = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"x{x}")) for x in "ab")
    both = F.size(F.array_intersect("xa", "xb"))
    similar = 100 * both >= percent * (F.size("xa") + F.size("xb") - both)
    return pairs.join(xb, "b").join(xa, "a").where(similar).select("a", "b")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (whether that is its own).

    A text of one to four words is one shingle. Null, empty and blank texts have no shingles
    and link with nothing. Rows that repeat a doc_id are kept or dropped by that id together;
    a null doc_id never names a group unless all of its documents lack one.

    Documents with equal sets form one node. In a few rounds each shared key names a leader,
    first the node that shares keys with most others, and each node is compared with the leader
    it shares most keys with; this connects groups of copies with as many pairs as nodes. Then
    all near signatures under keys whose nodes are still apart are compared, so no link between
    two components is missed.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_sign, "doc_id long, n_shingles long, node long, signature binary"), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    nodes = stored(nodes, "nodes")
    keys = nodes.select("node", "signature").mapInArrow(_file, "key long, node long")
    several = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"))
    shared = keys.join(several.where("low != high").select("key", "size"), "key")
    # The original of many edited copies shares more keys with them than they do with each other.
    popular = shared.groupBy("node").agg(F.sum("size").alias("popularity"))
    shared = stored(shared.select("key", "node").join(popular, "node"), "shared_keys")

    wanted = shared.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    sets = docs.select("doc_id", "text").mapInArrow(_sets, "node long, doc_id long, shingles array<int>")
    match = (F.col("s.node") == F.col("w.node")) & F.col("s.doc_id").eqNullSafe(F.col("w.doc_id"))
    sets = sets.alias("s").join(wanted.alias("w"), match, "left_semi").select("node", "shingles")
    sets = stored(sets, "shingle_sets")

    links = roots = None
    for step in range(ROUNDS):
        placed = _apart(shared, roots)
        rank = F.struct(F.col("popularity") if step == 0 else F.xxhash64("node", F.lit(step)), "node")
        leader = F.max_by(F.struct("node", "root"), rank).alias("leader")
        shares = placed.join(placed.groupBy("key").agg(leader), "key").where("root != leader.root")
        shares = shares.groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b")).agg(F.count("*").alias("n"))
        closest = shares.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))
        found = stored(_confirmed(closest, sets, percent), "links")
        links = found if links is None else links.union(found)
        roots = components(links)

    # The hashes of a set are in ascending order.
    sketches = nodes.select("node", "signature").join(sets.select("node", F.slice("shingles", 1, SKETCH).alias("sketch")), "node")
    rest = _apart(shared, roots).join(sketches, "node")
    rest = rest.repartition(blocks.partitions(rest), "key").sortWithinPartitions("key", "root")
    across = rest.mapInArrow(lambda batches: _near_pairs(batches, percent), "a long, b long").distinct()
    roots = components(links.union(_confirmed(across, sets, percent)))

    group = nodes.select("node", "doc_id").join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    names = group.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    group = group.join(names, "root").select("node", "component_id")
    found = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(group, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
