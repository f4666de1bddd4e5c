"""A hierarchical Pitman-Yor language model, trained and applied where the words are.

Each context (the word before, hashed into ``CONTEXTS`` classes) is a restaurant; its customers
are the words that followed, and the tables it opens for a word are customers of the parent
restaurant, which all contexts share and whose own tables draw on a uniform distribution. A
word's seating in all restaurants depends on other words only through the restaurants' totals.
So every task holds all training counts of its words and seats them by itself, and only the totals,
whose size is fixed, are added up and sent to all tasks between sweeps of the Gibbs sampler.

Texts are scored by buckets. A bucket asks the tasks that hold its words for each distinct pair of
word and context once, so what travels depends on the texts and not on the number of tasks. The last
sweep draws several seatings. It is repeated with the same random numbers when pairs are asked for,
so that each seating is used with its own totals and sums to one over all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybars.llm import blocks
from daybars.llm.storage import stored
from daybars.llm.words import Words, mix, pieces

CONTEXTS = 1 << 16
DISCOUNT, STRENGTH = 0.8, 1.0
CHUNK = 4096
GATHERED = 1 << 21
_START = np.uint64(0x5BD1E9955BD1E995)
_END = np.uint64(0x2545F4914F6CDD1D)
TOTALS = pa.schema([("chunk", pa.int32()), ("sums", pa.binary())])
ASKED = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("n", pa.int32()), ("pairs", pa.binary())])
ANSWERS = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("n", pa.int32()), ("by_pair", pa.binary()), ("n_words", pa.int32()), ("by_word", pa.binary())])


def _tokens(text: pa.Array | pa.ChunkedArray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, partition and pair (word and context) of every token; the end of a text is a word too."""
    words = Words(text, lower=True)
    rows = len(words.rows) - 1
    # One place more per row, for the end.
    place = words.rows[1:] + np.arange(rows)
    word = np.full(len(words.hashes) + rows, _END)
    word[np.setdiff1d(np.arange(len(word)), place, assume_unique=True)] = words.hashes
    before = np.append(_START, word[:-1])
    before[words.rows[:-1] + np.arange(rows)] = _START
    pair = ((word & np.uint64(2**40 - 1)) << np.uint64(16)) | (mix(before) >> np.uint64(48))
    return np.repeat(np.arange(rows), words.counts() + 1), ((word >> np.uint64(44)) % np.uint64(parts)).astype(np.int32), pair


def _counted(parts: int):
    """Blocks of (word, context, count) for each key, counted over ``GATHERED`` tokens or more at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for piece in (piece for batch in batches for piece in pieces(batch)):
            row, part, pair = _tokens(piece.column("text"), parts)
            held.append((piece.column("key").to_numpy()[row], part, pair))
            size += len(row)
            if size >= GATHERED:
                yield _count_blocks(held)
                held, size = [], 0
        if held:
            yield _count_blocks(held)

    return count


def _count_blocks(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    key, part, pair = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((pair, part, key))
    key, part, pair = key[order], part[order], pair[order]
    run = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (pair[1:] != pair[:-1]) | (part[1:] != part[:-1])))
    times = np.diff(np.append(run, len(key)))
    again = (times - 1) // 255 + 1  # a count has 8 bits, larger ones take several entries
    last = np.cumsum(again) - 1
    number = np.full(again.sum(), 255)
    number[last] = times - 255 * (again - 1)
    run = np.repeat(run, again)
    return _compressed(blocks.pack(part[run], key[run], (pair[run] << np.uint64(8)) | number.astype(np.uint64), 0))


def _distinct(docs: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Partition and value of the documents' distinct pairs, in that order; row and pair number of every token."""
    found, rows = [], 0
    for piece in pieces(docs):
        row, part, pair = _tokens(piece.column("text"), parts)
        found.append((row + rows, part, pair))
        rows += piece.num_rows
    row, part, pair = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((pair, part))
    new = np.append(True, (np.diff(part[order]) != 0) | (np.diff(pair[order]) != 0))
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return part[order[new]], pair[order[new]], row, number


def _first_of_words(part: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Marks the first pair of each word."""
    return np.append(True, (np.diff(part) != 0) | (np.diff(pair >> np.uint64(16)) != 0))[: len(pair)]


def _packed(values: np.ndarray) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(values.tobytes(), asbytes=True)


def _unpacked(packed: pa.Scalar, shape: tuple[int, int], kind: type) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(packed.as_buffer(), 8 * shape[0] * shape[1]), kind).reshape(shape)


def _found(known: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The columns of ``values`` for the ``asked`` ones among the sorted ``known``; zeros for all others."""
    at = np.searchsorted(known, asked)
    there = np.append(known, np.uint64(0))[at] == asked
    there &= at < len(known)
    out = np.zeros((len(values), len(asked)), np.int64)
    out[:, there] = values[:, at[there]]
    return out


def _compressed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The blocks with compressed features: they are kept on disk twice, as shuffled and as cached."""
    codec = pa.Codec("zstd", compression_level=3)
    features = [codec.compress(x, asbytes=True) for x in batch.column("features").to_pylist()]
    return pa.record_batch([*batch.columns[:-1], pa.array(features, pa.binary())], schema=batch.schema)


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Key and feature of every entry; blocks are decompressed one by one, straight to their place."""
    keys, sizes = ([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)] for name, kind in (("keys", np.int64), ("sizes", np.uint32)))
    edges = np.cumsum([0, *(int(x.sum()) for x in sizes)])
    key, entry, codec = np.empty(edges[-1], np.int64), np.empty(edges[-1], np.uint64), pa.Codec("zstd")
    for own, times, packed, a, b in zip(keys, sizes, table.column("features"), edges, edges[1:]):
        key[a:b] = np.repeat(own, times)
        entry[a:b] = np.frombuffer(codec.decompress(packed.as_buffer(), 8 * int(b - a)), np.uint64)
    return key, entry


class _Share:
    """The training counts of one partition's words; a pair is a word in a context."""

    def __init__(self, table: pa.Table):
        self.keys, entries = _entries(table)
        self.times = (entries & np.uint64(255)).astype(np.int64)
        self.pairs, pair = np.unique(entries >> np.uint64(8), return_inverse=True)
        self.customers = np.bincount(pair, self.times, len(self.pairs)).astype(np.int64)
        self.context = (self.pairs & np.uint64(CONTEXTS - 1)).astype(np.int64)
        self.word = np.cumsum(np.append(0, np.diff(self.pairs >> np.uint64(16)) != 0))[: len(self.pairs)]
        self.counts = np.bincount(self.word, self.customers).astype(np.int64)
        self.seed = int(table.column("part")[0].as_py()) if table.num_rows else 0

    def seatings(self, totals: np.ndarray, samples: int, sweep: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables of each pair, and customers and tables of each word in the parent restaurant.

        All customers of a pair leave and sit down again one after the other, given the other
        restaurants' totals. Beyond 64 customers some come at a time.
        """
        random = np.random.Generator(np.random.PCG64([self.seed, sweep]))
        opened, words, root_tables = totals[1], totals[2, 0], totals[2, 1]
        parent = np.bincount(self.word, self.customers > 0).astype(np.int64)
        tables = (parent > 0).astype(np.int64)
        for _ in range(samples):
            base = _root(parent, tables, opened.sum(), root_tables, words)
            seated = _seat(self.customers, (STRENGTH + DISCOUNT * opened[self.context]) * base[self.word], random)
            parent = np.bincount(self.word, seated).astype(np.int64)
            tables = _seat(parent, np.full(len(parent), (STRENGTH + DISCOUNT * root_tables) / (words + 1)), random)
            yield seated, parent, tables


def _root(customers: np.ndarray, tables: np.ndarray, all_customers: float, all_tables: float, words: float) -> np.ndarray:
    """Probability of words in the parent restaurant; one word more than known stands for all others."""
    return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables) / (words + 1)) / (STRENGTH + all_customers)


def _seat(customers: np.ndarray, new: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables opened when ``customers`` of one word sit down, with weight ``new`` for a new table."""
    tables = (customers > 0).astype(np.int64)
    at, seated = np.flatnonzero(customers > 1), 1
    while len(at):
        group = np.minimum(max(1, seated // 64), customers[at] - seated)
        chance = new[at] / (new[at] + seated - DISCOUNT * tables[at])
        tables[at] += random.binomial(group, chance) if seated >= 128 else random.random(len(at)) < chance
        seated += max(1, seated // 64)
        at = at[customers[at] > seated]
    return tables


def _summed(shares: DataFrame, function, samples: int) -> np.ndarray:
    """Add up arrays of (samples, 3, CONTEXTS) that ``function`` makes for each partition's words."""

    def cut(table: pa.Table) -> pa.Table:
        sums = function(_Share(table)).astype(np.float64)
        return pa.table([pa.array(range(CONTEXTS // CHUNK), pa.int32()), [sums[..., k : k + CHUNK].tobytes() for k in range(0, CONTEXTS, CHUNK)]], schema=TOTALS)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float64) for x in table.column("sums").to_pylist())
        return pa.table([table.column("chunk").slice(0, 1), [total.tobytes()]], schema=TOTALS)

    schema = "chunk int, sums binary"
    rows = shares.groupBy("part").applyInArrow(cut, schema).groupBy("chunk").applyInArrow(add, schema).collect()
    out = np.zeros((samples, 3, CONTEXTS))
    for row in rows:
        out[..., row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(row.sums, np.float64).reshape(samples, 3, CHUNK)
    return out


def _totals(share: _Share, seatings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each seating: customers and tables by context; then known words, root tables and tokens."""
    out = np.zeros((len(seatings), 3, CONTEXTS))
    for k, (seated, _, tables) in enumerate(seatings):
        out[k, 0] = np.bincount(share.context, share.customers, CONTEXTS)
        out[k, 1] = np.bincount(share.context, seated, CONTEXTS)
        out[k, 2, :3] = (share.counts > 0).sum(), tables.sum(), share.counts.sum()
    return out


def score_texts(docs: DataFrame, training: Column, sweeps: int = 1, samples: int = 4) -> DataFrame:
    """Train on the rows where ``training`` holds and score the texts of all rows.

    Tokens are the lower-case words and one end per text. Returns one row per input row: doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score and score. Scores are
    log10 probabilities of the whole text: ``score`` by the model, averaged over ``samples``
    seatings for each token; ``base_score`` by word frequencies with one added to each.

    ``docs`` needs ``doc_id`` and ``text``. Null and empty texts consist of their end. Without
    training rows every token has the same probability. Exact repeats get equal scores. Other columns
    are read only as far as ``training`` needs them, and not returned.
    """
    parts = blocks.partitions(docs)
    learned = docs.where(F.coalesce(training, F.lit(False))).select(F.lit(1).cast("long").alias("key"), "text")
    shares = learned.mapInArrow(_counted(parts), blocks.BLOCKS).repartition(parts, "part").persist(StorageLevel.DISK_ONLY)

    def first(share: _Share) -> np.ndarray:
        known = (share.counts > 0).astype(np.int64)
        return _totals(share, [((share.customers > 0).astype(np.int64), known, known)])

    totals = _summed(shares, first, 1)[0]
    for sweep in range(sweeps):
        totals = _summed(shares, lambda share, t=totals, s=sweep: _totals(share, list(share.seatings(t, 1, s))), 1)[0]
    drawn = _summed(shares, lambda share: _totals(share, list(share.seatings(totals, samples, sweeps))), samples)

    def ask(bucket: pa.Table) -> pa.Table:
        part, pair, *_ = _distinct(bucket, parts)
        edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        number = bucket.column("bucket")[0].as_py()
        rows = [(int(part[a]), number, int(b - a), _packed(pair[a:b])) for a, b in zip(edges, edges[1:])]
        return pa.table(list(zip(*rows)), schema=ASKED)

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        """Customers of the asked pairs and words, then for each seating their tables."""
        share, rows = _Share(counted), []
        seatings = list(share.seatings(totals, samples, sweeps))
        by_pair = np.array([share.customers, *(seated for seated, *_ in seatings)])
        by_word = np.array([share.counts, *(x for _, *root in seatings for x in root)])
        words = share.pairs[_first_of_words(np.zeros(len(share.pairs)), share.pairs)] >> np.uint64(16)
        for row in range(asked.num_rows):
            part, bucket, n = (asked.column(x)[row].as_py() for x in ("part", "bucket", "n"))
            pair = _unpacked(asked.column("pairs")[row], (1, n), np.uint64)[0]
            word = pair[_first_of_words(np.zeros(n), pair)] >> np.uint64(16)
            rows.append((bucket, part, n, _packed(_found(share.pairs, by_pair, pair)), len(word), _packed(_found(words, by_word, word))))
        return pa.table(list(zip(*rows)), schema=ANSWERS) if rows else ANSWERS.empty_table()

    def score(bucket: pa.Table, answers: pa.Table) -> pa.Table:
        part, pair, row, number = _distinct(bucket, parts)
        answers = answers.sort_by("part")

        def joined(size: str, values: str, lines: int) -> np.ndarray:
            return np.concatenate([_unpacked(x, (lines, n.as_py()), np.int64) for n, x in zip(answers.column(size), answers.column(values))], axis=1)

        customers, *seated = joined("n", "by_pair", 1 + samples)
        counts, *roots = joined("n_words", "by_word", 1 + 2 * samples)
        word, context = np.cumsum(_first_of_words(part, pair)) - 1, (pair & np.uint64(CONTEXTS - 1)).astype(np.int64)
        chance = np.zeros(len(pair))
        for own, tables, parent, root_tables in zip(drawn, seated, roots[::2], roots[1::2]):
            base = _root(parent, root_tables, own[1].sum(), own[2, 1], own[2, 0])[word]
            chance += (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * own[1][context]) * base) / (STRENGTH + own[0][context])
        counts = counts[word]
        by_pair = [np.ones(len(pair)), counts > 0, np.log10((counts + 1) / (totals[2, 2] + totals[2, 0] + 1)), np.log10(chance / samples)]
        sums = [np.bincount(row, x[number], bucket.num_rows) for x in by_pair]
        return pa.table([bucket.column("doc_id"), *(x.astype(np.int64) for x in sums[:2]), *sums[2:]], ["doc_id", *names])

    names = ["n_tokens", "n_known", "base_score", "score"]
    buckets = blocks.bucketed(docs, ["doc_id", "text"], parts)
    asked = buckets.groupBy("bucket").applyInArrow(ask, "part int, bucket int, n int, pairs binary")
    answers = asked.groupBy("part").cogroup(shares.groupBy("part")).applyInArrow(
        answer, "bucket int, part int, n int, by_pair binary, n_words int, by_word binary"
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = blocks.with_answers(buckets, answers, score, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
    scored = stored(scored, "text_scores")
    shares.unpersist()
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(int(totals[2, 2])).cast("long").alias("train_tokens"), "base_score", "score")
