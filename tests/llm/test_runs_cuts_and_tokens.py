"""Periodic runs, fill-in-the-middle and byte-level tokens against plain versions on made-up texts."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from daybars.llm import queries
from daybars.llm.byte_bpe import PerfectHash, Vocabulary, decode, encode
from daybars.llm.fill_in_middle import RankIndex, fill_in_middle, restored
from daybars.llm.periodic_runs import collapse_runs

# The other columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, ids string, runs int, output string, form int"
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        words = [rng.choice(["it's", "Été", "x1", "漢字", "we'll", "🙂", "a", "b"]) for _ in range(rng.randint(0, 40))]
        at = rng.randint(0, len(words))
        words[at:at] = (words[:rng.randint(1, 5)] * 30)[: rng.randint(0, 60)]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "  \t"]) for w in words))
    texts += [None, "", " \n ", "one", "one", "has <S> in it", "z" * 50_000, "no yes " * 20_000, "　wide space 's"]
    return [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, "same id, other text")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in rows], SCHEMA).repartition(3)


def plain_runs(words):
    """Every maximal repetition with at least six words and four periods, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs(docs, rows):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 1000:  # the long text repeats two words
            return [(0, len(words), 2)], " ".join(words[:2])
        runs = plain_runs(words)
        behind = {k for s, n, p in runs for k in range(s + p, s + n)}
        return runs, " ".join(w for k, w in enumerate(words) if k not in behind)

    found = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert found == sorted((str(i), *expected(t)) for i, t in rows)
    assert sum(len(x) for _, x, _ in found) > 80
    digest = {r.doc_id: r for r in queries.run_digests(collapse_runs(docs)).collect()}
    last = next(i for i, t in rows if t and len(t) > 100_000)
    assert (digest[last].start, digest[last].length, digest[last].period, digest[last].exponent_milli) == (0, 40_000, 2, 20_000_000)
    assert digest[last].runs_sha256 == sha256(b"0,40000,2\n").hexdigest()
    none = digest[next(i for i, t in rows if t is None)]
    assert (none.n_runs, none.start, none.runs_sha256, none.collapsed_sha256) == (0, None, *[sha256(b"").hexdigest()] * 2)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_fill_in_middle(docs, rows):
    def expected(i, text):
        text = text or ""
        units = re.findall(UNIT, text)
        h = [int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            return len(units), "plain", None, None, text
        form = "spm" if h[3] % 100 < 80 else "psm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        return len(units), form, len(prefix), len(middle), output

    moved = fill_in_middle(docs).withColumn("back", restored(queries.F.col("output"), queries.F.col("form"))).collect()
    assert sorted((str(r.doc_id), *map(str, r[1:6])) for r in moved) == sorted((str(i), *map(str, expected(i, t))) for i, t in rows)
    assert sorted((str(r.doc_id), r.back) for r in moved) == sorted((str(i), t or "") for i, t in rows)
    assert {r.form for r in moved} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_rank_index_is_exact_and_small():
    rng = np.random.default_rng(1)
    offsets = np.cumsum(np.append(rng.integers(1, 12, 50_000), [10**6, 1, 1, 10**9]))
    index = RankIndex(offsets)
    assert (index[np.arange(len(offsets))] == offsets).all()
    assert len(index.first) < len(offsets) / 100


def test_tokens(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=Vocabulary(path).ranks, special_tokens={})
    found = decode(encode(docs, path), path).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted((str(i), tokenizer.encode_ordinary(t or "")) for i, t in rows)
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in found) == sorted((str(i), t or "") for i, t in rows)
    assert decode(encode(docs.limit(0), path), path).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 5, 3000])
def test_perfect_hash_is_minimal(size):
    keys = np.random.default_rng(size).integers(0, 2**63, size, dtype=np.uint64)
    table = PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(size))
    assert (table.find(keys + np.uint64(1)) == -1).all()
