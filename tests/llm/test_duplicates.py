"""Passages, lines and near duplicates against plain-Python versions on small made-up texts."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from daybars.llm import near_duplicates
from daybars.llm.lines import keep_lines, line_keep_bitmaps
from daybars.llm.near_duplicates import near_duplicate_groups
from daybars.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, row_key string, score int, bucket string"
WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """Random texts that share passages and lines, edited copies, and odd rows."""
    rng = random.Random(3)
    words = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(400)]
    passage = " ".join(rng.choices(words, k=45))
    texts = []
    for k in range(60):
        body = rng.choices(words, k=rng.choice([0, 2, 8, 60, 200]))
        text = " ".join(body[:30]) + "\n  A line that many documents SHARE \n" + " ".join(body[30:])
        texts.append(text + " " + passage if k % 4 == 0 else text)
    for k in range(12):
        copy = texts[4 * k].split(" ")
        copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    texts += ["again and again " * 40, None, "", " \t\n", "one", "one", " wide space"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The other columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA).repartition(3)


def test_passages(docs, rows):
    seen, expected = set(), {}
    for i, text in rows:
        words = re.findall(WORD, text or "")
        drop = [False] * len(words)
        for p in range(len(words) - 19):
            window = tuple(words[p : p + 20])
            if window in seen:
                drop[p : p + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(drop), " ".join(w for w, d in zip(words, drop) if not d))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 100


def test_lines(docs, rows):
    holders, lines = defaultdict(set), {}
    for i, text in rows:
        lines[i] = [(x, lower(x.strip(" \t\n\v\f\r"))) for x in (text or "").split("\n")]
        for _, key in lines[i]:
            if len(key) >= 20:
                holders[key].add(i)
    expected = {}
    for i in lines:
        kept = [x for x, key in lines[i] if not (len(holders[key]) >= 3 and max(holders[key]) != i)]
        expected[i] = (len(lines[i]), len(lines[i]) - len(kept), "\n".join(kept))
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in keep_lines(docs, line_keep_bitmaps(docs)).collect()}
    assert found == expected


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text in rows:
        words = re.findall(WORD, lower(text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"t{k}" for k in range(30)) + "\nthis line is in all of the rows"
    odd = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text), (None, None)], "doc_id long, text string")
    passages = sorted((r.doc_id or -1, r.n_removed) for r in remove_repeated_passages(odd).collect())
    assert passages == [(-1, 0), (-1, 0), (5, 38), (5, 38), (7, 38)]
    kept = sorted((r.doc_id or -1, r.n_dropped) for r in keep_lines(odd, line_keep_bitmaps(odd)).collect())
    assert kept == [(-1, 0), (-1, 2), (5, 2), (5, 2), (7, 0)]
    groups = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicate_groups(odd).collect())
    assert groups == [(-1, -1), (-1, 5), (5, 5), (5, 5), (7, 5)]
    empty = odd.limit(0)
    assert remove_repeated_passages(empty).count() == 0
    assert keep_lines(empty, line_keep_bitmaps(empty)).count() == 0
    assert near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("size", [20, 250, 2000])
def test_sketches_keep_similar_sets_and_reject_others(size):
    rng = np.random.default_rng(size)

    def sketch(hashes):
        least = np.sort(hashes)[: near_duplicates.SKETCH]
        return np.append(least, np.full(near_duplicates.SKETCH - len(least), 2**32 - 1)).astype(np.uint32)[None]

    for _ in range(50):
        hashes = rng.choice(2**31, 2 * size, replace=False)
        shift = size // 7  # similarity of at least 0.75
        assert near_duplicates._alike(sketch(hashes[:size]), sketch(hashes[shift : size + shift]), 75)[0]
        assert not near_duplicates._alike(sketch(hashes[:size]), sketch(hashes[size // 2 : size + size // 2]), 75)[0]
