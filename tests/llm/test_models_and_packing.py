"""Packing, scoring, fingerprints and extraction on small made-up texts."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from daybars.llm import language_model, quality
from daybars.llm.decontamination import leaked_items
from daybars.llm.edited_texts import fingerprint_edits
from daybars.llm.fingerprints import fingerprints, likeness
from daybars.llm.language_model import score_texts
from daybars.llm.packing import pack, plan, token_pieces
from daybars.llm.personal_data import find_personal_data, span_digests
from daybars.llm.quality import labelled_sample, score, train
from daybars.llm.transcripts import decode, parse_transcripts

DOCS = "doc_id long, text string"


def test_plan_places_every_piece_and_fills_exactly():
    rng = random.Random(1)
    counts = Counter(rng.randint(1, 100) for _ in range(3000))
    placed = Counter()
    for lengths, copies in plan(counts, 100):
        assert sum(lengths) <= 100 and copies > 0
        for length in lengths:
            placed[length] += copies
    assert placed == counts
    used = sum(copies for _, copies in plan(counts, 100))
    room = []
    for length in sorted(counts.elements(), reverse=True):  # plain best fit, longest piece first
        gap = min((g for g in room if g >= length), default=None)
        if gap is not None:
            room.remove(gap)
        room.append((100 if gap is None else gap) - length)
    assert used <= 1.01 * len(room)
    # Without exact complements the last step alone must fill sequences with equal pieces.
    assert sum(copies for _, copies in plan({18: 3000}, 100)) == 600
    assert plan({}, 100) == []


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "One two  THREE's 45!", "é́ ünïcode x", "long text " * 60, "One two  THREE's 45!"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = pack(token_pieces(docs, path, capacity=50), 50).collect()
    tokenizer, own, sequences = Tokenizer.from_file(path), defaultdict(bytes), defaultdict(list)
    for row in sorted(rows, key=lambda r: r.piece):
        own[row.doc_id] += bytes(row.ids)
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        assert np.frombuffer(own[i], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 50
    assert pack(token_pieces(docs.limit(0), path), 2048).count() == 0


def test_language_model_prefers_seen_text(spark):
    rng = random.Random(2)
    phrases = [" ".join(rng.choices([f"v{k}" for k in range(300)], k=6)) for _ in range(40)]
    texts = [" ".join(rng.choices(phrases, k=12)) for _ in range(80)] + [None, "", "never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    tokens = {i: (t or "").split() + [0] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert rows[i].score < 0
    held_out = [rows[i] for i in range(80) if i % 4 == 1]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_keeps_words_in_less_than_eight_bytes():
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(1))}" for _ in range(300)) for _ in range(200)]
    batch = pa.record_batch({"key": pa.array(range(1, 401, 2), pa.int64()), "text": pa.array(texts)})
    (counted,) = language_model._counted(1)(iter([batch]))
    entries = np.frombuffer(counted.column("sizes")[0].as_py(), np.uint32).sum()
    assert len(counted.column("features")[0].as_py()) < 6 * entries
    share = language_model._Share(pa.Table.from_batches([counted]))
    assert len(share.keys) == entries and share.times.sum() == 200 * 301


def test_language_model_sends_each_pair_once_for_many_texts():
    texts = ["the cat sat on the mat", "The cat sat", "on the mat"] * 100
    batch = pa.record_batch({"key": pa.array([1] * len(texts), pa.int64()), "text": pa.array(texts)})
    pairs = Counter(p for t in texts for p in zip(["<"] + t.lower().split(), t.lower().split() + [">"]))
    (counted,) = language_model._counted(1)(iter([batch]))
    share = language_model._Share(pa.Table.from_batches([counted]))
    assert len(share.times) == len(share.pairs) == len(pairs)
    assert sorted(share.customers.tolist()) == sorted(pairs.values())


def test_fingerprints_estimate_weighted_similarity(spark):
    rng = random.Random(4)
    words = [f"u{k}" for k in range(80)]
    texts = [" ".join(rng.choices(words, k=rng.randint(100, 300))) for _ in range(60)] + [None, "", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    errors = []
    for i, text in enumerate(texts):
        a, b = (Counter((texts[k] or "").split() or [""]) for k in (i, (i - 1) % len(texts)))
        errors.append(rows[i].near_next - sum((a & b).values()) / sum((a | b).values()))
        assert rows[i].n_chars == len(text or "")
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1
    assert rows[62].fingerprint == rows[63].fingerprint != rows[61].fingerprint == rows[60].fingerprint
    assert fingerprint_edits(docs.limit(0)).count() == 0


def test_two_texts_are_fingerprinted_together_as_alone(spark):
    rows = [(0, "a b b c", "a b c c d"), (1, "", "a"), (2, None, ""), (3, "x y x", "x y x"), (4, "p q", "r s"), (5, " a\tb\n", "b a")]
    texts = spark.createDataFrame(rows, "id int, text string, other string")
    together = {r.id: (r.fingerprint, r.fingerprint_2) for r in fingerprints(texts, ["id"], "text", "other").collect()}
    first, second = ({r.id: r.fingerprint for r in fingerprints(texts, ["id"], x).collect()} for x in ("text", "other"))
    assert together == {k: (first[k], second[k]) for k in range(len(rows))}
    assert {k for k in first if first[k] == second[k]} == {2, 3, 5}


def test_fingerprints_of_long_texts(spark):
    # Every word once against every word twice: a similarity of one half.
    once = [" ".join(f"n{i}x{k}" for k in range(20_000)) for i in range(16)]
    texts = spark.createDataFrame([(i, a, f"{a} {a}") for i, a in enumerate(once)], "id int, a string, b string").repartition(8)
    a, b = (fingerprints(texts, ["id"], x).withColumnRenamed("fingerprint", x) for x in "ab")
    alike = [x[0] for x in a.join(b, "id").select(likeness("a", "b")).collect()]
    assert abs(np.mean(alike) - 0.5) < 0.06  # three standard errors of 1,024 samples are 0.047


def test_personal_data_and_unseen_identifiers(spark):
    # Invented addresses and numbers; the badge number has no fixed pattern of its own.
    known = [f"write to mail: u{k}@mail.example.com now" for k in range(12)]
    texts = known + ["write to mail: u77(at)example now", None, "", "ip 300.1.1.1 or 10.0.0.1, card 4111 1111 1111 1111 or 4111111111111112"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    spans = find_personal_data(docs)
    found = {(r.doc_id, r.kind, r.value, r.by_context) for r in spans.collect()}
    assert {(k, "email", f"u{k}@mail.example.com", False) for k in range(12)} <= found
    assert found - {x for x in found if x[0] < 12} == {
        (12, "email", "u77(at)example", True),
        (15, "ip", "10.0.0.1", False),
        (15, "card", "4111 1111 1111 1111", False),
    }
    digests = {r.doc_id: r.spans for r in span_digests(docs, spans).collect()}
    assert digests[15] == "ip:16:24,card:31:50" and digests[13] == "" and len(digests) == 16


def test_reparameterised_questions_leak(spark):
    question = "In the shop, {} bought {} apples for 3 {} each, then gave {} of them to a friend before going home by bus"
    items = spark.createDataFrame([(1, question.format("Anna", 12, "dollars", 12)), (2, None), (3, "too short")], "item_id long, text string")
    docs = [
        (1, "Some text. " + question.format("Maria", 45, "euros", 45) + " and more"),
        (2, "In the shop we saw many people who bought apples and then went home by bus to tell a friend"),
        (3, None),
        (None, ""),
    ]
    found = leaked_items(spark.createDataFrame(docs, DOCS), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)]


def test_names_that_open_sentences_are_slots(spark):
    # Invented questions; the third text is the first in other letter case.
    question = "{0} has {1} red apples in her basket. {0} gives {2} of them to {3}. How many apples does {0} have left?"
    item = question.format("Maria", 5, 2, "Tom")
    texts = [item, question.format("Anna", 7, 3, "Paul"), item.upper(), item.lower(), "Anna has many red apples in her basket. How many does Paul have left?"]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.share for r in leaked_items(spark.createDataFrame(list(enumerate(texts)), DOCS), items).collect()}
    assert found == {0: 1, 1: 1, 2: 1, 3: 1}


def test_a_changed_copy_does_not_hide_a_verbatim_one(spark):
    # An invented question, once with other values and once word for word, in both orders.
    question = "{0} has {1} red apples in her basket. {0} gives {2} of them to {3}. How many apples does {0} have left?"
    item, other = question.format("Maria", 5, 2, "Tom"), question.format("Anna", 7, 3, "Paul").replace("Anna gives", "Eva gives").replace("does Anna", "does Ida")
    texts = [f"{other} {item}", f"{item} {other}", f"{other} {other} and {item}"]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.consistent for r in leaked_items(spark.createDataFrame(list(enumerate(texts)), DOCS), items).collect()}
    assert found == {0: 1, 1: 1, 2: 1}


def test_short_slot_rich_and_long_items_leak(spark):
    rng = random.Random(6)
    long = [f"w{k}x" for k in rng.sample(range(10**5, 10**6), 300)]
    sums = "12 30 42 = 84 , 7 8 15 = 30 , 42 15 57"
    dealt = "Ann 3 Bob 4 Cid 5 and Dan 6 Eve 7 Flo 8 share Gus 9 Hal 2 Ida 1 equally Jon 5 Kim 6 Lee 7 among Max 8 friends"
    items = [(1, "Who wrote this play?"), (2, sums), (3, dealt), (4, " ".join(long)), (5, " ")]
    texts = [
        "Now: who wrote this play? Nobody knows",
        f"so {sums} holds",
        "so 13 30 43 = 86 , 9 8 17 = 34 , 43 17 60 holds",
        "x " + dealt.replace("Ann", "Zoe").replace("3", "11").replace("Max", "Tim"),
        "before " + " ".join(long[120:220]) + " after",
        " ".join(long[k] for k in range(0, 300, 2)),
    ]
    found = leaked_items(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 2), (3, 3), (4, 4)]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    good = [(" ".join(rng.choices(words, k=60)) + ".", 1) for _ in range(80)]
    bad = [(" | ".join(rng.choices(words, k=60)), 0) for _ in range(40)] + [((rng.choice(words) + " ") * 60, 0) for _ in range(40)]
    rows = good + bad
    rng.shuffle(rows)
    weights = train(spark.createDataFrame([*rows[:110], (None, None)], "text string, label int"))
    scored = score(spark.createDataFrame(rows[110:], "text string, label int"), weights).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.9
    assert all(0 <= r.score <= 1 for r in score(spark.createDataFrame([(None,), ("",)], "text string"), weights).collect())


def test_quality_is_fitted_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(quality, "_counted", None)  # in this process only, not in the tasks
    weights = train(spark.createDataFrame([("good text", 1), ("bad | bad", 0)], "text string, label int"))
    assert weights.any()
    assert not train(spark.createDataFrame([], "text string, label int")).any()


def test_labelled_sample_is_bounded_and_the_same_for_any_partitions(spark):
    docs = spark.createDataFrame([(k, None if k == 7 else f"text {k // 3}") for k in range(300)], DOCS)
    labels = spark.createDataFrame([(k, None if k % 10 == 0 else k % 2) for k in range(0, 400, 2)] + [(7, 1)], "doc_id long, label int")
    samples = [sorted(map(tuple, labelled_sample(docs.repartition(n), labels, max_rows=20).collect())) for n in (1, 16)]
    assert samples[0] == samples[1] and len(set(samples[0])) == 20
    whole = set(map(tuple, labelled_sample(docs, labels).collect()))
    assert whole == {(f"text {k // 3}", 0) for k in range(0, 300, 2) if k % 10} | {("", 1)}


def test_pipeline_keeps_what_the_classifier_keeps(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.queries, "quality_weights", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "score", lambda docs, _: docs.withColumn("score", F.col("text").cast("double")))
    docs = spark.createDataFrame([(1, "0.4"), (2, "0.6"), (3, "0.7"), (4, "0.9")], DOCS)
    assert [r.doc_id for r in corpus_pipeline.quality(spark, docs, "").collect()] == [3, 4]


def test_transcripts(spark):
    # An invented chat in which the second question has no marker.
    lines = ["Human: how far is it?", "I mean by train.", "AI: about an hour.", "and by car?", "AI: two."]
    assert [role for role, *_ in decode([(x, x != lines[1]) for x in lines])] == ["user", "user", "assistant", "user", "assistant"]
    rows = [(1, 0, "\n".join(lines[:3])), (1, 1, lines[3]), (1, 2, lines[4]), (None, None, None)]
    turns = parse_transcripts(spark.createDataFrame(rows, "conv_id long, position long, text string")).where("conv_id = 1").orderBy("position", "part")
    assert "\n".join(r.rendered for r in turns.collect()) == (
        "<|user|>\nhow far is it?\nI mean by train.\n<|assistant|>\nabout an hour.\n<|user|>\nand by car?\n<|assistant|>\ntwo."
    )
