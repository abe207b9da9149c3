"""Models: exact counts, probabilities that add up, and held-out accuracy on made-up texts."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.class_lm import ClassModel, Sizes, neighbour_counts, token_keys
from adlens.llm.quality import score_quality
from adlens.llm.toxicity import score_toxicity
from tests.llm.rows import documents, odd_texts, words

LABELS = "doc_id long, label int"


def tokens(text):
    """The words of a text, with A-Z in lower case, and its end; bytes.lower and bytes.split know ASCII only."""
    return [*(text or "").encode().lower().split(), b""]


def keys_of(texts):
    """The key of every word and the end."""
    keys, begins = token_keys(texts)
    flat = [w for t in texts for w in tokens(t)]
    assert len(flat) == len(keys) and np.diff(begins).tolist() == [len(tokens(t)) for t in texts]
    return dict(zip(flat, keys.tolist(), strict=True))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("aAbZé. \t\x0b\x1c\xa0!,ß語"), st.characters(exclude_categories=["Cs"])), max_size=90), max_size=5))
def test_keys_tell_words_apart(texts):
    found = keys_of(texts)
    assert len(set(found.values())) == len(found) and found.get(b"", 0) == 0 and min(found.values(), default=0) >= 0


@pytest.mark.parametrize("shared", [0, 80, 5000])
def test_language_model(spark, shared):
    rng = random.Random(5)
    nouns, verbs = words(rng, 60), [w + "s" for w in words(rng, 60)]
    texts = [" ".join(x for _ in range(40) for x in (rng.choice(nouns), rng.choice(verbs))) for _ in range(80)] + odd_texts()
    texts.append("one unseen another pair of unseen words here")
    docs = documents(spark, texts)
    # Small sizes, so that words of every kind occur: broadcast and joined.
    model = ClassModel(docs.where("doc_id % 5 > 0").select("text"), Sizes(classes=4, rounds=6, shared=shared))
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in model.score(docs).collect()}
    assert len(rows) == len(texts) and model.placed <= shared
    keys = keys_of(texts)
    of = dict(zip(model.keys[:-1].tolist(), model.classes.tolist(), strict=False)) | {r["key"]: r["class"] for r in model.rest.collect()}
    of[0] = 4
    size = [sum(n + 0.1 for w, n in counts.items() if of[keys[w]] == c) or 0.1 for c in range(37)]
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(rows[i].base_score - base) < 1e-6 * max(1, abs(base)) and rows[i].score < 0
        # The model's own score, token by token: class after class, and the word within its class.
        score, before = 0.0, 4
        for w in own:
            here = of.get(keys[w], 5 + keys[w] % 32)
            score += model.log_follow[before, here] + math.log10((counts[w] + 0.1) / size[here])
            before = here
        assert abs(rows[i].score - score) < 1e-6 * max(1, abs(score))
    assert np.allclose((10 ** model.log_follow).sum(1), 1)
    held = [r for i, r in rows.items() if i % 5 == 0 and i < 80]
    # Without frequent words there are no classes yet whose order the others could follow.
    assert shared == 0 or sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("shared", [30, 5000])
def test_every_training_word_gets_the_class_of_its_neighbours(spark, shared):
    rng = random.Random(8)
    nouns, verbs = ([f"{kind}{i}x" for i in range(60)] for kind in "nv")
    texts = [" ".join(x for _ in range(40) for x in (nouns[int(60 * rng.random() ** 2)], verbs[int(60 * rng.random() ** 2)]))
             for _ in range(60)]
    model = ClassModel(documents(spark, texts).select("text"), Sizes(classes=4, shared=shared))
    named = {k: w for w, k in keys_of(texts).items()}
    of = {named[k]: int(c) for k, c in zip(model.keys[:-1].tolist(), model.classes, strict=False)}
    of |= {named[r["key"]]: r["class"] for r in model.rest.collect()}
    assert of.keys() == {w for t in texts for w in tokens(t) if w} and len(of) > 100 and max(of.values()) < 4
    # Nouns and verbs alternate and look alike, so only their neighbours tell them apart.
    assert not {c for w, c in of.items() if w[:1] == b"n"} & {c for w, c in of.items() if w[:1] == b"v"}
    assert model.between.sum() == sum(len(tokens(t)) for t in texts)


def test_transitions_follow_the_moves(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(90 * rng.random() ** 2)}" for _ in range(50)) for _ in range(40)]
    model = ClassModel(documents(spark, texts).select("text"), Sizes(classes=4, rounds=5, shared=5000))
    named = {k: w for w, k in keys_of(texts).items()}
    of = {named[k]: int(c) for k, c in zip(model.keys[:-1].tolist(), model.classes, strict=False)}
    expected = Counter()
    for text in texts:
        classes = [4, *(of[w] if w else 4 for w in tokens(text))]
        expected.update(zip(classes, classes[1:], strict=False))
    found = {(int(a), int(b)): int(model.between[a, b]) for a, b in np.argwhere(model.between)}
    assert sum(model.moves) and found == expected


def test_language_model_is_handed_little_at_a_time(spark):
    # Made-up texts of a million letters each.
    docs = spark.range(12, numPartitions=1).selectExpr("repeat('some words ', 90909) as text")
    ClassModel(docs, Sizes(classes=4, rounds=1))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    found = [r.n for r in docs.mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 12 and max(found) <= 6


def test_language_model_without_training_texts(spark):
    docs = documents(spark, ["some words", None])
    scored = ClassModel(docs.where("false").select("text")).score(docs).collect()
    assert [r.n_known for r in scored] == [0, 0] and all(math.isfinite(r.score) for r in scored)


def split_accuracy(rows, truth, bound):
    return np.mean([(r.score >= bound) == bool(truth[r.doc_id]) for r in rows if r.doc_id in truth and r.doc_id % 4 == 0])


def test_quality_rules_hold_on_unseen_texts(spark):
    rng = random.Random(6)
    good = [" ".join(words(rng, rng.randint(30, 90))) + "." for _ in range(120)]
    poor = [" ".join([w + "$$$" for w in words(rng, 40)]) if i % 2 else " ".join([words(rng, 1)[0]] * 50) for i in range(60)]
    texts = good + poor + odd_texts()
    truth = {i: int(i < 120) for i in range(180)}
    labels = spark.createDataFrame([(i, x) for i, x in truth.items() if i % 4] + [(500, None)], LABELS)
    rows = score_quality(documents(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert split_accuracy(rows, truth, 0.3) >= 0.95


def test_toxic_words_are_learned_and_clean_texts_left_alone(spark):
    rng = random.Random(7)
    # "vile" and "rotten" stand in for insults; all texts are made up.
    texts, truth = [], {}
    for i in range(400):
        text = words(rng, 60)
        if i % 4 == i // 100 % 4:
            text.insert(rng.randrange(60), rng.choice(["vile", "Rotten,"]))
            truth[i] = 1
        texts.append(" ".join(text))
    truth = {i: truth.get(i, 0) for i in range(400)}
    labels = spark.createDataFrame([(i, x) for i, x in truth.items() if i % 4], LABELS)
    rows = score_toxicity(documents(spark, texts + odd_texts()), labels).collect()
    assert len(rows) == 400 + len(odd_texts()) and all(0 <= r.score <= 1 for r in rows)
    assert split_accuracy(rows, truth, 0.5) >= 0.95


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], LABELS)
    assert {r.score for r in score_quality(documents(spark, ["x", None]), labels).collect()} == {1.0}
    assert {r.score for r in score_toxicity(documents(spark, ["x", None]), labels).collect()} == {0.5}
    assert score_quality(documents(spark, []), labels).count() == 0


def test_neighbour_counts_hold_little_at_a_time():
    # Made-up pairs, nearly all different.
    pairs, units = np.random.default_rng(4).integers(0, 50_000 ** 2, 300_000), 50_000
    both = np.concatenate([pairs, pairs[:1000]])
    expected = Counter((both // units * 2 * units + units + both % units).tolist())
    expected.update((both % units * 2 * units + both // units).tolist())
    held = [pairs, pairs[:1000].copy()]
    del pairs, both
    tracemalloc.start()
    keys, n = neighbour_counts(held, units)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not held and dict(zip(keys.tolist(), n.tolist(), strict=True)) == expected and (np.diff(keys) > 0).all()
    assert peak < 80 * 301_000, peak / 301_000
