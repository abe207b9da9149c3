"""Joins and searches by similarity against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from adlens.llm import vector_search
from adlens.llm.classes import stored
from adlens.llm.ngram_join import band_plan, ngram_join
from adlens.llm.vector_join import vector_join
from adlens.llm.vector_search import top_k
from tests.llm.rows import documents, odd_texts, words


def classes(items, linked):
    """Links and least reachable item of each, by comparing all pairs."""
    links, least = dict.fromkeys(items, 0), {i: i for i in items}
    pairs = [(a, b) for a in items for b in items if a != b and linked(a, b)]
    for a, _ in pairs:
        links[a] += 1
    while any(least[b] > least[a] for a, b in pairs):
        for a, b in pairs:
            least[b] = min(least[a], least[b])
    return {i: (links[i], least[i]) for i in items}


def test_ngram_join_equals_all_pairs(spark):
    rng = random.Random(2)
    texts = odd_texts()
    for _ in range(12):
        base = words(rng, 120)
        for changes in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for at in rng.sample(range(120), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy).upper() if changes == 1 else "  ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())

    def similar(a, b):
        both = len(sets[a] & sets[b])
        return not sets[a] and not sets[b] or both and both >= 0.8 * (len(sets[a]) + len(sets[b]) - both)

    found = {r.doc_id: (r.n_links, r.class_id) for r in ngram_join(documents(spark, texts)).collect()}
    assert found == classes(range(len(texts)), similar)


def test_bands_reach_the_wanted_recall():
    bands, rows = band_plan(0.8, 0.9999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9999 and bands * rows <= 128


VECTORS = "vec_id long, embedding array<float>, label int"
BAD = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], []]


def vectors():
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(15):
        base = rng.normal(size=8)
        for noise in (0, 0, 0.05, 0.1, 0.15):
            rows.append((base + noise * rng.normal(size=8)).astype(np.float32).tolist())
    out = [(i, v, None if i % 17 == 5 else i % 2) for i, v in enumerate([v for v in rows for _ in range(2)])]
    return out + [(1000 + i, v, 1) for i, v in enumerate(BAD)]


def test_vector_join_equals_all_pairs(spark):
    rows = vectors()
    value = {i: np.array(v, float) for i, v, _ in rows if i < 1000}
    label = {i: x for i, _, x in rows}

    def similar(a, b):
        if a not in value or b not in value or label[a] is None or label[a] != label[b]:
            return False
        return value[a] @ value[b] / math.sqrt((value[a] @ value[a]) * (value[b] @ value[b])) >= 0.98

    found = {r.vec_id: (r.n_links, r.class_id) for r in vector_join(spark.createDataFrame(rows, VECTORS)).collect()}
    assert found == classes([i for i, *_ in rows], similar)


def test_search_equals_sorting_all_scores(spark):
    rows = vectors()
    value = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)
             for i, v, _ in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all()}
    found: dict[int, list] = {}
    for r in top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 7 == 0, k=9).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in (i for i in value if i % 7 == 0):
        best = sorted(((i, int(v @ value[q])) for i, v in value.items() if i != q), key=lambda x: (-x[1], x[0]))
        assert found.pop(q) == best[:9]
    assert not found


def test_search_over_blocks_and_groups_sends_a_small_index(spark, monkeypatch):
    # Made-up vectors with many ties; small limits make several blocks and groups of queries of them.
    monkeypatch.setattr(vector_search, "CELLS", 64 * 200)
    monkeypatch.setattr(vector_search, "GROUP", 70)
    sent = []
    monkeypatch.setattr(vector_search, "stored", lambda rows, name: sent.append(stored(rows, name)) or sent[-1])
    value = np.random.default_rng(8).integers(-9, 10, (1500, 64))
    value[300:700] = value[5]
    table = spark.createDataFrame([(i, (v / 64).tolist(), 1) for i, v in enumerate(value)], VECTORS)
    found = top_k(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").toPandas()
    scores = value[::5] @ value.T
    scores[np.arange(300), np.arange(300) * 5] = -10 ** 6
    best = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert (found.vec_id.to_numpy().reshape(-1, 20) == best).all()
    assert (found.score.to_numpy().reshape(-1, 20) == np.take_along_axis(scores, best, 1)).all()
    blocks = [(len(r["ids"]) // 8, sum(len(r[c]) for c in r.asDict() if c not in ("ids", "block"))) for r in sent[0].collect()]
    assert len(blocks) > 5 and sum(n for n, _ in blocks) == 1500
    # The plain integers would take 512 bytes a row.
    assert sum(size for _, size in blocks) < 1500 * 64


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, 2.0, float(i % 3)], 1) for i in range(9)] + [(10 + i, [1.0, float(i % 2)], 1) for i in range(4)]
    table = spark.createDataFrame(rows, VECTORS)
    found = {r.vec_id: (r.n_links, r.class_id) for r in vector_join(table).collect()}
    assert found == {i: (2, i % 3) for i in range(9)} | {10 + i: (1, 10 + i % 2) for i in range(4)}
    best = top_k(table, F.col("vec_id").isin(0, 11), k=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in best] == [(0, 1), (0, 2), (11, 13), (11, 10)]


def test_vectors_without_a_key_are_set_apart(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (None, None, 1)], VECTORS)
    found = [tuple(r) for r in vector_join(table).orderBy("vec_id").collect()]
    assert found == [(None, 0, None, True), (None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert [(r.query_id, r.vec_id) for r in top_k(table, F.lit(True)).orderBy("query_id").collect()] == [(1, 2), (2, 1)]


def test_empty_tables(spark):
    assert ngram_join(documents(spark, [])).count() == 0
    none = spark.createDataFrame([], VECTORS)
    assert vector_join(none).count() == 0 and top_k(none, F.col("vec_id") > 0).count() == 0
