"""Stages of the corpus pipeline on made-up documents: what goes, what stays, and that nothing else changes."""

from __future__ import annotations

import random
import zlib

import corpus_pipeline
from tests.llm.rows import words

COLUMNS = "doc_id long, text string, Statistics string, score double, _quality int, row long, language string, `a.b` string"


def folder(spark, tmp_path, rows, labels):
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def row(key, text):
    return key, text, f"s{key}", 0.5, 7, 8, "x", "y"


def read(spark, path):
    return spark.read.parquet(f"{path}/documents.parquet")


def test_filters_learn_from_other_documents_and_keep_all_columns(spark, tmp_path):
    rng = random.Random(4)
    # "vile" stands in for an insult; poor texts repeat one word.
    texts = {i: " ".join(words(rng, 60)) for i in range(400)}
    toxic, poor = set(range(0, 400, 4)), set(range(1, 400, 4))
    texts |= {i: texts[i] + " vile " + texts[i][:20] for i in toxic} | {i: " ".join([texts[i][:4]] * 60) for i in poor}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    # Labels of held-out documents are wrong and must not matter.
    labels = [(i, int((i in poor) == (i in held)), int((i in toxic) != (i in held))) for i in texts]
    path = folder(spark, tmp_path, [row(i, t) for i, t in texts.items()], labels)
    docs = read(spark, path)
    for stage, gone in ((corpus_pipeline.good_documents, poor), (corpus_pipeline.civil_documents, toxic)):
        kept = stage(spark, docs, path)
        assert kept.schema == docs.schema
        found = {r.doc_id: tuple(r) for r in kept.collect()}
        assert len(found.keys() ^ (texts.keys() - gone)) <= 4
        assert all(r == row(i, texts[i]) for i, r in found.items())


def test_only_similar_texts_are_duplicates(spark, tmp_path):
    rng = random.Random(5)
    one, two, three = (" ".join(words(rng, 200)) for _ in range(3))
    rows = [row(3, one), row(2, one + " more"), row(2, two), row(2, two), row(9, three), row(None, three), row(None, "alone"),
            row(5, None), row(6, "")]
    path = folder(spark, tmp_path, rows, [(1, 1, 0)])
    kept = corpus_pipeline.distinct_documents(spark, read(spark, path), path)
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
        [row(2, one + " more"), row(2, two), row(9, three), row(None, "alone"), row(5, None)], COLUMNS).collect()))


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(words(rng, 100)) for _ in range(30)]
    path = folder(spark, tmp_path, [row(i, t) for i, t in enumerate(texts + texts)], [(i, 1, 0) for i in range(60)])
    places = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in places} == set(range(30)) and max(r.offset + r.length for r in places) <= 1024
