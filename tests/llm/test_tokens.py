"""Token operators against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm import bpe, packing, prefix_counts, token_files
from adlens.llm.token_files import open_sequences
from tests.llm.rows import documents, odd_texts, words


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.tokenizer_file(), "rb") as file:
        return bpe.ByteBpe(file.read())


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'srevmdl<|endoftext|>aé1½!"), st.characters(exclude_categories=["Cs"]))), max_size=4))
def test_encoding_and_every_prefix_equal_the_library(library, encoder, texts):
    counts = prefix_counts.PrefixCounter(encoder).count(texts)
    for text, found, prefixes in zip(texts, encoder.encode(texts), counts, strict=True):
        assert np.frombuffer(found, "<u4").tolist() == ids(library, text)
        assert encoder.encode_whole([text]) == [found]
        assert prefixes.tolist() == [len(ids(library, text[:i + 1])) for i in range(len(text))]


def test_round_trip_keeps_rows_and_other_columns(spark, library):
    texts = odd_texts()
    vocabulary = bpe.SharedBpe(spark)
    rows = bpe.decode(bpe.encode(documents(spark, texts), vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == [ids(library, t) for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts] and {r.score for r in rows} == {0.5}


def test_stored_counts_answer_prefix_and_budget_questions(spark, library):
    counted = prefix_counts.prefix_token_counts(documents(spark, odd_texts()), bpe.SharedBpe(spark))
    from pyspark.sql import functions as F
    rows = counted.select("text", prefix_counts.tokens_in_prefix(F.col("prefix_tokens"), F.lit(7)).alias("seven"),
                          prefix_counts.characters_within(F.col("prefix_tokens"), F.lit(5)).alias("fits")).collect()
    for r in rows:
        text = r.text or ""
        assert r.seven == len(ids(library, text[:7]))
        assert len(ids(library, text[:r.fits])) <= 5
        assert r.fits == len(text) or len(text) > 400 or all(
            len(ids(library, text[:i])) > 5 for i in range(r.fits + 1, len(text) + 1))


def test_packing_places_every_token_once(spark, library):
    rng = random.Random(4)
    texts = odd_texts() + [" ".join(words(rng, rng.choice([3, 10, 30, 60]))) for _ in range(150)]
    width, found = 128, {}
    for r in packing.pack(documents(spark, texts), bpe.SharedBpe(spark), width=width).collect():
        own = (ids(library, texts[r.doc_id]) + [2])[r.start:r.start + r.length]
        assert len(own) == r.length and zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        found.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = sum(len(ids(library, t)) + 1 for t in texts)
    assert sum(n for places in found.values() for _, n in places) == total
    for places in found.values():
        ends = [0, *(at + n for at, n in sorted(places))]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= width
    assert len(found) <= 1.03 * total / width + 1


def test_very_long_white_space_is_encoded_whole(encoder):
    text = "a" + "\n" * 1_200_000 + "b"
    assert encoder.encode_whole([text, "a"]) == encoder.encode([text, "a"])


def best_fit_decreasing(lengths, width):
    """Sequences that plain best fit takes, one piece at a time."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        at = min((r for r in rooms if r >= n), default=None)
        if at is None:
            rooms.append(width - n)
        else:
            rooms[rooms.index(at)] -= n
    return len(rooms)


@pytest.mark.parametrize("shape", ["even", "short", "long", "few"])
def test_packing_takes_no_more_sequences_than_best_fit(shape):
    rng = np.random.default_rng(5)
    lengths = {"even": rng.integers(1, 201, 3000), "short": 1 + (rng.random(4000) ** 3 * 199).astype(int),
               "long": rng.choice([51, 67, 70, 101, 99], 2000), "few": np.array([120, 90, 80, 60, 50])}[shape]
    counts = np.bincount(lengths, minlength=201)
    plan = packing.pack_lengths(counts, 200)
    assert sum(times for _, times in plan) <= best_fit_decreasing(lengths.tolist(), 200)


@pytest.mark.parametrize("most", [9, 900])
def test_packing_plan_holds_exactly_the_pieces(most):
    rng = np.random.default_rng(1)
    counts = np.concatenate([[0], rng.integers(0, most, 60) * rng.integers(0, 2, 60)])
    held = np.zeros_like(counts)
    for chosen, times in packing.pack_lengths(counts, 60):
        assert times > 0 and sum(n * k for n, k in chosen.items()) <= 60
        for n, k in chosen.items():
            held[n] += k * times
    assert (held == counts).all()


def test_sequence_files_give_back_documents_and_random_rows(spark, library, tmp_path):
    texts = [*odd_texts(), " ".join(["longer than two batches"] * 6000), "last"]
    files = token_files.write_sequences(documents(spark, texts), bpe.SharedBpe(spark), f"file://{tmp_path}/ids", width=16)
    rows = sorted(token_files.read_documents(files).collect())
    start = 0
    for r, text in zip(rows, texts, strict=True):
        own = ids(library, text) + [0]
        assert tuple(r)[1:] == (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    batch = open_sequences(files.orderBy("part").first().file).get_batch(0)
    assert batch.column("token_ids").type.list_size == 16 and len(batch.column("mask")[0]) == 16


def test_empty_tables(spark):
    none, vocabulary = documents(spark, []), bpe.SharedBpe(spark)
    assert packing.pack(none, vocabulary).count() == 0
    assert bpe.encode(none, vocabulary).count() == 0
    files = token_files.write_sequences(none, vocabulary, os.path.join(spark.sparkContext.getCheckpointDir() or "/tmp", "none"))
    assert token_files.read_documents(files).count() == 0
