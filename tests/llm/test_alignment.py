"""Alignment of two tokenizers against whole texts encoded by the libraries and compared pair by pair."""

from __future__ import annotations

import cProfile
import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adlens.llm import alignment, jobs
from adlens.llm.bpe import byte_symbols, tokenizer_file
from tests.llm.rows import documents, odd_texts


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(tokenizer_file())
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(name="piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def aligner():
    files = [tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model")]
    return alignment.Aligner(*(open(f, "rb").read() for f in files))


def plain(libraries, text):
    """Tokens, groups and linked pairs of a text by comparing all of them."""
    a, b = libraries
    if not text:
        return [], [], "", []
    symbols, tokens = byte_symbols(), []
    for ids, raw in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(symbols[c] for c in a.id_to_token(i))),
                     (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                      else b.id_to_piece(i).replace("▁", " ").encode())):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(raw(i))))
            at = out[-1][2]
        if b"".join(map(raw, ids)) != (" " + text).encode():
            return [], [], "", []
        tokens.append(out)
    x, y = tokens
    groups, begin = [], 0
    for end in sorted({t[2] for t in x} & {t[2] for t in y}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= end) for side in (x, y)))
        begin = end
    links = [(i, j) for i, s, e in x for j, u, v in y if s < v and u < e] if len(x) < 3000 else []
    return x, y, ";".join(groups), links


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_common_ends(a, b):
    a, b = sorted(a), sorted(b)
    assert alignment.common_ends(a, b) == [(a.index(x), b.index(x)) for x in a if x in b]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("  \n\t'srevmdl<|endoftext|>aé1½!▁　\x1c"), st.characters(exclude_categories=["Cs"]))))
def test_whole_texts_equal_the_libraries(libraries, aligner, text):
    x, y, groups, links = plain(libraries, text)
    found = next(aligner.align([text]))
    assert found[:5] == (len(x), len(y), len(groups.split(";")) if groups else 0, len(links), groups)


def test_common_ends_from_known_places():
    assert alignment.common_ends([2, 5, 9], [1, 2, 4, 5, 7, 9], [0, 2, 2]) == [(0, 1), (1, 3), (2, 5)]


def test_texts_aligned_together_equal_the_libraries(libraries, aligner):
    texts = ["plain words, don't", "", "Überraschung ½ tokenization", "a ▁ b", "<|endoftext|> <s>", "x" * 300 + "  y\n", " 　 z",
             *(t or "" for t in odd_texts()[:6])]
    for text, found in zip(texts, aligner.align(texts), strict=True):
        x, y, groups, links = plain(libraries, text)
        assert found[:5] == (len(x), len(y), len(groups.split(";")) if groups else 0, len(links), groups)


def test_few_calls_for_each_new_word(aligner):
    words = [f"unheard{i}of" for i in range(5000)]
    with cProfile.Profile() as calls:
        aligner.align_words(words)
    assert sum(entry.callcount for entry in calls.getstats()) < 20 * len(words)


@pytest.mark.parametrize("shared", [1 << 20, 40, 0])
def test_support_of_links(spark, libraries, shared):
    texts = ["the same words", "the same words again", "other words, the same", "Überraschung ▁", *odd_texts()[:6], odd_texts()[8]]
    both = alignment.SharedTokenizers(spark)
    path = os.path.join(spark.sparkContext.getConf().get("spark.checkpoint.dir"), f"aligned-{shared}")
    alignment.align(documents(spark, texts), both).select("doc_id", "alignment.*").write.parquet(path)
    rows = alignment.link_support(spark.read.parquet(path), both, shared).orderBy("doc_id").collect()
    links = [plain(libraries, t)[3] for t in texts]
    counts = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    assert [(r.n_best, r.count_sum) for r in rows] == [
        (sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found)) for found in links]


def test_job(spark, libraries, tmp_path):
    texts = ["one text", None, "another, longer text"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for r, text in zip(jobs.tokenizer_alignment(spark, str(tmp_path)).orderBy("doc_id").collect(), texts, strict=True):
        x, y, groups, links = plain(libraries, text)
        assert (r.n_a, r.n_b, r.n_links) == (len(x), len(y), len(links))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.tokenizer_alignment(spark, str(tmp_path)).count() == 0
