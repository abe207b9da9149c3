"""Fill-in-the-middle texts against slicing, and the exact way back."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from adlens.llm import infilling, jobs
from tests.llm.rows import documents, odd_texts, words


def expected(key, text):
    """Form, characters of prefix and middle, and output, by plain slicing."""
    text, digest = text or "", hashlib.sha256(f"1:{key}".encode()).hexdigest()
    a, b, c, d = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return "plain", None, None, text
    i, j = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    if d % 100 < 20:
        return "spm", i, j - i, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", i, j - i, f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.binary(max_size=40), st.data())
def test_rotation_exchanges_blocks(raw, data):
    a, b, c = sorted(data.draw(st.lists(st.integers(0, len(raw)), min_size=3, max_size=3)))
    buffer = bytearray(raw)
    infilling.rotate(buffer, a, b, c)
    assert bytes(buffer) == raw[:a] + raw[b:c] + raw[a:b] + raw[c:]


@given(st.text(alphabet="<PSM>aé😀 ", max_size=30).filter(lambda t: not any(s in t for s in ("<P>", "<S>", "<M>"))), st.data())
def test_every_cut_is_restored(text, data):
    a, b = sorted(data.draw(st.lists(st.integers(0, len(text)), min_size=2, max_size=2)))
    at = [len(text[:i].encode()) for i in (a, b)]
    for form in ("psm", "spm"):
        assert infilling.restore_text(infilling.transform(text.encode(), *at, form), form) == text.encode()


def test_every_document_is_arranged_and_restored(spark):
    import random
    rng = random.Random(3)
    texts = odd_texts() + ["has <S> inside", "<P>", "é"] + [" ".join(words(rng, 30)) + " ü😀" for _ in range(200)]
    rows = infilling.restore(infilling.fill_in_middle(documents(spark, texts))).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and {r.score for r in rows} == {0.5}
    for r, text in zip(rows, texts, strict=True):
        made = r.infilling
        assert (made.form, made.prefix_chars, made.middle_chars, made.output) == expected(r.doc_id, text)
        assert made.n == len(text or "") and r.restored == (text or "")
    assert {r.infilling.form for r in rows} == {"plain", "psm", "spm"}


def test_null_keys_repeated_rows_and_no_rows(spark):
    rows = [(None, "some text here", None, 0.5)] * 2 + [(4, "other text", None, 0.5)] * 2
    made = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, infilling string, score double"))
    assert made.columns == ["doc_id", "text", "score", "infilling"] and made.count() == 4
    assert len({r.infilling.output for r in made.collect()}) == 2
    assert infilling.restore(infilling.fill_in_middle(documents(spark, []))).count() == 0


def test_job_columns(spark, tmp_path):
    texts = ["first text", None, "a < b > c"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.infilling_texts(spark, str(tmp_path)).orderBy("doc_id").collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert [tuple(r) for r in rows] == [
        (i, len(t or ""), *expected(i, t)[:3], sha(expected(i, t)[3]), sha(t or "")) for i, t in enumerate(texts)]
