"""Language mixtures: a plain version of the likelihoods, held-out texts and mixed ones. All languages are made up."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np

from adlens.llm import jobs, languages
from tests.llm.rows import documents, odd_texts

STEMS = {"aa": ["ka", "tor", "mi", "en"], "bb": ["ös", "tch", "ver", "ung"], "cc": ["ções", "qu", "lha", "os"], "dd": ["語", "文", "本", "の"]}


def sentence(rng, lang, n=40):
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def labelled(spark, rng, each=25):
    rows = [(i, sentence(rng, lang), lang, 0.5) for i, lang in enumerate(list(STEMS) * each)]
    return spark.createDataFrame(rows + [(900, None, "aa", 0.5), (901, "no label", None, 0.5), (902, "", "bb", 0.5)],
                                 "doc_id long, text string, lang string, score double")


def test_features_are_letters_with_their_neighbours():
    texts = ["Ab c", "", "1 2!", "b", "ab-c"]
    place, owner = languages.features(texts)
    assert owner.tolist() == [0, 0, 0, 3, 4, 4, 4]
    assert place[:3].tolist() == place[4:].tolist() and len(set(place[:3].tolist())) == 3


def test_single_and_mixed_texts(spark):
    rng = random.Random(1)
    model = languages.LanguageModel(labelled(spark, rng))
    assert model.names.tolist() == sorted(STEMS)
    truth, texts = [], []
    for _ in range(40):
        a, b = rng.sample(sorted(STEMS), 2)
        texts += [sentence(rng, a), sentence(rng, a, 60) + " " + sentence(rng, b, 30), sentence(rng, a, 60) + " " + STEMS[b][0]]
        truth += [{a}, {a, b}, {a}]
    rows = model.identify(documents(spark, texts + odd_texts())).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + len(odd_texts()) and {r.score for r in rows} == {0.5}
    right = [{m.lang for m in r.language.mixture} == t for r, t in zip(rows, truth, strict=False)]
    assert np.mean(right) >= 0.95
    for r in rows:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.language.lang == "und") == (not letters) and 0 <= r.language.share <= 1
        assert abs(sum(m.share for m in r.language.mixture) - letters) < 1e-6
        assert r.language.share == max([0.0, *(m.share for m in r.language.mixture)])


def test_shares_are_the_likeliest_ones(spark):
    rng = np.random.default_rng(4)
    likely = rng.dirichlet(np.full(1 << languages.BITS, 0.01), 2).T + 1e-9
    place = np.concatenate([rng.choice(1 << languages.BITS, n, p=likely[:, i] / likely[:, i].sum()) for i, n in ((0, 700), (1, 300))])
    found = languages.mixtures(likely, place, np.zeros(1000, np.int64), 2)
    grid = np.linspace(0, 1, 1001)[1:-1]
    times = Counter(place.tolist())
    at, n = np.array(list(times)), np.array(list(times.values()))
    best = grid[np.argmax([(n * np.log(likely[at, 0] * g + likely[at, 1] * (1 - g))).sum() for g in grid])]
    assert abs(found[0, 0] - best) < 0.005 and found[1].tolist() == [0, 0]


def test_job_learns_from_no_held_out_document(spark, tmp_path):
    rng = random.Random(2)
    held = [i for i in range(120) if zlib.crc32(str(i).encode()) % 4 == 2]
    # Held-out rows carry wrong labels, which must not matter.
    rows = [(i, sentence(rng, "aa" if i % 2 else "bb"), "zz" if i in held else "aa" if i % 2 else "bb") for i in range(120)]
    spark.createDataFrame(rows + [(500, None, "aa")], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.document_languages(spark, str(tmp_path)).collect()}
    assert {i for i, r in found.items() if r.held_out} - {500} == set(held)
    assert all(found[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(120)) and found[500].lang_pred == "und"


def test_nothing_learned_and_no_rows(spark):
    nothing = languages.LanguageModel(documents(spark, ["some text"]))
    assert [r.language.lang for r in nothing.identify(documents(spark, ["x", None])).collect()] == ["und", "und"]
    assert nothing.identify(documents(spark, [])).count() == 0
