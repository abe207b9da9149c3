"""Small tables made up for the tests, with the odd rows that real ones hold."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, score double"
SYLLABLES = ["ka", "to", "mi", "re", "su", "lon", "var", "pel", "dri", "qua"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated and multilingual texts, and one with a special token written out."""
    return [None, "", "  \n ", "a", "a", "it's  they're 'll\n\n we'd", "x" * 5000, " ".join(["again"] * 3000),
            "Grüße, señor! 12½ 一二三 　 é́ 😀😀", "end <|endoftext|>now  <|endoftext|>", "tab\tand\r\nline  "]


def documents(spark, texts):
    """Documents with these texts; the extra columns have names that operators use too."""
    return spark.createDataFrame([(i, t, None, 0.5) for i, t in enumerate(texts)], DOCS)
