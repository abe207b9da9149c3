"""Quality classifier: a sparse ensemble of rules over text statistics.

Statistics of every whole text feed a small random forest, fitted on a bounded
sample of labelled texts. Each path from a root to a node is a rule, such as
"few distinct words and many symbols". A lasso logistic regression keeps the few
rules that matter, and these become one Spark column expression, so scoring is
plain column arithmetic on the statistics.

Defined cases: a null or empty text has all statistics 0 and gets the score that
the rules give them. Without labels of both kinds every score is the share of
label 1 (1.0 without any label).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from adlens.llm.bpe import append_column
from adlens.llm.classes import stored
from adlens.llm.hashing import gram_hashes, limit_batches, word_hashes

STATISTICS = ["letters", "capitals", "digits", "symbols", "spaces", "words", "word_length", "distinct_words",
              "distinct_grams", "repeats", "line_words"]
#: Labelled texts that the classifier is fitted to, at most.
SAMPLE = 20_000


def _kinds() -> np.ndarray:
    """Letter (0), capital (1), digit (2), symbol (3), space (4) or line end (5) for each code point."""
    out = np.full(0x110000, 3, np.uint8)
    for code in range(0x3000):
        c = chr(code)
        out[code] = 5 if c == "\n" else 4 if c.isspace() else 1 if c.isupper() else 0 if c.isalpha() else 2 if c.isdigit() else 3
    out[0x3040:0xE000] = 0
    return out


def distinct(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many different values each text has."""
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=len(begins) - 1)


def measure(texts: list[str], kinds: np.ndarray) -> np.ndarray:
    """The statistics of each text; shares are of its characters or words."""
    size = np.array([*map(len, texts)])
    code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), size)
    kind = np.bincount(owner * 6 + kinds[code], minlength=6 * len(texts)).reshape(-1, 6)
    words, first = word_hashes(texts)
    count = np.diff(first)
    again = np.zeros(len(words) + 1)
    again[1:-1] = np.cumsum(words[1:] == words[:-1]) if len(words) else []
    again[-1] = again[-2] if len(words) else 0
    grams, begins = gram_hashes(words, first, 3)
    per = np.maximum(size, 1)
    letters = kind[:, 0] + kind[:, 1]
    return np.stack([letters / per, kind[:, 1] / np.maximum(letters, 1), kind[:, 2] / per, kind[:, 3] / per,
                     (kind[:, 4] + kind[:, 5]) / per, count, (size - kind[:, 4] - kind[:, 5]) / np.maximum(count, 1),
                     distinct(words, first) / np.maximum(count, 1), distinct(grams, begins) / np.maximum(np.diff(begins), 1),
                     (again[first[1:]] - again[first[:-1]]) / np.maximum(count, 1), count / (kind[:, 5] + 1)], 1)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``statistics``."""
    kinds = _kinds()

    def make(texts: pa.Array) -> pa.Array:
        found = measure([t or "" for t in texts.to_pylist()], kinds).astype(np.float64)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], STATISTICS)

    return append_column(docs, text, "statistics", StructType([StructField(s, DoubleType()) for s in STATISTICS]), make)


def paths(tree) -> list[tuple[tuple[int, bool, float], ...]]:
    """The conditions (statistic, whether above, bound) on the way to every node of a fitted tree."""
    found, waiting = [], [(tree._call_java("rootNode"), ())]
    while waiting:
        node, way = waiting.pop()
        if way:
            found.append(way)
        if node.getClass().getSimpleName() == "InternalNode":
            at, bound = node.split().featureIndex(), node.split().threshold()
            waiting.append((node.leftChild(), (*way, (at, False, bound))))
            waiting.append((node.rightChild(), (*way, (at, True, bound))))
    return found


def rule(way: tuple[tuple[int, bool, float], ...]) -> Column:
    """A path as a column: whether all its conditions hold."""
    out = F.lit(True)
    for at, above, bound in way:
        value = F.col("statistics")[STATISTICS[at]]
        out &= value > bound if above else value <= bound
    return out


def fit(labelled: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.002) -> Column:
    """Fit to rows with ``statistics`` and ``label`` (0 or 1) and return the score as a column over ``statistics``."""
    rows = stored(labelled.select("statistics", F.col("label").cast("double").alias("label")), "labelled_statistics")
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return F.lit(float(ones / n) if n else 1.0)
    vector = array_to_vector(F.array(*(F.col("statistics")[s] for s in STATISTICS)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="x", featureSubsetStrategy="onethird")
    ways = sorted({way for tree in forest.fit(rows.withColumn("x", vector)).trees for way in paths(tree)})
    if not ways:
        return F.lit(float(ones / n))
    met = stored(rows.select("label", F.array(*(rule(w).cast("double") for w in ways)).alias("rules")), "labelled_rules")
    met = met.select("label", array_to_vector("rules").alias("x"))
    model = LogisticRegression(featuresCol="x", regParam=lasso, elasticNetParam=1.0, maxIter=60).fit(met)
    total = F.lit(float(model.intercept))
    for way, weight in zip(ways, model.coefficients.toArray().tolist(), strict=True):
        if weight:
            total += F.when(rule(way), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def sample(labelled: DataFrame, key: str, limit: int = SAMPLE) -> DataFrame:
    """At most ``limit`` rows, the same on every run: those whose key has the least hash."""
    return labelled.orderBy(F.xxhash64(key), key).limit(limit)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  score: str = "score") -> DataFrame:
    """``docs`` with ``statistics`` and a column ``score`` (0 to 1). ``labels`` has the key and ``label``."""
    limit_batches(docs.sparkSession)
    wanted = sample(labels.where("label is not null"), key)
    learned = with_statistics(docs.select(key, text).join(F.broadcast(wanted), key), text)  # bounded by the sample
    fitted = fit(learned)
    return with_statistics(docs, text).withColumn(score, fitted)
