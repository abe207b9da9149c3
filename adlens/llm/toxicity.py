"""Toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The features of a text are its distinct words, word pairs and pairs with one word
between them, hashed into a fixed number of places. The learner takes a bounded
sample of labelled texts one by one. Each place has a learning rate of its own,
and its weight stays exactly 0 until the evidence outweighs the L1 penalty, so what
remains is a short list of weights that every task can hold.

Words are runs of letters and digits in lower case.

Defined cases: a null or empty text has no features and gets the score of the
intercept alone; without labelled texts every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adlens.llm.bpe import append_column, chunks
from adlens.llm.hashing import limit_batches, mix, word_hashes
from adlens.llm.quality import sample

#: Places for features, as a power of two; labelled texts that the classifier is fitted to, at most; passes over them.
BITS, SAMPLE, PASSES = 20, 20_000, 4
#: Learning rate and its offset, L1 and L2 penalties.
RATE, OFFSET, L1, L2 = 3.0, 1.0, 10.0, 1.0


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words, pairs and skip pairs of all texts, and where each text's places begin (and the end)."""
    words, first = word_hashes([t.lower() for t in texts], letters=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    parts, owners = [words], [owner]
    with np.errstate(over="ignore"):
        for apart, salt in ((1, np.uint64(3)), (2, np.uint64(5))):
            same = owner[apart:] == owner[:-apart]
            parts.append(mix(words[:-apart] * salt + words[apart:])[same])
            owners.append(owner[apart:][same])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    places = (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64)[order]
    return places, np.searchsorted(owner[order], np.arange(len(texts) + 1))


class Ftrl:
    """The FTRL-proximal learner (McMahan et al., 2013) for features that are present or not."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        penalty = np.full(z.shape, L1)
        penalty[-1] = 0  # the intercept comes last
        return -np.sign(z) * np.maximum(np.abs(z) - penalty, 0) / ((OFFSET + np.sqrt(n)) / RATE + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / RATE * w
        self.n[at] = n + slope * slope


def fit(labelled: DataFrame, key: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights that are not 0 (the place after the last is the intercept), from a bounded sample."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(2)):
                places, begins = features([t or "" for t in batch.column(2)[part].to_pylist()])
                sets = [np.unique(places[a:b]).astype("<i4").tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], batch.column(1)[part], pa.array(sets, pa.binary())],
                                                 ["turn", "label", "places"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(label, np.frombuffer(places, "<i4")) for batch in batches
                for label, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        model = Ftrl()
        for _ in range(PASSES):
            for label, places in held:
                model.learn(np.append(places, 1 << BITS), label)
        weights = model.weights(slice(None))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["place", "weight"])

    rows = labelled.select(F.xxhash64(key).alias("turn"), F.col("label").cast("int").alias("label"), text)
    # One learner takes them all; their number is bounded by the sample.
    order = rows.mapInArrow(hashed, "turn long, label int, places binary").repartition(1).sortWithinPartitions("turn")
    found = order.mapInArrow(learn, "place long, weight double").collect()
    return np.array([r["place"] for r in found], np.int64), np.array([r["weight"] for r in found])


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   score: str = "score") -> DataFrame:
    """``docs`` with a column ``score`` (0 to 1). ``labels`` has the key and ``label``."""
    limit_batches(docs.sparkSession)
    wanted = sample(labels.where("label is not null"), key, SAMPLE)
    at, weight = fit(docs.select(key, text).join(F.broadcast(wanted), key), key, text)

    def make(texts: pa.Array) -> pa.Array:
        weights = np.zeros((1 << BITS) + 1)
        weights[at] = weight
        places, begins = features([t or "" for t in texts.to_pylist()])
        used = np.flatnonzero(weights[places])
        owner = np.searchsorted(begins, used, side="right") - 1
        # A feature counts once in a text however often it occurs.
        owner, place = np.unique(np.stack([owner, places[used]]), axis=1)
        total = weights[-1] + np.bincount(owner, weights[place], len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return append_column(docs, text, score, DoubleType(), make)
