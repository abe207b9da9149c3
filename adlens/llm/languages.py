"""Languages of a text, several if it mixes them, by mixture inference.

Every letter with its two neighbours is a feature. How often each language uses each
feature is counted over all labelled texts. A text is then taken as a mixture:
expectation-maximisation estimates which share of its letters each language wrote. It
starts from the single likeliest language and adds another only while that raises the
likelihood by more than a penalty, so a foreign name makes no second language.

Defined cases: a text that is null or has no letter is in no language (``und``, share
0), and so is every text if nothing was learned; rows without a text or a language
teach nothing; repeated rows count each time when learning and get equal answers;
texts of any length are read whole. A column that has the name of the result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from adlens.llm.bpe import append_column, chunks
from adlens.llm.hashing import limit_batches

UNKNOWN = "und"
#: Places for features, as a power of two; weight of what all languages share in each of them.
BITS, COMMON = 16, 0.02
#: What a further language must add to the log-likelihood, per unit of the logarithm of the number of letters.
PENALTY = 3.0
#: Steps of expectation-maximisation at most, and the change in shares at which it ends.
STEPS, SETTLED = 40, 1e-3
#: Languages that a task counts before it passes them on.
COUNTED = 256
SHARE = StructType([StructField("lang", StringType()), StructField("share", DoubleType())])
RESULT = StructType([*SHARE.fields, StructField("mixture", ArrayType(SHARE))])


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The place of every letter with its neighbours, and the text it belongs to. All that is no letter is alike."""
    lowered = [t.lower() for t in texts]
    code = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[code]
    at = np.flatnonzero(letter)
    code = np.where(letter, code, 0).astype(np.uint64)
    with np.errstate(over="ignore"):
        key = (code[at - 1] << np.uint64(42)) | (code[at] << np.uint64(21)) | code[at + 1]
        place = (key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return place.astype(np.int64), np.searchsorted(ends, at, "left")


def letter_counts(labelled: DataFrame) -> DataFrame:
    """How often each language (first column) has each feature in the texts of the second column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                                 ["lang", "place", "n"])
            held.clear()

        for batch in batches:
            for part in chunks(batch.column(1)):
                langs = batch.column(0)[part].to_pylist()
                place, owner = features(batch.column(1)[part].to_pylist())
                names, which = np.unique(np.array(langs, object), return_inverse=True)
                for i, name in enumerate(names):
                    found = np.bincount(place[which[owner] == i], minlength=1 << BITS)
                    held[name] = held[name] + found if name in held else found
                if len(held) > COUNTED:
                    yield from out()
        yield from out()

    return labelled.mapInArrow(run, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))


def mixtures(likely: np.ndarray, place: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text the share of each language; rows of texts without features are 0.

    ``likely`` has the probability of each feature (row) in each language.
    """
    shares = np.zeros((texts, likely.shape[1]))
    keys, times = np.unique((owner << BITS) | place, return_counts=True)
    owner = keys >> BITS
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    if not len(begins) or not likely.shape[1]:
        return shares
    texts_of, row = owner[begins], np.repeat(np.arange(len(begins)), np.diff([*begins, len(owner)]))
    chance, times = likely[keys & ((1 << BITS) - 1)], times.astype(float)
    letters = np.add.reduceat(times, begins)
    alone = np.add.reduceat(times[:, None] * np.log(chance), begins)
    chosen = alone.argmax(1)[:, None]
    reached, weights = alone.max(1), np.ones((len(begins), 1))
    shares[texts_of, chosen[:, 0]] = 1
    penalty = PENALTY * np.log(letters + 1)
    while chosen.shape[1] < likely.shape[1]:
        # How much faster than itself the mixture would grow by a little of each other language; this bounds what it can add.
        own = np.take_along_axis(chance, chosen[row], 1)
        mixed = (own * weights[row]).sum(1)
        pull = np.add.reduceat((times / mixed)[:, None] * chance, begins) / letters[:, None]
        np.put_along_axis(pull, chosen, 0, 1)
        more = letters * np.log(np.maximum(pull.max(1), 1)) > penalty
        if not more.any():
            break
        # Only texts that may gain go on.
        kept = more[row]
        texts_of, letters, reached, penalty = (x[more] for x in (texts_of, letters, reached, penalty))
        chosen = np.concatenate([chosen[more], pull[more].argmax(1)[:, None]], 1)
        times, chance, row = times[kept], chance[kept], (np.cumsum(more) - 1)[row[kept]]
        begins = np.flatnonzero(np.diff(row, prepend=-1))
        own = np.take_along_axis(chance, chosen[row], 1)
        weights = np.concatenate([weights[more] * 0.8, np.full((len(begins), 1), 0.2)], 1)
        for _ in range(STEPS):
            part = own * weights[row]
            new = np.add.reduceat(part * (times / part.sum(1))[:, None], begins) / letters[:, None]
            moved, weights = np.abs(new - weights).max(), new
            if moved < SETTLED:
                break
        found = np.add.reduceat(times * np.log((own * weights[row]).sum(1)), begins)
        better = found - reached > penalty
        shares[texts_of[better]] = 0
        shares[texts_of[better, None], chosen[better]] = weights[better]
        if not better.any():
            break
        kept = better[row]
        texts_of, letters, reached, penalty = (x[better] for x in (texts_of, letters, found, penalty))
        chosen, weights = chosen[better], weights[better]
        times, chance, row = times[kept], chance[kept], (np.cumsum(better) - 1)[row[kept]]
        begins = np.flatnonzero(np.diff(row, prepend=-1))
    return shares


class LanguageModel:
    """Feature frequencies of every language in ``labelled``; ``identify`` applies them."""

    def __init__(self, labelled: DataFrame, text: str = "text", lang: str = "lang"):
        spark = labelled.sparkSession
        limit_batches(spark)
        known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
        # At most one row for each language and place.
        table = letter_counts(known.select(F.col(lang).cast("string"), text)).toArrow()
        self.names, which = np.unique(np.array(table.column("lang").to_pylist(), object), return_inverse=True)
        counts = np.zeros((1 << BITS, len(self.names)))
        counts[table.column("place").to_numpy(), which] = table.column("n").to_numpy()
        common = counts.sum(1, keepdims=True) + 0.5
        likely = (1 - COMMON) * counts / np.maximum(counts.sum(0), 1) + COMMON * common / common.sum()
        self._likely = spark.sparkContext.broadcast(likely)

    def identify(self, docs: DataFrame, text: str = "text", result: str = "language") -> DataFrame:
        """``docs`` with a struct ``result``: lang and share of the main language, and mixture, the largest share first."""
        names, likely = self.names.tolist(), self._likely

        def make(texts: pa.Array) -> pa.Array:
            place, owner = features([t or "" for t in texts.to_pylist()])
            found = []
            for row in mixtures(likely.value, place, owner, len(texts)):
                order = [i for i in np.argsort(-row, kind="stable").tolist() if row[i] > 0]
                parts = [{"lang": names[i], "share": min(1.0, float(row[i]))} for i in order]
                found.append({**(parts[0] if parts else {"lang": UNKNOWN, "share": 0.0}), "mixture": parts})
            share = pa.struct([("lang", pa.string()), ("share", pa.float64())])
            return pa.array(found, pa.struct([*share, ("mixture", pa.list_(share))]))

        limit_batches(docs.sparkSession)
        return append_column(docs, text, result, RESULT, make)
