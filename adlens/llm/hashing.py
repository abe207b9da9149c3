"""64-bit hashes of words and word n-grams, computed for many texts at once and equal on every machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

#: Odd multipliers for the places in a word, for the places in an n-gram, and for mixing.
_PLACE, _GRAM = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BATCH_BYTES = 32 << 20

_SPACES = np.zeros(0x110000, bool)
_SPACES[[c for c in range(0x3001) if chr(c).isspace()]] = True
_MARKS = np.zeros(0x110000, bool)
_MARKS[[c for c in range(0x3100) if not chr(c).isalnum()]] = True


def limit_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Bound the bytes, not just the rows, that Spark hands a Python task at a time, as texts can be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str], letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and where each text's words begin (and the end).

    White space separates words; with ``letters`` every mark but letters and digits does.
    """
    joined = "\n".join(texts) + "\n"
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (_MARKS if letters else _SPACES)[code]
    inside = ~space
    starts = np.flatnonzero(inside & np.concatenate([[True], space[:-1]]))
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    ends = np.flatnonzero(space & np.concatenate([[False], inside[:-1]]))
    sizes = ends - starts
    at = np.flatnonzero(inside)
    place = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(sizes.max()), _PLACE))
        summed = np.add.reduceat((code[at] + np.uint64(1)) * powers[place], np.cumsum(sizes) - sizes)
        return mix(summed), np.searchsorted(starts, bounds)


def gram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every text, and where each text's n-grams begin (and the end).

    A text of fewer than n words, but at least one, has a single gram of all of them.
    """
    sizes = np.diff(first)
    with np.errstate(over="ignore"):
        weights = np.cumprod(np.full(n, _GRAM))
        grams = np.zeros(len(words), np.uint64)
        for i in range(n):
            grams[:len(words) - i] += words[i:] * weights[i]
        counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
        for t in np.flatnonzero((sizes > 0) & (sizes < n)).tolist():
            grams[first[t]] = (words[first[t]:first[t + 1]] * weights[:sizes[t]]).sum() + np.uint64(sizes[t])
        begins = np.cumsum([0, *counts])
        keep = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
        return mix(grams[keep]), begins
