"""Exact token counts of every prefix of a text.

A dynamic programme runs over each distinct word: the BPE encoding of a prefix
ends in the one vocabulary entry that fits behind the encoding of what stands
before it, so the count at a place is one more than the count where that entry
begins. The counts of a text are those of its words laid end to end. With them
stored, "how many tokens has the first half?" and "how much fits in 1,000
tokens?" are lookups; nothing is encoded again.

Defined cases: a null or empty text has an empty list. Prefixes end between
characters, never inside one. A special token written out in a text counts as
one token once it is complete, and as ordinary text before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from adlens.llm.bpe import MAX_WORD_CHARS, MAX_WORDS, WORD_END, ByteBpe, SharedBpe, append_column


class PrefixCounter:
    """Counts the tokens of every prefix of a text under one BPE vocabulary."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self._size = [len(p) for p in bpe.pieces]
        self._rank, self._left, self._right = bpe.rank.tolist(), bpe.left.tolist(), bpe.right.tolist()
        self._merges = {(self._left[t], self._right[t]): r for t, r in enumerate(self._rank) if r >= 0}
        self._apart: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._blank: set[str] = set()

    def apart(self, first: int, second: int) -> bool:
        """Whether BPE leaves the two neighbouring tokens as they are (``ByteBpe.compatible`` for one pair)."""
        a, b = first, second
        a_until = b_until = len(self._merges)
        while True:
            rank = self._merges.get((a, b), len(self._merges))
            if rank < a_until and rank <= b_until and rank < len(self._merges):
                return False
            if self._rank[a] < 0 and self._rank[b] < 0:
                return True
            if self._rank[a] > self._rank[b]:
                a_until, a = self._rank[a], self._right[a]
            else:
                b_until, b = self._rank[b], self._left[b]

    def count_words(self, words: list[str]) -> list[bytes]:
        """For each word the token count after each of its characters, as 32-bit integers."""
        raw = [w.encode().decode("latin-1") for w in words]
        joined = WORD_END.join(raw)
        last, count = [-1] * (len(joined) + 1), [0] * (len(joined) + 1)
        size, known = self._size, self._apart
        for end, token in self.bpe._matcher.iter(joined):
            if last[end + 1] >= 0:
                continue
            begin = end + 1 - size[token]
            before = last[begin]
            if before >= 0:
                fits = known.get((before, token))
                if fits is None:
                    fits = known[before, token] = self.apart(before, token)
                if not fits:
                    continue
            elif begin and joined[begin - 1] != WORD_END:
                continue
            last[end + 1], count[end + 1] = token, count[begin] + 1
        counts = np.array(count[1:], "<i4")
        code = np.frombuffer((joined + "a").encode("utf-16-le"), "<u2")
        ends = ((code[1:] & 0xC0) != 0x80) | (code[1:] > 0xFF)  # the next byte begins a character
        out, at = [], 0
        for word in raw:
            out.append(counts[at:at + len(word)][ends[at:at + len(word)]].tobytes())
            at += len(word) + 1
        if len(known) > 4 * MAX_WORDS:
            known.clear()
        return out

    def count(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the token count of each prefix, by characters."""
        words, first = self.bpe.split(texts)
        if len(self._words) > MAX_WORDS:
            self._words.clear()
            self._blank.clear()
        new = list(set(words) - self._words.keys())
        self._words.update(zip(new, self.count_words(new), strict=True))
        self._blank.update(filter(str.isspace, new))
        for ending in {"'re", "'ve", "'ll"} & set(new):  # cut short, these are two words
            self._words[ending] = np.array([1, 2, self.tokens(ending)], "<i4").tobytes()
        out = [self._join(words[a:b]) for a, b in zip(first.tolist(), first[1:].tolist(), strict=False)]
        for word in new:
            if len(word) > MAX_WORD_CHARS:
                del self._words[word]
        return out

    def tokens(self, text: str) -> int:
        return len(self.bpe.encode([text])[0]) // 4

    def _join(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.int32)
        parts = list(map(self._words.__getitem__, words))
        counts = np.frombuffer(b"".join(parts), "<i4").copy()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ends = np.cumsum(sizes)
        totals = counts[ends - 1]
        for special in self.bpe.specials:
            totals[[i for i, w in enumerate(words) if w == special] if special in words else []] = 1
        before = np.cumsum(totals) - totals
        counts += np.repeat(before, sizes).astype(np.int32)
        blank = np.fromiter(map(self._blank.__contains__, words[:-1]), bool, len(words) - 1)
        for i in np.flatnonzero(blank).tolist():
            # Cut off here, the white space before a word is a single run.
            if words[i + 1][0].isspace():
                counts[ends[i]] = before[i] + self.tokens(words[i] + words[i + 1][0])
        for special in self.bpe.specials.keys() & set(words):
            for i in [i for i, w in enumerate(words) if w == special]:
                j = max(i - 1, 0) if i and words[i - 1] not in self.bpe.specials else i
                lead, at = "".join(words[j:i]), ends[i] - len(special)
                for n in range(1, len(special)):
                    counts[at + n - 1] = before[j] + self.tokens(lead + special[:n])
                counts[ends[i] - 1] = before[i] + 1
        return counts


_COUNTERS: dict[int, PrefixCounter] = {}


def _counter(bpe: SharedBpe) -> PrefixCounter:
    one = bpe.get()
    if id(one) not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[id(one)] = PrefixCounter(one)
    return _COUNTERS[id(one)]


def prefix_token_counts(docs: DataFrame, bpe: SharedBpe, text: str = "text", counts: str = "prefix_tokens") -> DataFrame:
    """``docs`` with, for each text, the list of token counts of its prefixes of 1, 2, ... characters."""
    def make(texts: pa.Array) -> pa.Array:
        found = _counter(bpe).count([t or "" for t in texts.to_pylist()])
        offsets = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))

    return append_column(docs, text, counts, ArrayType(IntegerType()), make)


def tokens_in_prefix(counts: Column, characters: Column) -> Column:
    """Tokens of the first so many characters (of the whole text, if it is shorter)."""
    at = F.least(characters, F.size(counts))
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0)


def characters_within(counts: Column, budget: Column) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
