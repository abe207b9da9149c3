"""Byte-level BPE encoding and decoding by speculation.

A text is cut into words by the tokenizer's split rule. Each distinct word is
encoded once:

1. **Speculate**: take the longest vocabulary entry at each position.
2. **Verify**: a sequence of tokens is the BPE encoding exactly when every two
   neighbours are, so all neighbouring pairs of all new words are checked
   together in array operations.
3. **Merge**: only words with a failing pair go through the exact merge loop.

The vocabulary comes from a ``tokenizers`` JSON file, read on Spark's driver
and broadcast (a fixed file of a few MB), so executors need no copy of it.

Defined cases: a null text counts as empty and has no tokens; a special token
written out in a text becomes that token, as the ``tokenizers`` library does by
default; texts of any length are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
#: Stands between words while they are matched; no byte is written as it.
WORD_END = "\u0100"
#: Characters handled at a time, which bounds the memory of one task.
CHUNK_CHARS = 1 << 20
#: Distinct words remembered by a Python worker.
MAX_WORDS = 400_000
#: Longer words are encoded but not remembered.
MAX_WORD_CHARS = 64
_UNSEEN = np.iinfo(np.int64).max
#: How byte-level vocabularies of this family split a text into words.
SPLIT_RULE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other.

    Libraries follow different versions of Unicode, so code points that this
    Python does not know are classed by the ``tokenizers`` library's own patterns.
    """
    out = np.full(0x110000, OTHER, np.uint8)
    codes = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    text = "".join(map(chr, codes.tolist()))
    kinds = ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+"))
    for kind, pattern in kinds:
        for run in regex.finditer(pattern, text):
            out[codes[run.start():run.end()]] = kind
    recent = np.array([c for c in np.flatnonzero(out != OTHER).tolist() if unicodedata.category(chr(c)) == "Cn"])
    out[recent] = OTHER
    for kind, pattern in kinds[:2]:
        matched = np.ones(len(recent), bool)
        for _, (begin, end) in Split(Regex(pattern), "removed").pre_tokenize_str("".join(map(chr, recent.tolist()))):
            matched[begin:end] = False
        out[recent[matched]] = kind
    return out


def settled_characters() -> np.ndarray:
    """Code points whose category has not changed since an early version of Unicode, so that all libraries agree on it."""
    early = unicodedata.ucd_3_2_0
    return np.fromiter((early.category(c) == unicodedata.category(c) != "Cn" for c in map(chr, range(0x110000))), bool, 0x110000)


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary."""

    def __init__(self, spec: bytes):
        model = json.loads(spec)
        symbols = byte_symbols()
        to_bytes = lambda text: bytes(symbols[c] for c in text)
        vocab = model["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in vocab.items() if t not in self.specials}
        size = max([*self.ids.values(), *self.specials.values()]) + 1
        self.pieces = [b""] * size
        for piece, i in self.ids.items():
            self.pieces[i] = piece
        for text, i in self.specials.items():
            self.pieces[i] = text.encode()
        # How each token is made: its two halves and the rank of the merge (-1: a single byte).
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank = np.full(size, -1)
        keys = np.empty(len(model["model"]["merges"]), np.int64)
        for rank, merge in enumerate(model["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            x, y, made = vocab[a], vocab[b], vocab[a + b]
            self.left[made], self.right[made], self.rank[made] = x, y, rank
            keys[rank] = (x << 32) | y
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self._matcher.add_word(piece.decode("latin-1"), i)
        self._matcher.make_automaton()
        # Ids of a byte-level vocabulary rise with the merge rank, which is all the exact merge loop needs.
        self._merger = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=self.ids, special_tokens={})
        self.classes = character_classes()
        self._special = regex.compile("|".join(map(regex.escape, self.specials))) if self.specials else None
        self._words: dict[str, bytes] = {}
        self._compiled: tiktoken.Encoding | None = None

    # -- words ---------------------------------------------------------------

    def word_starts(self, text: str, breaks: np.ndarray) -> np.ndarray:
        """Start of every word of ``text``; ``breaks`` are places where a new text begins.

        Words are runs of letters, of numbers or of other marks, each with one
        plain space before it, and runs of white space. A run of white space
        before a word leaves its last character to that word, or alone if it is
        not a plain space. The endings 's 't 'm 'd 're 've 'll are words.
        """
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.classes[code]
        start = np.empty(len(code), bool)
        np.not_equal(kind[1:], kind[:-1], out=start[1:])
        opens = np.zeros(len(code), bool)
        opens[breaks[breaks < len(code)]] = True
        opens[0] = True
        start |= opens
        after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~opens[1:])
        start[after] = True
        start[after + 1] = code[after] != 0x20
        quotes = np.flatnonzero((code == 0x27) & start)
        if len(quotes):
            padded = np.concatenate([code, np.zeros(3, np.uint32)])
            fresh = np.concatenate([opens, np.ones(3, bool)])
            one, two = padded[quotes + 1], padded[quotes + 2]
            short = np.isin(one, [ord(c) for c in "stmd"]) & ~fresh[quotes + 1]
            long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
            long &= ~fresh[quotes + 1] & ~fresh[quotes + 2]
            start[quotes[short | long] + 1] = False
            ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
            start[ends[ends < len(code)]] = True
        return np.flatnonzero(start)

    def split(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all texts in order, and where each text's words begin (with the total at the end)."""
        joined = "".join(texts)
        ends = np.cumsum([0, *map(len, texts)])
        if not joined:
            return [], np.zeros(len(texts) + 1, np.int64)
        special = [m.span() for m in self._special.finditer(joined)] if self._special else []
        if special:  # one that two texts make up together is none
            text_of = np.searchsorted(ends, [[a, b - 1] for a, b in special], side="right")
            special = [s for s, (a, b) in zip(special, text_of, strict=True) if a == b]
        starts = self.word_starts(joined, np.concatenate([ends, np.array(special, np.int64).ravel()]))
        for a, b in special:
            starts = starts[(starts <= a) | (starts >= b)]
        at = starts.tolist()
        words = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)], strict=True)]
        return words, np.searchsorted(starts, ends)

    # -- encoding ------------------------------------------------------------

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether BPE keeps each pair of neighbouring tokens apart.

        Walks back through the merges that built both tokens, latest first. The
        pair is broken up if, at some moment, the pieces that then touched
        would have merged before either of them grew on.
        """
        ok = np.ones(len(first), bool)
        x, y = first.copy(), second.copy()
        x_until, y_until = np.full(len(x), _UNSEEN), np.full(len(x), _UNSEEN)
        todo = np.arange(len(x))
        while len(todo):
            a, b = x[todo], y[todo]
            key = (a << 32) | b
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            merged = np.where(self._keys[at] == key, self._order[at], _UNSEEN)
            bad = (merged < x_until[todo]) & (merged <= y_until[todo]) & (merged != _UNSEEN)
            ok[todo[bad]] = False
            a_rank, b_rank = self.rank[a], self.rank[b]
            back = a_rank > b_rank
            done = bad | ((a_rank < 0) & (b_rank < 0))
            i, j = todo[back & ~done], todo[~back & ~done]
            x_until[i], x[i] = self.rank[x[i]], self.right[x[i]]
            y_until[j], y[j] = self.rank[y[j]], self.left[y[j]]
            todo = todo[~done]
        return ok

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest vocabulary entry at each place of each word: all tokens, and how many each word has."""
        ends = np.cumsum([*map(len, words)])
        found = self._matcher.iter_long(WORD_END.join([w.decode("latin-1") for w in words]))
        pairs = np.array(list(found), np.int64).reshape(-1, 2)
        word = np.searchsorted(ends + np.arange(len(words)), pairs[:, 0], side="right")
        return pairs[:, 1], np.bincount(word, minlength=len(words))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        tokens, sizes = self.longest_matches([w.encode() for w in words])
        ends = np.cumsum(sizes)
        inner = np.ones(len(tokens), bool)
        inner[ends - 1] = False
        at = np.flatnonzero(inner)
        pairs, where = np.unique((tokens[at] << 32) | tokens[at + 1], return_inverse=True)
        fits = np.ones(len(tokens), bool)
        fits[at] = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[where]
        flat, ends = tokens.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
        out = [flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        for i in np.flatnonzero(~np.logical_and.reduceat(fits, np.cumsum(sizes) - sizes)).tolist():
            out[i] = array("I", self._merger.encode_ordinary(words[i])).tobytes()
        for text in self.specials.keys() & set(words):
            out[words.index(text)] = np.array([self.specials[text]], "<u4").tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        words, first = self.split(texts)
        if len(self._words) > MAX_WORDS:
            self._words.clear()
        known = self._words
        found = list(map(known.get, words))
        if None in found:
            new = list({w for w, ids in zip(words, found, strict=True) if ids is None})
            known.update(zip(new, self.encode_words(new), strict=True))
            found = list(map(known.__getitem__, words))
            for w in new:
                if len(w) > MAX_WORD_CHARS:
                    del known[w]
        at = first.tolist()
        return [b"".join(found[a:b]) for a, b in zip(at, at[1:], strict=False)]

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """The same ids as ``encode``, by a compiled encoder where its split rule is sure to agree.

        That is so for texts of long-known characters; all others, and runs of white space
        too long for it, take the way of ``encode``.
        """
        if self._compiled is None:
            self._compiled = tiktoken.Encoding("texts", pat_str=SPLIT_RULE, mergeable_ranks=self.ids, special_tokens=self.specials)
            self._settled = settled_characters()
        out: list[bytes | None] = []
        for text in texts:
            try:
                known = text.isascii() or self._settled[np.frombuffer(text.encode("utf-32-le"), np.uint32)].all()
                out.append(self._compiled.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() if known else None)
            except ValueError:
                out.append(None)
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self.encode([texts[i] for i in rest]) if rest else [], strict=True):
            out[i] = ids
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


_LOADED: dict[bytes, ByteBpe] = {}


class SharedBpe:
    """A vocabulary file, read here and broadcast; ``get()`` gives a task its worker's encoder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(tokenizer_file(path), "rb") as file:
            spec = file.read()
        self._digest, self._spec = hashlib.sha256(spec).digest(), spark.sparkContext.broadcast(spec)

    def get(self) -> ByteBpe:
        if self._digest not in _LOADED:
            _LOADED.clear()
            _LOADED[self._digest] = ByteBpe(self._spec.value)
        return _LOADED[self._digest]


def chunks(column: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Runs of rows of a text or list column that hold about ``limit`` bytes or values together, or one row."""
    if pa.types.is_string(column.type):
        sizes = pc.binary_length(column)
    else:
        sizes = pc.list_value_length(column)
    begin, total = 0, 0
    for i, size in enumerate(sizes.fill_null(0).to_pylist()):
        if total and total + size > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if begin < len(column):
        yield slice(begin, len(column))


def append_column(rows: DataFrame, source: str, name: str, kind: DataType,
                  make: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``rows`` with a column ``name`` that ``make`` computes from ``source``, a bounded run of rows at a time.

    A column that already has the name is replaced.
    """
    kept = [f for f in rows.schema.fields if f.name != name or f.name == source]
    passed = [f.name for f in kept if f.name != name]
    schema = StructType([f for f in kept if f.name != name]).add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(source)):
                piece = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in passed), make(piece.column(source))],
                                                 [*passed, name])

    return rows.select([f.name for f in kept]).mapInArrow(run, schema)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Token ids of several texts as one list column."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(docs: DataFrame, bpe: SharedBpe, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text (null: no ids)."""
    return append_column(docs, text, ids, ArrayType(IntegerType()),
                         lambda texts: id_lists(bpe.get().encode([t or "" for t in texts.to_pylist()])))


def decode(rows: DataFrame, bpe: SharedBpe, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``rows`` with the text that their token ids stand for (null: empty)."""
    def make(lists: pa.Array) -> pa.Array:
        one = bpe.get()
        return pa.array([one.decode(np.array([] if x is None else x, "<u4")) for x in lists.to_numpy(False)], pa.string())

    return append_column(rows, ids, text, StringType(), make)
