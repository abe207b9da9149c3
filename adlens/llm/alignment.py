"""Tokens of two tokenizers laid over each other: a byte-level BPE (A) and a SentencePiece model (B).

Both read the text with one space before it. Where a token of A and one of B end at the
same byte, the text can be cut for both; the tokens between two such places are a
group. Tokens whose bytes overlap are linked. Such links carry embeddings, scores or
distillation targets from one vocabulary over to another.

Neither tokenizer joins characters across a single space between two words, so each
distinct word is aligned once, together with all other new words of its batch by array
operations. Common ends are found by galloping: each end of the shorter list is sought in
the longer one by doubling steps and then halving, from where its word begins. They cut
both lists into groups, and within these the ranks of a token's two ends in the other list
tell which tokens it overlaps.

``link_support`` tells how common the links of a text are. Counts of the most frequent
pairs are broadcast, at most ``SHARED`` of them however large the corpus is; the few other
links are joined to the table of all counts.

Defined cases: a text that is null or empty, or that a tokenizer does not give back byte
by byte, has no tokens and no links; strings of special tokens inside a text are plain
text; repeated rows are documents of their own; texts of any length are aligned whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from adlens.llm.bpe import MAX_WORD_CHARS, MAX_WORDS, SPLIT_RULE, append_column, byte_symbols, tokenizer_file
from adlens.llm.classes import stored
from adlens.llm.hashing import limit_batches

#: Pairs of ids whose counts are broadcast, at most; pairs that a task counts before it passes them on.
SHARED, COUNTED = 1 << 20, 4_000_000
#: A single space between two words.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
RESULT = StructType([*(StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                     StructField("groups", StringType()), StructField("pairs", BinaryType()), StructField("times", BinaryType())])


def common_ends(shorter: Sequence[int], longer: Sequence[int], begin: np.ndarray | int = 0) -> list[tuple[int, int]]:
    """Where two rising lists have the same value: places in the shorter and the longer one.

    ``begin`` are places in the longer list, none behind the one that is sought.
    """
    ends, longer, size = np.asarray(shorter, np.int64), np.asarray(longer, np.int64), len(longer)
    low, step, live = np.zeros(len(ends), np.int64) + begin, 1, np.arange(len(ends) if size else 0)
    high = low.copy()
    while len(live):
        at = low[live] + step
        short = (at <= size) & (longer[np.minimum(at, size) - 1] < ends[live])
        high[live[~short]] = np.minimum(at[~short], size)
        live = live[short]
        low[live] += step
        step *= 2
    live = np.flatnonzero(low < high)
    while len(live):
        middle = (low[live] + high[live]) // 2
        short = longer[middle] < ends[live]
        low[live[short]] = middle[short] + 1
        high[live[~short]] = middle[~short]
        live = live[low[live] < high[live]]
    inside = np.flatnonzero(low < size)
    found = inside[longer[low[inside]] == ends[inside]]
    return list(zip(found.tolist(), low[found].tolist(), strict=True))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of A and B that overlap, from where the tokens end."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), "right")
    times = np.searchsorted(b_ends, a_ends, "left") - first + 1
    a = np.repeat(np.arange(len(a_ends)), times)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(times) + times, times)


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words in one array, and where each word's begin (and the end)."""
    return np.fromiter(chain.from_iterable(ids), np.int64), np.cumsum([0, *map(len, ids)])


def spelled(ids: np.ndarray, to: np.ndarray, pieces: list[bytes]) -> Iterator[bytes]:
    """The bytes that the tokens of each word stand for."""
    found = [*map(pieces.__getitem__, ids.tolist())]
    joined, at = b"".join(found), np.cumsum([0, *map(len, found)])[to].tolist()
    return (joined[i:j] for i, j in pairwise(at))


def chosen(ids: np.ndarray, to: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``flat`` gives for some of the words."""
    sizes = np.diff(to)
    return ids[np.repeat(kept, sizes)], np.append(0, np.cumsum(sizes[kept]))


class Aligner:
    """Aligns texts under two loaded tokenizers and remembers the words it has seen."""

    def __init__(self, byte_spec: bytes, piece_spec: bytes):
        self.a = Tokenizer.from_buffer(byte_spec)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_spec)
        symbols = byte_symbols()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(symbols[c] for c in token)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(self.b.id_to_piece(range(self.b.get_piece_size())))]
        # Gives short ASCII words the same ids several times as fast. Added tokens are never made by merges.
        added = {t.content for t in self.a.get_added_tokens_decoder().values()}
        self.compiled = tiktoken.Encoding("words", pat_str=SPLIT_RULE, special_tokens={}, mergeable_ranks={
            self.a_bytes[i]: i for token, i in self.a.get_vocab().items() if token not in added})
        self.a_sizes, self.b_sizes = (np.array([*map(len, pieces)]) for pieces in (self.a_bytes, self.b_bytes))
        self.names = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]
        self.name_sizes = np.array([*map(len, self.names)])
        self.pair_type = np.dtype("<u4" if len(self.a_bytes) * len(self.b_bytes) <= 1 << 32 else "<u8")
        self._words: dict[str, tuple[bytes, bytes, str] | None] = {}

    def align_words(self, words: list[str]) -> list[tuple[bytes, bytes, str] | None]:
        """Per word, read with a space before it: its numbers of tokens and groups, its links and its groups as text."""
        spaced = [" " + w for w in words]
        raw = [w.encode() for w in spaced]
        a, a_to = flat([self.compiled.encode_ordinary(w) if w.isascii() and len(w) <= MAX_WORD_CHARS
                        else self.a.encode(w, add_special_tokens=False).ids for w in spaced])
        b, b_to = flat(self.b.encode(words, num_threads=1))  # puts the space there itself
        kept = np.fromiter((x == y == z for x, y, z in zip(raw, spelled(a, a_to, self.a_bytes), spelled(b, b_to, self.b_bytes),
                                                           strict=True)), bool, len(words))
        out: list[tuple[bytes, bytes, str] | None] = [None] * len(words)
        if not kept.any():
            return out
        (a, a_to), (b, b_to) = (chosen(ids, to, kept) for ids, to in ((a, a_to), (b, b_to)))
        a_sizes, b_sizes = np.diff(a_to), np.diff(b_to)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # Each end is sought from where its word begins in the longer list.
        if len(a) <= len(b):
            a_last, b_last = np.array(common_ends(a_ends, b_ends, np.repeat(b_to[:-1], a_sizes))).T
        else:
            b_last, a_last = np.array(common_ends(b_ends, a_ends, np.repeat(a_to[:-1], b_sizes))).T
        x, y = overlaps(a_ends, b_ends)
        links = (a[x] * len(self.b_bytes) + b[y]).astype(self.pair_type).tobytes()
        link_to = (np.searchsorted(x, a_to) * self.pair_type.itemsize).tolist()
        # The groups as text: tokens of A and of B take turns, each with the mark that follows it.
        group_to = np.searchsorted(a_last, a_to)
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
        names = np.empty(len(a) + len(b), np.int64)
        a_names, b_names = 3 * a, 3 * b
        a_names[a_last] += 1
        b_names[b_last] += 2
        names[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a_names
        names[np.arange(len(b)) + a_last[b_group] + 1] = b_names
        text = "".join(map(self.names.__getitem__, names.tolist()))
        text_to = np.append(0, np.cumsum(self.name_sizes[names]))[a_to + b_to].tolist()
        sizes = np.stack([a_sizes, b_sizes, np.diff(group_to)], 1).astype("<i8").tobytes()
        for n, i in enumerate(np.flatnonzero(kept).tolist()):
            out[i] = sizes[24 * n:24 * n + 24], links[link_to[n]:link_to[n + 1]], text[text_to[n]:text_to[n + 1] - 1]
        return out

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, bytes, bytes]]:
        """The fields of ``RESULT`` for each text."""
        if len(self._words) > MAX_WORDS:
            self._words.clear()
        known, split = self._words, [_BETWEEN.split(t) for t in texts]
        if new := list({w for words in split for w in words} - known.keys()):
            known.update(zip(new, self.align_words(new), strict=True))
        for text, words in zip(texts, split, strict=True):
            found = [*map(known.__getitem__, words)]
            if not text or None in found:
                yield 0, 0, 0, 0, "", b"", b""
                continue
            sizes, links, groups = zip(*found, strict=True)
            pairs, times = np.unique(np.frombuffer(b"".join(links), self.pair_type), return_counts=True)
            yield (*np.frombuffer(b"".join(sizes), "<i8").reshape(-1, 3).sum(0).tolist(), int(times.sum()), ";".join(groups),
                   pairs.tobytes(), times.astype("<u4").tobytes())
        for word in new:
            if len(word) > MAX_WORD_CHARS:
                del known[word]


_LOADED: dict[bytes, Aligner] = {}


class SharedTokenizers:
    """Two tokenizer files, read here and broadcast; ``get()`` gives a task its worker's aligner."""

    def __init__(self, spark: SparkSession, byte_path: str | None = None, piece_path: str | None = None):
        specs = []
        for path in (tokenizer_file(byte_path), tokenizer_file(piece_path, "piece_bpe_32k.model")):
            with open(path, "rb") as file:
                specs.append(file.read())
        self._digest, self._specs = hashlib.sha256(b"".join(specs)).digest(), spark.sparkContext.broadcast(specs)
        one = Aligner(*specs)
        self.pieces, self.pair_type = len(one.b_bytes), one.pair_type

    def get(self) -> Aligner:
        if self._digest not in _LOADED:
            _LOADED.clear()
            _LOADED[self._digest] = Aligner(*self._specs.value)
        return _LOADED[self._digest]


def align(docs: DataFrame, tokenizers: SharedTokenizers, text: str = "text", result: str = "alignment") -> DataFrame:
    """``docs`` with a struct ``result``.

    It has n_a, n_b, n_groups and n_links; groups as text, such as ``a1,a2|b1;a3|b2,b3``; and the distinct linked
    pairs of ids (A's id times the size of B, plus B's id) with how often each occurs, as packed integers.
    """
    limit_batches(docs.sparkSession)
    kinds = [*[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary()]

    def make(texts: pa.Array) -> pa.Array:
        rows = zip(*tokenizers.get().align([t or "" for t in texts.to_pylist()]), strict=True)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(rows, kinds, strict=True)], RESULT.names)

    return append_column(docs, text, result, RESULT, make)


def pair_counts(aligned: DataFrame, kind: np.dtype) -> DataFrame:
    """In how many rows each pair occurs, from the column ``pairs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held += (parts := batch.column(0).to_pylist())
            size += sum(map(len, parts)) // kind.itemsize
            if size > COUNTED:
                yield out(held)
                held, size = [], 0
        yield out(held)

    def out(held: list[bytes]) -> pa.RecordBatch:
        pairs, n = np.unique(np.frombuffer(b"".join(held), kind), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def link_support(aligned: DataFrame, tokenizers: SharedTokenizers, shared: int = SHARED) -> DataFrame:
    """Stored rows with ``pairs`` and ``times`` replaced by how common their links are in all rows.

    count_sum adds up, over all links of a row, in how many rows the link's pair of ids occurs; n_best is how many of
    its links are the most common one of their A id (or as common as that).
    """
    spark, kind = aligned.sparkSession, tokenizers.pair_type
    counts = stored(pair_counts(aligned, kind), "pair_counts")
    a = F.floor(F.col("pair") / tokenizers.pieces).alias("a")
    most = counts.groupBy(a).agg(F.max("n").alias("most"))  # no longer than the vocabulary of A
    level = F.floor(F.log2("n") * 4).cast("int").alias("level")
    rated = stored(counts.select("pair", "n", a, level).join(F.broadcast(most), "a")
                   .select("pair", "n", (F.col("n") == F.col("most")).alias("best"), "level"), "rated_pairs")
    total, bound = 0, None
    for row in rated.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most 4 for each power of two
        if (total := total + row["count"]) > shared:
            break
        bound = row["level"]
    common = rated.where(F.col("level") >= bound if bound is not None else F.lit(False)).orderBy("pair").toArrow()
    table = spark.sparkContext.broadcast(tuple(common.column(c).to_numpy() for c in ("pair", "n", "best")))
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    passed = [f for f in rows.schema.fields if f.name not in ("pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = table.value
        for batch in batches:
            lists = batch.column("pairs").to_pylist()
            found = np.frombuffer(b"".join(lists), kind).astype(np.int64)
            times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64)
            owner = np.repeat(np.arange(len(lists)), [len(x) // kind.itemsize for x in lists])
            at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
            known = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
            held, at, own = owner[known], at[known], times[known]
            sums = [np.bincount(held, own * x[at], len(lists)).astype(np.int64) for x in (best, n)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in passed), *map(pa.array, sums), *[pa.nulls(len(lists), pa.int64())] * 2], names)
            rare = np.flatnonzero(~known)
            if len(rare):
                types = batch.schema
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column("row").take(pa.array(owner[rare])) if f.name == "row" else
                       pa.nulls(len(rare), types.field(f.name).type) for f in passed),
                     *[pa.nulls(len(rare), pa.int64())] * 2, pa.array(found[rare]), pa.array(times[rare])], names)

    names = [*(f.name for f in passed), "n_best", "count_sum", "pair", "times"]
    schema = StructType([*(StructField(f.name, f.dataType) for f in passed), *(StructField(n, LongType()) for n in names[len(passed):])])
    parts = stored(rows.mapInArrow(run, schema), "link_support")
    rare = (parts.where("pair is not null").select("row", "pair", "times").join(rated.select("pair", "n", "best"), "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    return parts.where("pair is null").join(rare, "row", "left").select(
        *(f.name for f in passed if f.name != "row"), (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))
