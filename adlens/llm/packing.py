"""Packing of documents into as few fixed-size token sequences as possible.

Only documents longer than a sequence are cut. How the pieces combine depends
on their lengths alone, so the problem is solved on the histogram of lengths,
which has one count per possible length however many documents there are:

1. The configuration linear program asks how often each combination of lengths
   that fits a sequence should be used so that all pieces are covered. Each
   round of multiplicative weights prices the lengths by how badly they are
   covered, and a knapsack dynamic programme finds the combination worth most.
2. A share of the fractional solution is rounded down, and what is left goes, the
   longest piece first, where it fits best. The share that takes the fewest
   sequences is kept.

Every piece then finds its place from its length and its rank among the pieces
of that length. Ranks are counted within each task and shifted by the counts of
earlier tasks, so no length is ever gathered in one place.

Defined cases: a null or empty text is a document of just its end token;
equal documents are packed separately; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.bpe import SharedBpe, chunks
from adlens.session import work_path

#: How far one round may raise the coverage of a length. Smaller is closer to the optimum and slower.
STEP = 0.5
#: Shares of the fractional solution that are tried.
SHARES = (1.0, 0.5, 0.25, 0.125, 0.0625)


def fullest(value: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the best total value within each width, and the length taken first to reach it (0: none)."""
    best, first = np.zeros(width + 1), np.zeros(width + 1, np.int64)
    for w in range(1, width + 1):
        gain = value[1:w + 1] + best[w - 1::-1]
        at = int(gain.argmax())
        if gain[at] > best[w - 1]:
            best[w], first[w] = gain[at], at + 1
        else:
            best[w], first[w] = best[w - 1], 0
    return best, first


def combination(first: np.ndarray, width: int) -> dict[int, int]:
    """The lengths, with how often each, that ``fullest`` chose for a width."""
    out: dict[int, int] = {}
    while width > 0:
        if length := int(first[width]):
            out[length] = out.get(length, 0) + 1
            width -= length
        else:
            width -= 1
    return out


def fractional_cover(counts: np.ndarray, width: int) -> list[tuple[dict[int, int], float]]:
    """Combinations and how often to use each so that every length is covered, by multiplicative weights."""
    need = counts.astype(float)
    open_ = np.flatnonzero(counts)
    covered = np.zeros(len(counts))
    uses: dict[tuple, float] = {}
    while len(open_) and (lag := covered[open_].min()) < 1:
        price = np.zeros(width + 1)
        price[open_] = np.exp((lag - covered[open_]) / STEP) / need[open_]
        chosen = combination(fullest(price, width)[1], width)
        chosen = {n: min(k, int(counts[n])) for n, k in chosen.items()}
        step = STEP * min(need[n] / k for n, k in chosen.items())
        for n, k in chosen.items():
            covered[n] += step * k / need[n]
        key = tuple(sorted(chosen.items()))
        uses[key] = uses.get(key, 0) + step
    return [(dict(key), times / max(covered[n] for n, _ in key)) for key, times in uses.items()]


def best_fit(counts: np.ndarray, width: int) -> list[tuple[dict[int, int], int]]:
    """Combinations that hold all pieces: the longest first, each into the sequence with the least room that takes it."""
    rooms: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(width + 1)]  # sequences filled alike are one entry
    used = np.zeros(width + 1, bool)
    for n in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[n])
        while left:
            fitting = int(used[n:].argmax()) + n
            if used[fitting]:
                chosen, times = rooms[fitting].pop()
                used[fitting] = bool(rooms[fitting])
            else:
                fitting, chosen, times = width, {}, left
            each = min(fitting // n, left)
            filled = min(times, left // each)
            if chosen and filled < times:
                rooms[fitting].append((chosen, times - filled))
                used[fitting] = True
            rooms[fitting - each * n].append((chosen | {n: each}, filled))
            used[fitting - each * n] = True
            left -= each * filled
    return [entry for entries in rooms for entry in entries]


def pack_lengths(counts: np.ndarray, width: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences use each; together they hold exactly ``counts`` pieces.

    ``counts[n]`` is the number of pieces of length n, for n up to ``width``.
    """
    need = counts.astype(np.int64)
    whole = [({width: 1}, int(need[width]))] if need[width] else []
    need[width] = 0
    cover = sorted(fractional_cover(need, width), key=lambda x: -x[1])
    plans = []
    # Rounding down whole uses leaves many long pieces with few short ones to fill up with; a smaller share leaves more.
    for share in SHARES:
        left, plan = need.copy(), []
        for chosen, times in cover:
            if times := min(int(share * times + 1e-9), *(int(left[n]) // k for n, k in chosen.items())):
                plan.append((chosen, times))
                for n, k in chosen.items():
                    left[n] -= times * k
        plans.append(plan + best_fit(left, width))
    return whole + min(plans, key=lambda plan: sum(times for _, times in plan))


def places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first rank, per sequence, first sequence, offset)."""
    rows, ranks, sequence = [], {}, 0
    for chosen, times in plan:
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            rows.append((n, ranks.get(n, 0), k, sequence, offset))
            ranks[n] = ranks.get(n, 0) + k * times
            offset += n * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut(docs: DataFrame, bpe: SharedBpe, width: int, end_id: int, key: str, text: str) -> DataFrame:
    """The pieces of every document, each with its task and its rank there among the pieces of its length."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), [0] * (width + 1)
        for batch in batches:
            for part in chunks(batch.column(1)):
                keys, texts = (batch.column(i)[part].to_pylist() for i in (0, 1))
                rows = []
                for doc, ids in zip(keys, bpe.get().encode_whole([t or "" for t in texts]), strict=True):
                    ids += end
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        size = (total - start) % width or width
                        rows.append((doc, piece, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]), task,
                                     seen[size]))
                        seen[size] += 1
                        start, piece = start + size, piece + 1
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = [key, "piece", "start", "length", "ids_crc32", "task", "nth"]
    kind = docs.schema[key].dataType
    types = [None, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind.simpleString()}, piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack(docs: DataFrame, bpe: SharedBpe, width: int = 1024, end_id: int = 2, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Place every document, with an end token behind it, in sequences of at most ``width`` tokens.

    Returns one row per piece: the document's key, piece (from 0), start (tokens of
    the document before it), length, ids_crc32 (checksum of its ids as little-endian
    32-bit integers, for whoever writes the sequences), sequence_id and offset.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "packing")
    cut(docs, bpe, width, end_id, key, text).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(width + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    table = places(pack_lengths(counts, width))
    begins = (table[:, 0] << 44) | table[:, 1]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            _, first, each, sequence, offset = table[np.searchsorted(begins, (length << 44) | rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + (rank - first) // each),
                 pa.array(offset + (rank - first) % each * length)], [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(shift, ["length", "task"]).select(
        key, "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(run, ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long"))
