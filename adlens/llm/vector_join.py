"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least t lie within epsilon = sqrt(2 - 2t) of each
other, also when projected on a few principal directions. So vectors are sorted
by their grid cells (of side epsilon) on those directions and cut into blocks,
which are intervals of that order. Two blocks are joined only if they share or
neighbour a strip of the first direction and their bounding boxes are within
epsilon. A join of blocks halves them recursively, drops halves that are too far
apart, and compares what remains in double precision.

Equal vectors are collapsed first, and joins return a row per vector, never
pairs, so large groups of copies stay cheap.

Defined cases: only vectors of one length with equal, non-null labels are compared;
each length has a join of its own. Vectors that are null, zero, or that hold null or
non-finite components link with nothing and are classes of their own. So are vectors
without a key, whose class is null.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.classes import classify, least_connected, stored
from adlens.llm.hashing import limit_batches

#: Vectors in a block, principal directions in the grid, and the size at which halving stops.
BLOCK, DIRECTIONS, LEAF = 512, 6, 128


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(lists: pa.Array) -> np.ndarray:
    """A list column with lists of one length as a matrix of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def principal_directions(vectors: DataFrame, size: int, wanted: int) -> np.ndarray:
    """Directions of largest spread; each task returns one size x size matrix of sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.pad(unit(matrix(batch.column(0))), ((0, 0), (0, 1)), constant_values=1)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    sums = vectors.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((size + 1) ** 2)
    for row in sums:
        total[row.at] = row.value
    total = total.reshape(size + 1, size + 1)
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    spread = total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1][:, :wanted]


def join_blocks(a: np.ndarray, b: np.ndarray, near_a: np.ndarray, near_b: np.ndarray, least_cos: float, reach: float,
                linked: np.ndarray) -> None:
    """Mark the links between two intervals of the grid order, halving them while parts may be far apart."""
    gap = np.maximum(0, np.maximum(near_a.min(0) - near_b.max(0), near_b.min(0) - near_a.max(0)))
    if (gap * gap).sum() > reach * reach:
        return
    if max(len(a), len(b)) <= LEAF:
        linked |= a @ b.T >= least_cos
        return
    for x in (slice(0, len(a) // 2), slice(len(a) // 2, None)) if len(a) > LEAF else (slice(None),):
        for y in (slice(0, len(b) // 2), slice(len(b) // 2, None)) if len(b) > LEAF else (slice(None),):
            join_blocks(a[x], b[y], near_a[x], near_b[y], least_cos, reach, linked[x, y])


def vector_join(vectors: DataFrame, least_cos: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                label: str = "label") -> DataFrame:
    """Per vector: its key, n_links, class_id (least key reachable by links) and kept (whether it is that one)."""
    limit_batches(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    fit = usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull()
    good = rows.where(fit)
    sizes = sorted(r["size"] for r in good.select(F.size("vector").alias("size")).distinct().collect())
    alone = rows.where(~fit).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("class_id"), F.lit(True).alias("kept"))
    found = [join_length(good.where(F.size("vector") == size), size, least_cos) for size in sizes]
    return reduce(DataFrame.unionByName, found, alone).withColumnRenamed("id", key)


def join_length(good: DataFrame, size: int, least_cos: float) -> DataFrame:
    """The join of usable vectors (id, label, vector) of ``size`` components: id, n_links, class_id and kept."""
    reach = math.sqrt(2 - 2 * least_cos) + 1e-9
    axes = principal_directions(good.select("vector"), size, DIRECTIONS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("vector"))
            digests = [hashlib.blake2b(f"{a}|".encode() + v.tobytes(), digest_size=16).digest()
                       for a, v in zip(batch.column("label").to_pylist(), values, strict=True)]
            cells = np.floor(unit(values) @ axes / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(digests, pa.binary()),
                 pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int32()))],
                [*batch.schema.names, "digest", "cells"])

    kinds = {f.name: f.dataType.simpleString() for f in good.schema}
    items = stored(good.mapInArrow(place, f"id long, label {kinds['label']}, vector {kinds['vector']}, digest binary, "
                                   "cells array<int>"), "placed_vectors")
    distinct = stored(items.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector"), F.first("cells").alias("cells")), "distinct_vectors")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            values = unit(np.array([r[3] for r in held], np.float64))
            near = values @ axes
            return pa.RecordBatch.from_pydict({
                "block": pa.array([held[0][0]], pa.int64()), "label": pa.array([str(held[0][2])]),
                "low": [near.min(0).tolist()], "high": [near.max(0).tolist()],
                "ids": [np.array([r[0] for r in held], "<i8").tobytes()],
                "copies": [np.array([r[1] for r in held], "<i8").tobytes()], "vectors": [values.tobytes()]})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (len(held) == BLOCK or held[0][2] != row[2]):
                    yield block()
                    held = []
                held.append(row)
        if held:
            yield block()

    ordered = distinct.repartitionByRange("label", "cells", "id").sortWithinPartitions("label", "cells", "id")
    blocks = stored(ordered.select("id", "copies", "label", "vector").mapInArrow(
        cut, "block long, label string, low array<double>, high array<double>, ids binary, copies binary, vectors binary"),
        "vector_blocks")

    def strip(side: str) -> Column:
        return F.floor(F.get(side, 0) / reach)

    one = blocks.select("label", "block", "low", "high", F.explode(F.sequence(strip("low"), strip("high"))).alias("strip"))
    two = blocks.select("label", F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"),
                        F.explode(F.sequence(strip("low") - 1, strip("high") + 1)).alias("strip"))
    gap = sum((F.pow(F.greatest(F.lit(0.0), F.get("low", i) - F.get("high2", i), F.get("low2", i) - F.get("high", i)), 2)
               for i in range(axes.shape[1])), F.lit(0.0))
    pairs = (one.join(two, ["label", "strip"]).where((F.col("block") <= F.col("other")) & (gap <= reach * reach))
             .select("block", "other").distinct())
    payload = blocks.select("block", "ids", "copies", "vectors")
    both = pairs.join(payload, "block").join(payload.select(*(F.col(c).alias(f"{c}2") for c in payload.columns)),
                                             F.col("other") == F.col("block2"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second, *raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, copies, ids2, copies2 = (np.frombuffer(raw[i], "<i8") for i in (0, 1, 3, 4))
                a, b = (np.frombuffer(raw[i], np.float64).reshape(-1, size) for i in (2, 5))
                linked = np.zeros((len(a), len(b)), bool)
                join_blocks(a, b, a @ axes, b @ axes, least_cos, reach, linked)
                if first == second:
                    np.fill_diagonal(linked, False)
                    links, least = linked @ copies, least_connected(linked, ids)
                else:
                    full = np.zeros((len(a) + len(b),) * 2, bool)
                    full[:len(a), len(a):], full[len(a):, :len(a)] = linked, linked.T
                    ids = np.concatenate([ids, ids2])
                    links, least = full @ np.concatenate([copies, copies2]), least_connected(full, ids)
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, links, least)], ["id", "links", "least"])

    links = stored(both.select("block", "other", "ids", "copies", "vectors", "ids2", "copies2", "vectors2").mapInArrow(
        compare, "id long, links long, least long"), "vector_links")
    return classify(items, distinct, links)
