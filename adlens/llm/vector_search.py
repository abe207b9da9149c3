"""Exact top-k search by inner product on a bit-sliced index.

Vectors are quantised to integers and kept in blocks. The index of a block has, for
every component and every binary digit, a bitmap with a bit per row; it is built once
and stored. The scores of all rows for a query are the sum of those bitmaps, each
weighted by its binary place and the query's component. For many queries at once that
is a product of two matrices, of weights and of bits, which is exact as long as no sum
outgrows the type. Rows that tie at the end of the top k are taken in order of their id.

Every query meets every block; each meeting yields k rows at most, of which the
best k per query remain. Queries travel in large groups, so the index is sent to few of them.

Defined cases: vectors that are null or empty, that hold null or non-finite components
or that have no key take no part, as queries or as results; a query is answered from
the vectors of its own length; a vector is never a result of its own query; with fewer
than k others all are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.classes import stored
from adlens.llm.hashing import limit_batches
from adlens.llm.vector_join import matrix

#: Components in an index block at most, rows in one of a small table, and queries that travel together at most.
CELLS, ROWS, GROUP = 1 << 22, 8192, 4096
#: Queries and rows whose scores are formed together, and rows of which only the best counts for a first bound.
QUERIES, TOGETHER, STRIDE = 256, 4096, 64


def finite(vector: str) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & (F.size(vector) > 0), F.lit(False))


def slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the binary digits of each component, least significant first, and each component's number of digits.

    Values are not negative.
    """
    words = -(-len(values) // 64)
    digits = np.array([max(1, int(top).bit_length()) for top in values.max(0)])
    out = np.zeros((digits.sum(), words * 8), np.uint8)
    at = 0
    for column, n in zip(values.T, digits.tolist(), strict=True):
        bits = np.packbits((column[None, :] >> np.arange(n)[:, None] & 1).astype(np.uint8), axis=1, bitorder="little")
        out[at:at + n, :bits.shape[1]] = bits
        at += n
    return out.view("<u8"), digits


def best_of(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query, row, score) of each query, best first; ties go to the earlier row."""
    order = np.lexsort((row, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], row[order][kept], score[order][kept]


def search_block(ids: np.ndarray, index: np.ndarray, digits: np.ndarray, least: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, k: int) -> tuple:
    """The k best rows of a block for each query: query ids, row ids and scores. Rows come in order of their id.

    ``index`` and ``digits`` are the slices of the rows' components less the ``least`` of each.
    """
    place = np.arange(digits.sum()) - np.repeat(np.cumsum(digits) - digits, digits)
    weights = np.repeat(queries, digits, axis=1) << place
    most = np.abs(weights.astype(float)).sum(1).max()
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    weights, none = weights.astype(kind), np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    own = np.searchsorted(ids, query_ids, "right") - 1
    own[ids[own] != query_ids] = -1
    best = [(np.zeros(0, np.int64),) * 3 for _ in range(0, len(queries), QUERIES)]
    for begin in range(0, len(ids), TOGETHER):
        n = min(TOGETHER, len(ids) - begin)
        words = np.ascontiguousarray(index[:, begin // 64:(begin + TOGETHER) // 64])
        bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little", count=n).astype(kind)
        for part, held in enumerate(best):
            some = slice(part * QUERIES, (part + 1) * QUERIES)
            scores = weights[some] @ bits
            asked = np.flatnonzero((own[some] >= begin) & (own[some] < begin + n))
            scores[asked, own[some][asked] - begin] = none
            # k rows reach the k-th of the best scores of each stride. Later rows must beat the k best so far.
            bound = np.full(len(scores), -most).astype(kind)
            tops = np.maximum.reduceat(scores, np.arange(0, n, STRIDE), axis=1)
            if tops.shape[1] >= k:
                bound = np.maximum(bound, np.partition(tops, -k, axis=1)[:, -k])
            full = np.flatnonzero(np.bincount(held[0], minlength=len(scores)) == k)
            last = held[2][np.searchsorted(held[0], full, "right") - 1]
            bound[full] = np.maximum(bound[full], last + 1)
            q, row = np.divmod(np.flatnonzero(scores >= bound[:, None]), n)
            new = q, row + begin, scores[q, row].astype(np.int64)
            best[part] = best_of(*(np.concatenate(x) for x in zip(held, new, strict=True)), k)
    q = np.concatenate([held[0] + part * QUERIES for part, held in enumerate(best)])
    row, score = (np.concatenate([held[i] for held in best]) for i in (1, 2))
    return query_ids[q], ids[row], score + (queries @ least)[q]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """For each query vector its k best others: query_id, rank (from 1), vec_id and score.

    Components x count as floor(scale * x); ties go to the smaller id.
    """
    limit_batches(vectors.sparkSession)
    rows = vectors.where(finite(vector) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("vector"),
                                                F.coalesce(is_query, F.lit(False)).alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")) \
                  .where("asking > 0").orderBy("size").collect()
    return reduce(DataFrame.unionByName, [search_length(rows.where(F.size("vector") == size), size, n, asking, k, scale)
                                          for size, n, asking in lengths or [(1, 0, 0)]])


def search_length(rows: DataFrame, size: int, n: int, asking: int, k: int, scale: float) -> DataFrame:
    """The search among ``n`` vectors (id, vector, asks) of ``size`` components, ``asking`` of them queries."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # As few blocks and groups as memory allows, but enough meetings to keep all tasks busy.
    limit = max(1, CELLS // size)
    n_blocks = max(-(-n // limit), min(-(-n // ROWS), parts), 1)
    n_groups = max(-(-asking // GROUP), min(-(-asking // TOGETHER), -(-2 * parts // n_blocks)), 1)

    def gather(limit: int, pack: Callable[[np.ndarray], dict[str, bytes]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [(b.column(0).to_numpy(), np.floor(scale * matrix(b.column(1))).astype("<i8")) for b in batches if len(b)]
            if held:
                ids, values = (np.concatenate(x) for x in zip(*held, strict=True))
                order = np.argsort(ids, kind="stable")
                for at in range(0, len(ids), limit):
                    part = order[at:at + limit]
                    yield pa.RecordBatch.from_pylist([{"ids": ids[part].astype("<i8").tobytes(), **pack(values[part])}])
        return run

    def sliced(values: np.ndarray) -> dict[str, bytes]:
        least = values.min(0)
        index, digits = slices(values - least)
        return {"index": index.tobytes(), "digits": digits.astype("<i8").tobytes(), "least": least.tobytes()}

    # Tasks of about one block each; a number for each block, so that queries can be sent to all of them.
    blocks = stored(rows.select("id", "vector").repartition(n_blocks)
                    .mapInArrow(gather(limit, sliced), "ids binary, index binary, digits binary, least binary")
                    .withColumn("block", F.monotonically_increasing_id()), "index_blocks")
    groups = stored(rows.where("asks").select("id", "vector").repartition(n_groups)
                    .mapInArrow(gather(GROUP, lambda values: {"queries": values.tobytes()}), "ids binary, queries binary"), "query_groups")
    numbers = blocks.select(F.collect_list("block").alias("blocks"))
    sent = groups.select(F.col("ids").alias("query_ids"), "queries", F.explode(
        F.array(*(F.lit(b) for b in numbers.first()["blocks"])).cast("array<bigint>")).alias("block"))
    meetings = sent.join(blocks, "block").select("ids", "index", "digits", "least", "query_ids", "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, index, digits, least, names, queries = (np.frombuffer(c[row].as_buffer(), "<i8") for c in batch.columns)
                found = search_block(ids, index.view("<u8").reshape(digits.sum(), -1), digits, least, names,
                                     queries.reshape(-1, size), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = meetings.repartition(parts).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
