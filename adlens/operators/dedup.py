"""Exact duplicate rows and repeated session ids in the typed log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import checkpoint_root


def _values(log: DataFrame) -> list[Column]:
    """The log's columns with 0.0 for -0.0, which is equal but reads differently."""
    return [(F.col(c) + 0.0).alias(c) if kind == "double" else F.col(c) for c, kind in log.dtypes]


def dedup_log(log: DataFrame, most_repeated: int = 1_000_000) -> DataFrame:
    """One row per distinct log row, all columns compared, NULL equal to NULL.

    Equal rows have equal hashes, so a row whose hash occurs once is kept where
    it is. Only rows that share a hash are shuffled and compared. A log with
    more than ``most_repeated`` such hashes, too many to send to every task, is
    shuffled whole.
    """
    checkpoint_root(log.sparkSession)
    hashed = log.select(*_values(log)).withColumn("_hash", F.xxhash64(*log.columns))
    shared = hashed.groupBy("_hash").count().where(F.col("count") > 1).select("_hash").checkpoint()
    if shared.count() > most_repeated:
        return log.dropDuplicates()
    few = F.broadcast(shared)
    return hashed.join(few, "_hash", "left_anti").drop("_hash").unionByName(
        hashed.join(few, "_hash", "left_semi").drop("_hash").dropDuplicates())


def duplicate_sessions(log: DataFrame) -> DataFrame:
    """Session ids on two or more rows, with their row count and distinct-row count.

    Exact repeats are first combined (a count per distinct row), so a session
    id with a large share of the log is spread over tasks. Rows are told apart
    by a 256-bit digest, which is shuffled instead of all their columns.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*_values(log))), 256))
    distinct_rows = log.groupBy("sessionid", digest.alias("_row")).agg(F.count("*").alias("_n"))
    return (distinct_rows.groupBy("sessionid")
            .agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_distinct"))
            .where(F.col("n_rows") >= 2))
