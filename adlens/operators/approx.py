"""Approximate reach, quantiles and heavy hitters with Spark's mergeable sketches.

Every estimate is a partial aggregate: each task builds a small sketch of its
rows and only sketches cross the shuffle, however hot a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: keeps estimates within a few percent.
REACH_RSD = 0.01
# Quantile sketch accuracy: rank error of at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_reach(rows: DataFrame, keys: list, id_col: str = "user_id") -> DataFrame:
    """Estimated distinct ``id_col`` per group of ``keys``."""
    return rows.groupBy(*keys).agg(F.approx_count_distinct(id_col, REACH_RSD).alias("devices"))


def approx_quantiles(rows: DataFrame, keys: list, value: str, qs: list[float]) -> DataFrame:
    """Per group, the exact row count and an estimate of each quantile in ``qs``."""
    est = F.percentile_approx(value, qs, QUANTILE_ACCURACY)
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), est.alias("_q"))


def top_frequent(items: DataFrame, item: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``item`` with their counts, in one pass over the rows.

    Counting is a partial aggregate (one small hash table per task), and the
    top ``k`` is taken without sorting the whole result.
    """
    counts = items.groupBy(item).agg(F.count("*").alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col(item).asc()).limit(k)
