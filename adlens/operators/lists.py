"""Ordered concatenation of a group's values without holding a hot group in one task.

A key's values are joined in chunks, and the chunks in their order, so the only
per-key work left in one place is joining chunk strings. By default a chunk is
the sorted run of values that a partition holds after range-partitioning by
(key, sort value), which spreads a key with many values over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_join(rows: DataFrame, key: str, sort_by: Column, value: Column, sep: str = ",",
                 out: str = "joined", chunk: Column | None = None) -> DataFrame:
    """``(key, out)``: each key's ``value`` strings sorted by ``sort_by`` and joined with ``sep``.

    ``sort_by`` must order values the same way in every partition (strings by
    code point, numbers by value); repeated values are all kept.

    ``chunk`` says which chunk a row belongs to, if chunks sort as ``sort_by``
    does (the first letters of a text do). No ranges are needed then, and rows
    whose key is in one partition already are joined there, without a shuffle.
    """
    rows = rows.withColumns({"_s": sort_by, "_v": value})
    if chunk is None:
        # Without a fixed count, adaptive execution may merge small neighbouring
        # ranges; merged partitions stay in range order, so chunk order holds.
        rows = rows.select(key, "_s", "_v").repartitionByRange(F.col(key), F.col("_s"))
        chunk = F.spark_partition_id()

    def joined(order: str, text: str) -> Column:
        return F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), sep)

    # A chunk that only has missing values is missing too, so it adds no separator.
    chunks = (rows.select(key, "_s", "_v", chunk.alias("_p")).groupBy(key, "_p")
              .agg(F.when(F.count("_v") > 0, joined("_s", "_v")).alias("_c")))
    return chunks.groupBy(key).agg(joined("_p", "_c").alias(out))
