"""Differences between two versions of the person profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["person_id", "kind", "tag"]


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose weight differs, with both weights; a version that lacks the key has NULL.

    Both versions are grouped together rather than joined: one shuffle, and a
    NULL key equals itself.
    """
    none = F.lit(None).cast("long")
    both = old.select(*KEY, F.col("weight").alias("old_weight"), none.alias("new_weight")).unionByName(
        new.select(*KEY, none.alias("old_weight"), F.col("weight").alias("new_weight")))
    return (both.groupBy(*KEY).agg(F.max("old_weight").alias("old_weight"), F.max("new_weight").alias("new_weight"))
            .where(~F.col("old_weight").eqNullSafe(F.col("new_weight"))))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version: ``old`` without the vanished keys, all other changed keys at their new weight."""
    rows = old.select(*KEY, "weight", F.lit(False).alias("changed")).unionByName(
        changes.select(*KEY, F.col("new_weight").alias("weight"), F.lit(True).alias("changed")))
    # Of a key's two rows the change counts, even if its weight is NULL.
    latest = rows.groupBy(*KEY).agg(F.max_by(F.struct("weight"), "changed").alias("last"))
    return latest.select(*KEY, "last.weight").where("weight is not null")
