"""Small reference lists read from text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import split_drop_trailing


def stop_words(lines: DataFrame) -> DataFrame:
    """Each whole line is one word, exact text; one row per distinct line."""
    return lines.select(F.col("value").alias("word")).distinct()


def group_members(lines: DataFrame) -> DataFrame:
    """Tab-separated member lists; trailing tabs are removed and lines left empty give no group."""
    members = split_drop_trailing(F.col("value"), "\t")
    return lines.select(members.alias("members")).where(F.size("members") > 0)


def sent_if_small(dictionary: DataFrame, most_rows: int = 262_144) -> DataFrame:
    """The dictionary, marked to be sent to every task that looks entries up.

    One of more than ``most_rows`` is left to Spark's own choice of join.
    """
    return F.broadcast(dictionary) if dictionary.count() <= most_rows else dictionary
