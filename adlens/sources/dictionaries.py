"""Reading dictionary exports that arrive as raw text files.

A DataFrame has no row order, so the catalogue's "newest line wins" rule
needs each line's position captured at the scan: the file it came from, the
offset of its block in that file, and its order inside the block. Later files
(by path), later blocks and later lines compare greater.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines_with_position(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw text lines as ``(line_no, value)`` where ``line_no`` orders lines as they appear."""
    raw = spark.read.text(path)
    position = F.struct(F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("row"))
    return raw.select(position.alias("line_no"), "value")


def read_app_dict_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A tab-separated catalogue export, ready for ``operators.apps.app_dict``."""
    return read_lines_with_position(spark, path)


def read_stopword_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A stop list, one word per line, ready for ``operators.dictionaries.stop_words``."""
    return spark.read.text(path)


def read_group_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Tab-separated member lists, ready for ``operators.dictionaries.group_members``."""
    return spark.read.text(path)
