"""Streaming sources: folders where new Parquet or text files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adlens.schema import AD_LOG_SCHEMA
from adlens.session import table_path
from adlens.sources.paths import exists, is_file


def stream_parquet(spark: SparkSession, path: str, schema: StructType | str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path``.

    ``path`` is normally a folder new files land in. A single file is
    watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw text lines (``value``) of the files arriving under ``path``; .bz2 and .gz are decoded."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def stream_ad_log(spark: SparkSession, tables_dir_or_path: str, **kw) -> DataFrame:
    """The typed log as a stream: a log folder, or the ``ad_log`` table of a tables folder."""
    table = table_path(tables_dir_or_path, "ad_log")
    return stream_parquet(spark, table if exists(spark, table) else tables_dir_or_path, AD_LOG_SCHEMA, **kw)
