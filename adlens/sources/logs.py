"""Raw log text in, typed Parquet log out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import AD_LOG_SCHEMA


def read_raw_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw log lines as ``value string``; compressed files (.bz2, .gz) are decoded by extension."""
    return spark.read.text(path)


def write_log(log: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the typed log as Snappy Parquet; ``mode="overwrite"`` replaces an existing target folder."""
    log.write.mode(mode).option("compression", "snappy").parquet(path)


def read_log(spark: SparkSession, path: str, view: str | None = "log") -> DataFrame:
    """Scan a stored typed log; optionally expose it to SQL under ``view``."""
    df = spark.read.schema(AD_LOG_SCHEMA).parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
