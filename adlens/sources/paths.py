"""Looking up paths on whatever file system their address names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    fs, place = _file_system(spark, path)
    return fs.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, place = _file_system(spark, path)
    return fs.exists(place) and fs.getFileStatus(place).isFile()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Addresses that match a pattern with ``*``; none if its folder does not exist."""
    fs, place = _file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(place) or [])
