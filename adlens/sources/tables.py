"""Named tables inside one folder.

A table is ``<name>.parquet``. Tables of text lines may also be the raw files
themselves, plain or compressed: ``<name>.<extension>`` (``log_lines.bz2``,
``app_dict_lines.txt``) or a folder ``<name>`` of such files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import AD_LOG_SCHEMA
from adlens.session import table_path
from adlens.sources import dictionaries
from adlens.sources.logs import read_raw_log
from adlens.sources.paths import exists, matching


class TableFolder:
    """Reads the tables a job needs from a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _lines(self, name: str, read_text: Callable[[SparkSession, list[str]], DataFrame]) -> DataFrame:
        if not exists(self.spark, self.path(name)):
            raw = self.path(name).removesuffix(".parquet")
            files = matching(self.spark, raw) + matching(self.spark, raw + ".*")
            if files:
                return read_text(self.spark, files)
        return self.read(name)

    def ad_log(self) -> DataFrame:
        # The declared schema keeps types fixed whatever the files say.
        return self.spark.read.schema(AD_LOG_SCHEMA).parquet(self.path("ad_log"))

    def log_lines(self) -> DataFrame:
        return self._lines("log_lines", read_raw_log)

    def app_dict_lines(self) -> DataFrame:
        return self._lines("app_dict_lines", dictionaries.read_app_dict_text)

    def app_registry(self) -> DataFrame:
        return self.read("app_registry")

    def stopword_lines(self) -> DataFrame:
        return self._lines("stopword_lines", dictionaries.read_stopword_text)

    def business_areas(self) -> DataFrame:
        return self.read("business_areas")

    def geo_responses(self) -> DataFrame:
        return self.read("geo_responses")

    def group_lines(self) -> DataFrame:
        return self._lines("group_lines", dictionaries.read_group_text)

    def person_vertices(self) -> DataFrame:
        return self.read("person_vertices")

    def follow_edges(self) -> DataFrame:
        return self.read("follow_edges")

    def ad_impressions(self) -> DataFrame:
        return self.read("ad_impressions")

    def ad_clicks(self) -> DataFrame:
        return self.read("ad_clicks")
