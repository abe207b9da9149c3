"""Report sinks: a relational store reached over JDBC, or a folder of Parquet tables.

Reports are small (one row per group) and are replaced as a whole on each
run. Writers are limited to a few concurrent tasks so a database is not
flooded with connections. The limit is applied with a shuffle of the
finished report rather than by coalescing, so the aggregation that builds a
report keeps all of its parallelism.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

MAX_REPORT_WRITERS = 4


def write_report_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      writers: int = MAX_REPORT_WRITERS, mode: str = "overwrite") -> None:
    """Overwrite ``table`` through at most ``writers`` concurrent JDBC connections."""
    (df.repartition(writers).write.mode(mode)
       .option("numPartitions", str(writers))
       .jdbc(url, table, properties=properties or {}))


def write_report_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as a single JSON-lines file inside ``path``."""
    df.repartition(1).write.mode(mode).json(path)


@dataclass
class ReportStore:
    """Where report tables go: a JDBC database (``url``) or a Parquet folder (``folder``).

    A database table is replaced on every write. In a folder store a table
    folder is only replaced when ``replace`` is set; by default writing an
    existing table fails rather than delete files.
    """

    url: str | None = None
    folder: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    writers: int = MAX_REPORT_WRITERS
    replace: bool = False

    def write(self, df: DataFrame, table: str) -> None:
        if self.url:
            write_report_jdbc(df, self.url, table, self.properties, self.writers)
        elif self.folder:
            mode = "overwrite" if self.replace else "errorifexists"
            df.repartition(self.writers).write.mode(mode).parquet(self._path(table))
        else:
            raise ValueError("a report store needs a JDBC url or a folder")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.url:
            return spark.read.jdbc(self.url, table, properties=self.properties)
        return spark.read.parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}"
