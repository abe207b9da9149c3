"""Shared helpers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.apps import app_dict as parse_app_dict
from adlens.operators.dictionaries import stop_words as parse_stop_words
from adlens.sources.reports import ReportStore
from adlens.sources.tables import TableFolder
from adlens.session import work_path


def tables(spark: SparkSession, tables_dir: str) -> TableFolder:
    """The folder of input tables."""
    return TableFolder(spark, tables_dir)


def app_dictionary(t: TableFolder) -> DataFrame:
    """The parsed app catalogue of a tables folder."""
    return parse_app_dict(t.app_dict_lines())


def stopwords(t: TableFolder) -> DataFrame:
    """The stop list of a tables folder."""
    return parse_stop_words(t.stopword_lines())


def report_store(spark: SparkSession, store: ReportStore | None, job: str) -> ReportStore:
    """The given store, or a fresh folder store for this run."""
    return store or ReportStore(folder=work_path(spark, job))


def publish_report(spark: SparkSession, df: DataFrame, table: str, store: ReportStore | None) -> DataFrame:
    """Overwrite ``table`` in the report store and return the stored rows."""
    target = report_store(spark, store, table)
    target.write(df, table)
    return target.read(spark, table)
