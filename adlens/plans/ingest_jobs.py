"""Ingest jobs: raw log text to the typed Parquet log, and its quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import ingest as ops
from adlens.operators.apps import app_dict
from adlens.operators.reports import area_kpis as area_report
from adlens.operators.reports import media_kpis as media_report
from adlens.operators.reports import region_counts as region_report
from adlens.plans.common import tables
from adlens.schema import AD_LOG_SCHEMA
from adlens.session import work_path
from adlens.sources.logs import read_raw_log, write_log
from adlens.sources.reports import ReportStore

INGEST_COLUMNS = ["sessionid", "advertisersid", "adprice", "appname", "winprice", "channelid", "mediatype"]


def ingest_text(spark: SparkSession, raw_path: str | list[str], log_path: str,
                mode: str = "errorifexists") -> DataFrame:
    """Ingest raw text files (plain or compressed, by extension) into a Parquet log folder.

    Pass ``mode="overwrite"`` to replace an existing log folder on a rerun.
    """
    write_log(ops.ingest(read_raw_log(spark, raw_path)), log_path, mode)
    return spark.read.schema(AD_LOG_SCHEMA).parquet(log_path)


def ingest_log(spark: SparkSession, tables_dir: str, log_path: str | None = None,
               mode: str = "errorifexists") -> DataFrame:
    """Ingest the ``log_lines`` table into a typed Parquet log (a fresh folder unless ``log_path`` is given).

    ``mode="overwrite"`` replaces an existing ``log_path``.
    """
    target = log_path or work_path(spark, "ad_log")
    write_log(ops.ingest(tables(spark, tables_dir).log_lines()), target, mode)
    return spark.read.schema(AD_LOG_SCHEMA).parquet(target).select(*INGEST_COLUMNS)


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with fewer than 85 fields, which ingest drops."""
    return ops.rejected_lines(tables(spark, tables_dir).log_lines())


def field_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column, non-empty fields that ingest turned into zero."""
    return ops.field_parse_failures(tables(spark, tables_dir).log_lines())


def nightly_reports(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                    store: ReportStore | None = None, replace: bool = False) -> DataFrame:
    """The daily batch: ingest, then publish region counts and the area and media reports.

    Every output is written as a whole. With ``replace`` (a rerun over the
    same log path and a store with ``replace=True`` or a database), each
    output replaces the previous one, so a rerun after a stop leaves no
    duplicate or partial rows. Returns the stored area report.
    """
    t = tables(spark, tables_dir)
    target = log_path or work_path(spark, "nightly", "ad_log")
    write_log(ops.ingest(t.log_lines()), target, "overwrite" if replace else "errorifexists")
    log = spark.read.schema(AD_LOG_SCHEMA).parquet(target)
    store = store or ReportStore(folder=work_path(spark, "nightly", "reports"))
    store.write(region_report(log), "region_counts")
    store.write(media_report(log, app_dict(t.app_dict_lines())), "media_kpis")
    store.write(area_report(log), "area_kpis")
    return store.read(spark, "area_kpis")


JOBS = [
    "ingest_log",
    "rejected_log_lines",
    "field_parse_failures",
    "nightly_reports",
]
