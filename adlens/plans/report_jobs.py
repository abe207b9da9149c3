"""KPI report jobs over the typed log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.kpi import won
from adlens.operators import reports as ops
from adlens.operators.apps import events_with_app_names, publish_app_dict
from adlens.operators.identity import with_primary_id
from adlens.plans.common import app_dictionary, publish_report, tables
from adlens.session import work_path
from adlens.sources.reports import ReportStore, write_report_json


def region_counts(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Events per province and city, published as the region-count report table."""
    return publish_report(spark, ops.region_counts(tables(spark, tables_dir).ad_log()), "region_counts", store)


def area_kpis(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Nine KPIs per province and city (independent win rule), published as the area report."""
    return publish_report(spark, ops.area_kpis(tables(spark, tables_dir).ad_log()), "area_kpis", store)


def area_kpis_exclusive(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Nine KPIs per province and city where a bid is never also a win, published as the area report."""
    report = ops.area_kpis(tables(spark, tables_dir).ad_log(), win_rule="exclusive")
    return publish_report(spark, report, "area_kpis", store)


def media_kpis(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Nine KPIs per app name, names filled from the catalogue, exclusive win rule."""
    t = tables(spark, tables_dir)
    return publish_report(spark, ops.media_kpis(t.ad_log(), app_dictionary(t)), "media_kpis", store)


def media_kpis_strict(spark: SparkSession, tables_dir: str, store: ReportStore | None = None) -> DataFrame:
    """Nine KPIs per app name resolved through the published store; unknown apps under NULL."""
    t = tables(spark, tables_dir)
    published = publish_app_dict(t.app_registry(), t.app_dict_lines())
    return publish_report(spark, ops.media_kpis(t.ad_log(), published, strict=True), "media_kpis", store)


def media_kpis_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine KPIs (independent rule) per province, city and resolved app name."""
    t = tables(spark, tables_dir)
    return ops.media_kpis_by_region(t.ad_log(), app_dictionary(t))


def channel_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine KPIs per ad platform provider."""
    return ops.channel_kpis(tables(spark, tables_dir).ad_log())


def kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine KPIs for every combination of region, app and channel, with all subtotals."""
    t = tables(spark, tables_dir)
    return ops.kpi_cube(t.ad_log(), app_dictionary(t))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine KPIs per request day; late events count on their own day."""
    return ops.daily_kpis(tables(spark, tables_dir).ad_log())


def hourly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine KPIs per request hour."""
    return ops.hourly_kpis(tables(spark, tables_dir).ad_log())


def device_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine KPIs per operating-system, network and carrier code."""
    return ops.device_kpis(tables(spark, tables_dir).ad_log())


def business_area_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine KPIs per business-area label of each in-box event's cell."""
    t = tables(spark, tables_dir)
    return ops.business_area_kpis(t.ad_log(), t.business_areas())


def event_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's contribution to every KPI under both win rules, for audits and drill-downs."""
    return ops.event_kpis(tables(spark, tables_dir).ad_log())


def bid_win_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: bids, wins, win rate and average bid and win prices."""
    return ops.bid_win_stats(tables(spark, tables_dir).ad_log())


def bid_landscape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ad slot type, the share of auctions that a bid of each winning price would win."""
    return ops.bid_landscape(tables(spark, tables_dir).ad_log())


def media_plan(spark: SparkSession, tables_dir: str, apps: int = 10) -> DataFrame:
    """The apps that together reach the most devices, and what each adds."""
    t = tables(spark, tables_dir)
    named = events_with_app_names(with_primary_id(t.ad_log()), app_dictionary(t))
    return ops.media_plan(named.select(F.col("resolved_name").alias("appname"), "user_id"), apps)


def top_apps_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three apps with the highest ad spend in each province."""
    t = tables(spark, tables_dir)
    return ops.top_apps_by_spend(t.ad_log(), app_dictionary(t))


def custom_report(spark: SparkSession, tables_dir: str, keys: list[str] | None = None,
                  measures: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """Your own conditional sums by any columns; by default margin and lost bids per resolved app name."""
    t = tables(spark, tables_dir)
    published = publish_app_dict(t.app_registry(), t.app_dict_lines())
    named = events_with_app_names(t.ad_log(), published, strict=True).withColumnRenamed("resolved_name", "app_name")
    lost = (F.col("isbid") == 1) & (F.col("iswin") == 0)
    return ops.conditional_sums(named, keys or ["app_name"], measures or {
        "margin": (won(), (F.col("adpayment") - F.col("winprice")) / 1000),
        "lost_bids": (lost, F.lit(1)),
        "lost_value": (lost, F.col("bidprice") / 1000)})


def region_counts_json(spark: SparkSession, tables_dir: str, path: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Events per province and city as one JSON-lines file; returns its lines."""
    path = path or work_path(spark, "region_counts_json")
    counts = ops.region_counts(tables(spark, tables_dir).ad_log())
    write_report_json(counts.select("ct", "provincename", "cityname"), path, mode)
    return spark.read.text(path)


JOBS = [
    "custom_report",
    "region_counts_json",
    "region_counts",
    "area_kpis",
    "area_kpis_exclusive",
    "media_kpis",
    "media_kpis_strict",
    "media_kpis_by_region",
    "channel_kpis",
    "kpi_cube",
    "daily_kpis",
    "hourly_kpis",
    "device_kpis",
    "business_area_kpis",
    "event_kpis",
    "bid_win_stats",
    "top_apps_by_spend",
    "bid_landscape",
    "media_plan",
]
