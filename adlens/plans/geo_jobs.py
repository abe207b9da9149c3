"""Geographic jobs: the service box, geohash cells and the business-area dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import geo as ops
from adlens.operators.filters import filter_in_box
from adlens.plans.common import tables
from adlens.session import work_path
from adlens.sources.keyed_store import store_new_version


def events_in_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose coordinates read as decimals inside the service box, with the numbers read."""
    log = tables(spark, tables_dir).ad_log().select("sessionid", "long", "lat")
    return filter_in_box(log).select("sessionid", "long", "lat", "lon_value", "lat_value")


def geocode_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-box coordinate pairs (as text): what a geocoder has to answer."""
    return ops.geocode_worklist(tables(spark, tables_dir).ad_log())


def event_geo_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each in-box event's 8-character geohash cell."""
    log = tables(spark, tables_dir).ad_log().select("sessionid", "long", "lat")
    return ops.event_geo_cells(log).select("sessionid", "long", "lat", "geo_hash_code")


def geocoder_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business label of each usable stored geocoder answer."""
    return ops.geocoder_labels(tables(spark, tables_dir).geo_responses())


def build_business_dict(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Label log coordinates from stored answers and upsert them by cell into a new dictionary version."""
    t = tables(spark, tables_dir)
    merged = ops.build_business_dict(t.ad_log(), t.geo_responses(), t.business_areas())
    return store_new_version(merged, target or work_path(spark, "business_areas"))


def business_dict_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose labelled points disagree, with the label the dictionary build keeps."""
    t = tables(spark, tables_dir)
    return ops.business_dict_conflicts(t.ad_log(), t.geo_responses())


def geocode_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many work-list points have a stored answer and how many got a label."""
    t = tables(spark, tables_dir)
    return ops.geocode_coverage(t.ad_log(), t.geo_responses())


def event_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each in-box event's cell and that exact cell's dictionary entry (NULL when none)."""
    t = tables(spark, tables_dir)
    log = t.ad_log().select("sessionid", "long", "lat")
    return ops.event_business(log, t.business_areas()).select("sessionid", "geo_hash_code", "business")


def nearest_business_areas(spark: SparkSession, tables_dir: str, reach_m: float = 500.0) -> DataFrame:
    """The nearest known business area of each logged point, if one lies within ``reach_m`` metres."""
    t = tables(spark, tables_dir)
    return ops.nearest_business_areas(t.ad_log(), t.business_areas(), reach_m)


JOBS = [
    "events_in_box",
    "geocode_worklist",
    "event_geo_cells",
    "geocoder_labels",
    "build_business_dict",
    "business_dict_conflicts",
    "geocode_coverage",
    "event_business",
    "nearest_business_areas",
]
