"""Jobs over served impressions and the clicks that followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import attribution as ops
from adlens.plans.common import tables
from adlens.session import work_path


def click_attribution(spark: SparkSession, tables_dir: str, clicks_path: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Impressions, clicks, click rate and spend per creative.

    Every click is written below ``clicks_path``: to ``follows=true`` with the
    impression it followed, or to ``follows=false`` if it followed none.
    """
    t = tables(spark, tables_dir)
    impressions = ops.distinct_impressions(t.ad_impressions())
    path = clicks_path or work_path(spark, "attributed_clicks")
    clicks = ops.clicks_with_impressions(impressions, t.ad_clicks())
    clicks.write.mode(mode).partitionBy("follows").parquet(path)
    stored = spark.read.schema(clicks.schema).parquet(path)
    return ops.creative_report(impressions, stored.where("follows"))


def exposure_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign, how the click rate changes each further time a device sees it."""
    t = tables(spark, tables_dir)
    impressions = ops.distinct_impressions(t.ad_impressions())
    clicks = ops.clicks_with_impressions(impressions, t.ad_clicks())
    return ops.exposure_frequency(impressions, clicks.where("follows"))


def last_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged click credited to the last impression its device saw before."""
    return ops.last_touch(tables(spark, tables_dir).ad_log())


JOBS = ["click_attribution", "exposure_frequency", "last_touch_attribution"]
