"""Bid and click model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import models as ops
from adlens.plans.common import tables


def win_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn bid wins from price, floor, slot, channel, app, region and network; score held-out bids."""
    return ops.win_rate_model(tables(spark, tables_dir).ad_log())


def click_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn clicks on impressions from app, slot, region, device and keywords; score held-out rows."""
    return ops.click_propensity_model(tables(spark, tables_dir).ad_log())


JOBS = [
    "win_rate_model",
    "click_propensity_model",
]
