"""Tagging jobs: one output row per (event, tag)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import tags as ops
from adlens.operators.approx import top_frequent
from adlens.plans.common import app_dictionary, stopwords, tables


def _simple(rule: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return ops.simple_tags(tables(spark, tables_dir).ad_log(), rule)
    job.__name__ = f"{rule}_tags"
    job.__doc__ = f"Tag each event by the {rule.replace('_', ' ')} rule."
    return job


ad_slot_tags = _simple("ad_slot")
channel_tags = _simple("channel")
region_tags = _simple("region")
os_tags = _simple("os")
network_tags = _simple("network")
carrier_tags = _simple("carrier")


def app_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app-bearing event tagged APP plus its resolved app name."""
    t = tables(spark, tables_dir)
    return ops.app_tags(t.ad_log(), app_dictionary(t))


def keyword_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event tagged K plus each usable keyword (3-8 UTF-16 units, not a stop word)."""
    t = tables(spark, tables_dir)
    return ops.keyword_tags(t.ad_log(), stopwords(t))


def business_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each in-box event tagged BT plus each business-area piece of its cell."""
    t = tables(spark, tables_dir)
    return ops.business_tag_rows(t.ad_log(), t.business_areas())


def event_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tags of every event from the nine rules, repeats kept."""
    t = tables(spark, tables_dir)
    return ops.event_tags(t.ad_log(), app_dictionary(t), stopwords(t), t.business_areas())


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable keyword: its occurrences and the number of events giving it."""
    t = tables(spark, tables_dir)
    # An event counts at the first place of a keyword, so no event number is shuffled.
    marked = F.transform("words", lambda word, i: F.struct(
        word.alias("tag"), (F.array_position("words", word) == i + 1).alias("first")))
    words = t.ad_log().select(ops.keyword_candidates().alias("words")).select(F.inline(marked))
    usable = ops.drop_stopword_tags(words, stopwords(t))
    return usable.groupBy(F.substring(F.col("tag"), 2, 1 << 30).alias("keyword")).agg(
        F.count("*").alias("occurrences"), F.count_if("first").alias("events"))


def approx_top_keywords(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent usable keywords with their occurrence counts."""
    t = tables(spark, tables_dir)
    kw = ops.keyword_tags(t.ad_log().select("keywords"), stopwords(t), key=[]) \
            .select(F.substring(F.col("tag"), 2, 1 << 30).alias("keyword"))
    return top_frequent(kw, "keyword", k)


JOBS = [
    "app_tags",
    "keyword_tags",
    "business_tags",
    "event_tags",
    "keyword_counts",
    "approx_top_keywords",
    "ad_slot_tags",
    "channel_tags",
    "region_tags",
    "os_tags",
    "network_tags",
    "carrier_tags",
]
