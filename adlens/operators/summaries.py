"""Stored audience summaries: small sketches that answer later questions without the log.

A sketch estimates how many distinct devices it has seen. Sketches of the
same kind merge, and a device seen by several counts once, so summaries of new
events are added beside the stored ones and repeated additions change nothing.
Each task builds sketches of its own rows and only those cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.apps import events_with_app_names
from adlens.operators.identity import with_primary_id
from adlens.operators.reports import request_day

# Both sizes keep the standard error below 1% of a group (of both audiences together, for overlaps).
REACH_SKETCH_BITS = 14
AUDIENCE_SKETCH_BITS = 14


def daily_reach(log: DataFrame, app_dictionary: DataFrame) -> DataFrame:
    """``(day, appname, devices)``: a sketch of the devices that each app reached on each day."""
    named = events_with_app_names(with_primary_id(log), app_dictionary)
    return named.groupBy(request_day().alias("day"), F.col("resolved_name").alias("appname")).agg(
        F.hll_sketch_agg("user_id", REACH_SKETCH_BITS).alias("devices"))


def reach_between(summaries: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """Estimated devices per app for each period ``(first_day, last_day)``, both days included.

    ``summaries`` are rows of ``daily_reach``, in any number per day and app.
    """
    if not periods:
        raise ValueError("name at least one period")
    listed = F.array(*[F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day"))
                       for first, last in dict.fromkeys(periods)])
    inside = F.filter(listed, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    return (summaries.withColumn("_period", F.explode(inside))
            .groupBy("_period.first_day", "_period.last_day", "appname")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices")))


def tag_audiences(tags: DataFrame) -> DataFrame:
    """``(tag, devices)``: a sketch of the devices that carry each tag, from ``(user_id, tag)`` rows."""
    return tags.groupBy("tag").agg(F.theta_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("devices"))


def audience_overlap(audiences: DataFrame, tags: list[str]) -> DataFrame:
    """For each pair of the listed tags, the estimated devices that carry both, and only the one or the other.

    ``audiences`` has one row of ``tag_audiences`` per tag; tags without a row give no pair.
    """
    listed = audiences.where(F.col("tag").isin(tags))
    # Every tag names its partners, so the pairs are found with an equality join.
    partners = F.filter(F.array(*[F.lit(t) for t in sorted(set(tags))]).cast("array<string>"),
                        lambda t: t > F.col("tag"))
    first = listed.select(F.col("tag").alias("tag_a"), F.col("devices").alias("a"), F.explode(partners).alias("tag_b"))
    pairs = first.join(listed.select(F.col("tag").alias("tag_b"), F.col("devices").alias("b")), "tag_b")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return pairs.select("tag_a", "tag_b", size(F.theta_intersection("a", "b")).alias("both"),
                        size(F.theta_difference("a", "b")).alias("only_a"),
                        size(F.theta_difference("b", "a")).alias("only_b"))
