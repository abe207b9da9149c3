"""Clicks tied to the impressions they followed.

An impression is one session of the impression table; of its repeated rows the
earliest counts. A click is one (session, time) pair and follows the impression
of its session if it is not stamped before it, however much later it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.identifiers import first_raw_id
from adlens.functions.times import event_time
from adlens.operators.identity import with_primary_id
from adlens.session import checkpoint_root

# Repeated rows of a session are compared by these columns, in this order.
ROW_ORDER = ["shown_ms", "adorderid", "adcreativeid", "adpayment", "imei", "idfa", "mac", "androidid", "openudid"]


def distinct_impressions(impressions: DataFrame) -> DataFrame:
    """One row per session: the least of its rows by ``ROW_ORDER``.

    Stored, so that a join shuffles it anew and adaptive execution can split
    the partition of a session with very many clicks.
    """
    checkpoint_root(impressions.sparkSession)
    return (impressions.groupBy("sessionid").agg(F.min(F.struct(*ROW_ORDER)).alias("_row"))
            .select("sessionid", "_row.*").checkpoint())


def clicks_with_impressions(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every distinct click, with ``follows`` and, where true, the impression it followed.

    ``impressions`` has one row per session (see ``distinct_impressions``).
    """
    shown = impressions.select("sessionid", "shown_ms", "adorderid", "adcreativeid")
    joined = clicks.select("sessionid", "clicked_ms").distinct().join(shown, "sessionid", "left")
    follows = F.coalesce(F.col("clicked_ms") >= F.col("shown_ms"), F.lit(False))
    return joined.select("sessionid", "clicked_ms",
                         *[F.when(follows, F.col(c)).alias(c) for c in ("shown_ms", "adorderid", "adcreativeid")],
                         follows.alias("follows"))


def creative_report(impressions: DataFrame, followed: DataFrame) -> DataFrame:
    """Impressions, clicked impressions, clicks, click rate and spend per creative."""
    shown = impressions.groupBy("adcreativeid").agg(
        F.count("*").alias("impressions"), (F.sum("adpayment") / 1000).alias("adPayment"))
    per_session = followed.groupBy("adcreativeid", "sessionid").agg(F.count("*").alias("n"))
    clicked = per_session.groupBy("adcreativeid").agg(F.count("*").alias("clicked"), F.sum("n").alias("clicks"))
    count = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("clicked", "clicks")]
    return shown.join(clicked, "adcreativeid", "left").select("adcreativeid", "impressions", *count, "adPayment").select(
        "adcreativeid", "impressions", "clicked", "clicks",
        (F.col("clicked") / F.col("impressions")).alias("click_rate"), "adPayment")


def exposure_frequency(impressions: DataFrame, followed: DataFrame) -> DataFrame:
    """Per campaign and exposure number: devices shown the campaign that often, and clicked impressions among them.

    A placeholder device can hold a large share of all impressions, so no
    window spans a whole device: rows are range-partitioned in order, numbered
    within each partition, and moved on by the device's rows in earlier ones.
    """
    checkpoint_root(impressions.sparkSession)
    device, order = ["adorderid", "device"], ["shown_ms", "sessionid"]
    clicked = followed.select("sessionid").distinct().withColumn("clicked", F.lit(1))
    rows = (impressions.withColumn("device", first_raw_id()).where("device is not null")
            .select(*device, *order).join(clicked, "sessionid", "left"))
    # Stored, as the partition of a row must not change between the two uses.
    parts = rows.repartitionByRange(*device, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*device).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(*device, "part").agg(F.count("*").alias("n")).select(
        *device, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")).where("offset > 0")
    numbered = parts.withColumn("number", F.row_number().over(Window.partitionBy(*device, "part").orderBy(*order)))
    exposure = F.col("number") + F.coalesce("offset", F.lit(0))
    return (numbered.join(offsets, [*device, "part"], "left")
            .groupBy("adorderid", exposure.cast("long").alias("exposure"))
            .agg(F.count("*").alias("impressions"), F.count("clicked").alias("clicked")))


def last_touch(log: DataFrame) -> DataFrame:
    """Every logged click with the latest impression of its device at or before it, NULL if there is none.

    Of impressions at the same time the greatest session id counts. As one
    placeholder device can hold a large share of all events, no window spans a
    whole device: events are range-partitioned in order, and each partition
    takes over the last impression of the device from the partitions before it.
    """
    checkpoint_root(log.sparkSession)
    order = ["at", "is_click", "sessionid"]
    events = (with_primary_id(log).where("iseffective = 1 and requestmode in (2, 3)")
              .select("user_id", event_time().alias("at"), (F.col("requestmode") == 3).alias("is_click"), "sessionid")
              .where("at is not null").distinct())
    # Stored, as the partition of a row must not change between the two uses.
    parts = events.repartitionByRange("user_id", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    latest = F.max(F.when(~F.col("is_click"), F.struct("at", "sessionid")))
    before = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parts.groupBy("user_id", "part").agg(latest.alias("last"))
               .select("user_id", "part", F.max("last").over(before).alias("carried")).where("carried is not null"))
    so_far = Window.partitionBy("user_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    clicks = parts.withColumn("own", latest.over(so_far)).where("is_click")
    return (clicks.join(carried, ["user_id", "part"], "left").withColumn("shown", F.coalesce("own", "carried"))
            .select("sessionid", "user_id", F.col("at").alias("clicked_at"),
                    F.col("shown.sessionid").alias("shown_sessionid"), F.col("shown.at").alias("shown_at")))
