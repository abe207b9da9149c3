"""Device visits: runs of a device's events without a long pause.

Time is cut into slots as long as the allowed pause, so all events of one
device in one slot belong to the same visit. A slot therefore needs only its
first and last event and a count, which are plain aggregates in any order of
arrival, and a device has one row per slot however many events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.times import event_time, seconds
from adlens.operators.identity import with_primary_id

PAUSE_MINUTES = 30


def visit_slots(log: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``(user_id, slot, started, ended, events)`` of identified events with a valid time; ``log`` may be a stream."""
    timed = with_primary_id(log).select("user_id", event_time().alias("at")).where("at is not null")
    return timed.groupBy("user_id", F.floor(seconds(F.col("at")) / (pause_minutes * 60)).alias("slot")).agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count("*").alias("events"))


def join_slots(slots: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Visits ``(user_id, started, ended, events)`` from the slots of the same ``pause_minutes``."""
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = seconds(F.col("started")) - seconds(F.lag("ended").over(in_order))
    begins = F.coalesce(pause > pause_minutes * 60, F.lit(True)).cast("int")
    return (slots.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(in_order))
            .groupBy("user_id", "_visit")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"))
            .drop("_visit"))
