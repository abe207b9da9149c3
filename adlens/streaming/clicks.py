"""Clicks matched with impressions that may arrive before or after them.

Two keyed tables hold what has arrived: the earliest row of each impression,
and each click with the impression it follows, if any yet. A batch looks up
its own clicks, and looks up again the clicks of every impression it reports,
so a late but earlier row replaces the values given before. Both tables are
change logs of absolute values, so a retried batch repeats the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.attribution import clicks_with_impressions
from adlens.session import checkpoint_root
from adlens.sources.keyed_store import ChangeLog

CLICK = ["sessionid", "clicked_ms"]
# Rows of one impression are compared by these columns, in this order.
SHOWN = ["shown_ms", "adorderid", "adcreativeid"]
_SHOWN_TYPES = "shown_ms bigint, adorderid bigint, adcreativeid bigint"


def arrivals(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both streams as one: an impression row has no ``clicked_ms``, a click no ``shown``."""
    return impressions.select("sessionid", F.struct(*SHOWN).alias("shown")).unionByName(
        clicks.select(*CLICK), allowMissingColumns=True)


class MatchedClicks:
    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 16):
        self.impression_log = ChangeLog(spark, f"{root.rstrip('/')}/impressions", ["sessionid"],
                                        f"sessionid string, {_SHOWN_TYPES}", snapshot_every)
        self.click_log = ChangeLog(spark, f"{root.rstrip('/')}/clicks", CLICK,
                                   f"sessionid string, clicked_ms bigint, {_SHOWN_TYPES}", snapshot_every)
        checkpoint_root(spark)

    def matched(self) -> DataFrame:
        """Every click so far that follows an impression."""
        return self.click_log.current().where("shown_ms is not null").select(*CLICK, *SHOWN)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Tables with one row per session are stored before they are joined, so
        # that the clicks of one session can be split over tasks.
        reported = (batch.where("shown is not null").groupBy("sessionid").agg(F.min("shown").alias("shown"))
                    .checkpoint())
        known = self.impression_log.current(before=batch_id).select("sessionid", F.struct(*SHOWN).alias("known"))
        earlier = reported.join(known, "sessionid", "left").where("known is null or shown < known")
        self.impression_log.write(earlier.select("sessionid", "shown.*"), batch_id)

        again = self.click_log.current(before=batch_id).join(reported, "sessionid", "left_semi").select(*CLICK)
        clicks = batch.where("clicked_ms is not null").select(*CLICK).unionByName(again).distinct().checkpoint()
        impressions = self.impression_log.current(before=batch_id + 1).join(
            clicks.select("sessionid").distinct(), "sessionid", "left_semi").checkpoint()
        self.click_log.write(clicks_with_impressions(impressions, clicks).drop("follows"), batch_id)
