"""Incremental identity resolution for streaming person profiles.

Per micro-batch, device tag counts are added to the device table and the
batch's identity edges are merged into the component table. Only people the
batch touches are recomputed: their members are re-linked to their current
label (a star per person, which connected components settle in a round or
two) together with the batch's edges, and ids whose label changed are
written. Both tables are change logs keyed by batch id holding absolute
values, with periodic snapshots, so a retried batch repeats the same rows and
each batch reads one snapshot and a few change sets before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.identity import event_ids, people, star_edges, with_primary_id
from adlens.operators.tags import event_tags
from adlens.session import checkpoint_root
from adlens.sources.keyed_store import ChangeLog

_DEVICE_SCHEMA = "user_id string, tag string, weight bigint"
_COMPONENT_SCHEMA = "id string, person_id string"


class PersonProfileState:
    def __init__(self, spark: SparkSession, root: str, app_dict: DataFrame, stop: DataFrame,
                 business_areas: DataFrame, snapshot_every: int = 16):
        self.spark = spark
        checkpoint_root(spark)
        self.device_log = ChangeLog(spark, f"{root.rstrip('/')}/devices", ["user_id", "tag"], _DEVICE_SCHEMA,
                                    snapshot_every)
        self.component_log = ChangeLog(spark, f"{root.rstrip('/')}/components", ["id"], _COMPONENT_SCHEMA,
                                       snapshot_every)
        self.app_dict, self.stop, self.business_areas = app_dict, stop, business_areas

    def devices(self) -> DataFrame:
        return self.device_log.current()

    def components(self) -> DataFrame:
        return self.component_log.current()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read again for each use: few of its columns are needed, and keeping it would hold them all.
        identified = with_primary_id(batch)
        counts = (event_tags(identified, self.app_dict, self.stop, self.business_areas, key=["user_id"])
                  .groupBy("user_id", "tag").agg(F.count("*").alias("n")))
        ids, links = event_ids(batch), star_edges(batch)
        if batch_id == 0:   # nothing is known yet
            self.device_log.write(counts.withColumnRenamed("n", "weight"), batch_id)
            self.component_log.write(people(ids, links), batch_id)
            return

        counts = counts.checkpoint()
        old_devices = self.device_log.current(before=batch_id)
        touched_devices = old_devices.join(counts.select("user_id", "tag"), ["user_id", "tag"], "left_semi")
        new_devices = counts.join(touched_devices, ["user_id", "tag"], "left").select(
            "user_id", "tag", (F.coalesce("weight", F.lit(0)) + F.col("n")).cast("long").alias("weight"))
        self.device_log.write(new_devices, batch_id)

        old = self.component_log.current(before=batch_id)
        touched = ids.distinct().join(old, "id").select("person_id").distinct()
        members = old.join(touched, "person_id").checkpoint()
        labels = people(ids.unionByName(members.select("id")), links.unionByName(
            members.select(F.col("id").alias("src"), F.col("person_id").alias("dst"))))
        changed = (labels.join(old.withColumnRenamed("person_id", "_old"), "id", "left")
                   .where(F.col("_old").isNull() | (F.col("_old") != F.col("person_id")))
                   .select("id", "person_id"))
        self.component_log.write(changed, batch_id)
