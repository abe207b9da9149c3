"""Keyed tables without MERGE: upserts and change logs on plain Parquet.

Replacing a Parquet folder while a job still reads it loses data, so an
upsert always writes the merged table to a new folder and leaves the input
untouched. Streaming jobs append per-batch changes under ``batch_id=N``
partitions, one new ``attempt=...`` folder per try, so nothing is ever
deleted; rows carry absolute values, so a retried batch repeats the same
rows and the current table is simply the newest value per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.paths import matching


def upsert(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``existing`` whose key has no update, plus every update. Nothing is deleted."""
    return existing.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates)


def store_new_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder that nothing reads yet and return the stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


CHANGE_COLUMNS = ("batch_id", "attempt")


def write_change_batch(changes: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch of changed rows in a new attempt folder of that batch."""
    changes.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key over stored change batches."""
    values = [c for c in changes.columns if c not in keys and c not in CHANGE_COLUMNS]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


class ChangeLog:
    """A keyed table kept as per-batch change sets plus periodic snapshots.

    Batch ids are consecutive (as a streaming query numbers its micro-batches).
    A change set has one row per key. After every ``snapshot_every``-th batch the full current table is stored,
    so reading the table as of any batch touches one snapshot and at most
    ``snapshot_every`` change sets instead of the whole history. Snapshots and
    change sets are written to new attempt folders only; nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, snapshot_every: int = 16):
        self.spark = spark
        self.changes_root = f"{root.rstrip('/')}/changes"
        self.snapshots_root = f"{root.rstrip('/')}/snapshots"
        self.keys, self.schema, self.snapshot_every = keys, schema, snapshot_every

    def _complete(self, root: str) -> dict[int, list[str]]:
        """The finished attempts under ``root`` by batch; an attempt still being written has no success mark."""
        out: dict[int, list[str]] = {}
        for mark in matching(self.spark, f"{root}/batch_id=*/attempt=*/_SUCCESS"):
            folder = mark.removesuffix("/_SUCCESS")
            out.setdefault(int(folder.rpartition("batch_id=")[2].partition("/")[0]), []).append(folder)
        return out

    def current(self, before: int | None = None) -> DataFrame:
        """The table after every batch below ``before`` (after all batches when None)."""
        wanted = lambda batch: before is None or batch < before
        snapshots = {b: paths for b, paths in self._complete(self.snapshots_root).items() if wanted(b)}
        newest = max(snapshots, default=None)
        changes = [path for b, paths in self._complete(self.changes_root).items()
                   if wanted(b) and (newest is None or b > newest) for path in paths]
        if newest is None and len(changes) == 1 or newest is not None and not changes:
            # One row per key already, so there is nothing to group.
            only = self.spark.read.parquet(changes[0] if changes else snapshots[newest][-1])
            return only.select(*self.keys, *[c for c in only.columns if c not in self.keys])
        parts = []
        if newest is not None:
            parts.append(self.spark.read.parquet(snapshots[newest][-1]).withColumn("batch_id", F.lit(newest)))
        if changes:
            parts.append(self.spark.read.option("basePath", self.changes_root).parquet(*changes).drop("attempt"))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return latest_per_key(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), self.keys)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store the changed rows of ``batch_id`` and, on a snapshot batch, the whole table."""
        write_change_batch(changes, self.changes_root, batch_id)
        if batch_id and batch_id % self.snapshot_every == 0:   # the first change set is the whole table
            snapshot = self.current(before=batch_id + 1)
            snapshot.write.mode("errorifexists").parquet(
                f"{self.snapshots_root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
