"""From links found piecewise to one row per item: its number of links and its class."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.session import work_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder and read back, so later steps neither repeat nor depend on them."""
    rows.write.parquet(folder := work_path(rows.sparkSession, name))
    return rows.sparkSession.read.parquet(folder)


def least_connected(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the least id that it is connected with, itself included."""
    least = ids.copy()
    while True:
        near = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(1)
        new = np.minimum(least, near)
        if (new == least).all():
            return least
        least = new


def classify(items: DataFrame, distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Per item: id, n_links, class_id (least id reachable by links) and kept (whether the item is that one).

    ``items`` has (id, digest), ``distinct`` (digest, id, copies) with the least
    id of each digest, and ``links`` (id, links, least) any number of partial
    results for those: documents linked with, and an id they are connected with.
    """
    groups = connected_components(distinct.select("id"), links.where("id != least").select(
        F.col("id").alias("src"), F.col("least").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    per_digest = stored(
        distinct.select("digest", "id", "copies").join(counts, "id", "left").join(groups, "id").select(
            "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("component").alias("class_id")), "classes")
    return items.select("id", "digest").join(per_digest, "digest").select(
        "id", "n_links", "class_id", (F.col("id") == F.col("class_id")).alias("kept"))
