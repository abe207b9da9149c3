"""Group and follow graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import graph as ops
from adlens.operators.dictionaries import group_members as parse_groups
from adlens.operators.lists import ordered_join
from adlens.plans.common import tables


def group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab-separated member lists as one array of names per group line."""
    return parse_groups(tables(spark, tables_dir).group_lines())


def group_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group links its first member to every member, itself included."""
    return ops.star_edges(group_members(spark, tables_dir), "members").distinct()


def friend_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of names, each listed with its distinct members."""
    edges = group_edges(spark, tables_dir)
    vertices = edges.select(F.col("dst").alias("id")).distinct()
    cc = ops.connected_components(vertices, edges)
    return ordered_join(cc, "component", F.col("id"), F.col("id"), ",", "members")


def follow_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow graph's vertex table: every id of vertex rows and edge ends, with attributes."""
    t = tables(spark, tables_dir)
    return ops.property_graph_vertices(t.person_vertices(), t.follow_edges())


def component_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weakly connected component of the follow graph with its ids and names."""
    t = tables(spark, tables_dir)
    edges = t.follow_edges().select("src", "dst")
    cc = ops.connected_components(t.person_vertices().select("id"), edges).checkpoint()
    counts = cc.groupBy("component").agg(F.count("*").alias("member_count"))
    ids = ordered_join(cc, "component", F.col("id"), F.col("id").cast("string"), ",", "ids")
    named = t.person_vertices().where(F.col("name").isNotNull()).join(cc, "id")
    names = ordered_join(named, "component", F.col("name"), F.col("name"), ",", "names")
    return counts.join(ids, "component").join(names, "component", "left").select(
        "component", "member_count", "ids", F.coalesce("names", F.lit("")).alias("names"))


def follow_page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnormalised PageRank of the follow graph, to rank influential people."""
    t = tables(spark, tables_dir)
    vertices = follow_graph_vertices(spark, tables_dir).select("id")
    return ops.page_rank(vertices, t.follow_edges().select("src", "dst"))


JOBS = [
    "group_members",
    "group_edges",
    "friend_circles",
    "follow_graph_vertices",
    "component_rosters",
    "follow_page_rank",
]
