"""Edges that alone hold a connected component together.

1. A spanning forest is grown in rounds: every tree hooks on to its least neighbour,
   if that is less than itself, so no cycle can close.
2. Every edge outside the forest gets a random 64-bit label, which both of its ends
   carry. Combined by XOR over all vertices on one side of a forest edge, labels of
   edges within that side cancel out. What is left is 0 exactly if no other edge leads
   across (but for a chance of one in 2**64).
3. A walk around each tree passes every forest edge once in each direction, and one
   side of the edge is what lies between the two. Sums up to the end of the walk, by
   doubling the stride each round, therefore give all sides' labels and sizes at once.

Rounds grow with the logarithm of the component size, also for long chains. The
neighbours of a vertex are put in order in ``PARTS`` parts, so a vertex with a large
share of all edges is spread over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.session import checkpoint_root, work_path
from adlens.sources.keyed_store import store_new_version

#: Parts in which the neighbours of one vertex are put in order.
PARTS = 256
MAX_ROUNDS = 64


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Numbers ``e`` of edges (e, src, dst) that join all connected vertices without a cycle."""
    # Trees are named after their least vertex; of all edges between two trees one is enough. What a round hands on is
    # stored as a table: a checkpoint also hands on what is known of its columns, which piles up in such a loop.
    spark = edges.sparkSession
    waiting = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"), "e")
    found = []
    for _ in range(MAX_ROUNDS):
        hooks = waiting.groupBy("a").agg(F.min(F.struct("b", "e")).alias("to")).select("a", "to.*").checkpoint()
        found.append(hooks.select("e"))
        names = connected_components(hooks.select(F.col("a").alias("id")),
                                     hooks.select(F.col("a").alias("src"), F.col("b").alias("dst"))).checkpoint()
        renamed = waiting
        for end in ("a", "b"):
            renamed = (renamed.join(names.select(F.col("id").alias(end), "component"), end, "left")
                       .withColumn(end, F.coalesce("component", end)).drop("component"))
        waiting = store_new_version(
            renamed.where("a != b").groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .agg(F.min("e").alias("e")), work_path(spark, "bridges"))
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, found)
    raise RuntimeError(f"no spanning forest in {MAX_ROUNDS} rounds")


def _walk(arcs: DataFrame) -> DataFrame:
    """The arc that follows each arc (arc, a, b) on the walk around its tree, and the first arc out of each vertex.

    An arc a-b is followed by the arc from b to its neighbour next after a; after the last neighbour comes the first.
    """
    part = F.pmod(F.xxhash64("b"), F.lit(PARTS)).alias("part")
    inside = Window.partitionBy("a", "part").orderBy("b")
    rows = arcs.select("arc", "a", "b", part).withColumn("after", F.lead("arc").over(inside))
    firsts = rows.groupBy("a", "part").agg(F.min(F.struct("b", "arc")).alias("least"))  # at most PARTS of a vertex
    across = Window.partitionBy("a").orderBy("part")
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("a", "part", F.first("least.arc").over(whole).alias("first"), F.lead("least.arc").over(across).alias("then"))
    ordered = rows.join(firsts, ["a", "part"]).select("arc", "a", "first", F.coalesce("after", "then", "first").alias("after"))
    # The way back along an edge has the number next to it, and it is from there that the walk goes on.
    return ordered.select(F.col("arc").bitwiseXOR(F.lit(1)).alias("arc"), "after", F.col("a").alias("at"),
                          (F.col("after") == F.col("first")).alias("around"), (F.col("arc") == F.col("first")).alias("opens"))


def bridges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Edges whose removal alone would part their ends: src, dst, component, src_ids and dst_ids.

    ``edges`` has distinct (src, dst) with different ends, each pair in one direction only, and ``components``
    (id, component) has every vertex with the least vertex that it is connected with. src_ids and dst_ids count the
    vertices that would stay connected with either end, itself included.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.select("src", "dst").withColumn("e", F.monotonically_increasing_id()).checkpoint()
    forest = spanning_forest(edges).withColumn("tree", F.lit(True)) if not edges.isEmpty() else edges.select("e", F.lit(True).alias("tree"))
    marked = edges.join(forest, "e", "left").withColumn("label", F.xxhash64("e", F.lit("edge"))).checkpoint()
    tree = marked.where("tree")
    others = marked.where("tree is null")
    labels = (others.select(F.col("src").alias("at"), "label").unionByName(others.select(F.col("dst").alias("at"), "label"))
              .groupBy("at").agg(F.bit_xor("label").alias("label")))
    arcs = tree.select((F.col("e") * 2).alias("arc"), F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        tree.select((F.col("e") * 2 + 1).alias("arc"), F.col("dst").alias("a"), F.col("src").alias("b"))).checkpoint()
    steps = _walk(arcs).checkpoint()
    # Each vertex counts on the first arc out of it. The walk ends where it would leave the least vertex for the first time again.
    opening = steps.where("opens").select(F.col("arc").bitwiseXOR(F.lit(1)).alias("arc"), "at").join(labels, "at", "left").select(
        "arc", F.lit(1).alias("ids"), F.coalesce("label", F.lit(0)).alias("label"))
    roots = components.where("id = component").select(F.col("id").alias("at"), F.lit(True).alias("root"))
    sums = (steps.join(roots, "at", "left").select("arc", F.when(~(F.col("around") & F.col("root").isNotNull()), F.col("after")).alias("next"))
            .join(opening, "arc", "left")
            .select("arc", "next", F.lit(1).cast("long").alias("steps"), F.coalesce("ids", F.lit(0)).cast("long").alias("ids"),
                    F.coalesce("label", F.lit(0)).alias("label")))
    sums = store_new_version(sums, work_path(spark, "bridges"))
    own = sums.select("arc", F.col("ids").alias("own_ids"), F.col("label").alias("own_label"))
    for _ in range(MAX_ROUNDS):
        if sums.where("next is not null").isEmpty():
            break
        ahead = sums.select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("steps").alias("s"), F.col("ids").alias("i"),
                            F.col("label").alias("x"))
        sums = store_new_version(sums.join(ahead, "next", "left").select(
            "arc", F.col("then").alias("next"), (F.col("steps") + F.coalesce("s", F.lit(0))).alias("steps"),
            (F.col("ids") + F.coalesce("i", F.lit(0))).alias("ids"),
            F.col("label").bitwiseXOR(F.coalesce("x", F.lit(0))).alias("label")), work_path(spark, "bridges"))
    # What follows each arc, without the arc itself.
    behind = sums.join(own, "arc").select(
        F.shiftright("arc", 1).alias("e"), (F.col("arc") % 2 == 0).alias("forward"), "steps",
        (F.col("ids") - F.col("own_ids")).alias("ids"), F.col("label").bitwiseXOR(F.col("own_label")).alias("label"))
    sides = behind.groupBy("e").agg(
        F.bit_xor("label").alias("label"), F.abs(F.sum(F.when(F.col("forward"), F.col("ids")).otherwise(-F.col("ids")))).alias("inner"),
        F.max_by("forward", "steps").alias("forward"))  # the side walked between the two is that of dst if forward came first
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    outer = F.col("size") - F.col("inner")
    return (sides.where("label = 0").join(tree.select("e", "src", "dst"), "e")
            .join(components.select(F.col("id").alias("src"), "component"), "src").join(sizes, "component")
            .select("src", "dst", "component", F.when(F.col("forward"), outer).otherwise(F.col("inner")).alias("src_ids"),
                    F.when(F.col("forward"), F.col("inner")).otherwise(outer).alias("dst_ids")))
