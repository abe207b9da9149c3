"""Graph operators on vertex and edge DataFrames.

Connected components use the alternating large-star / small-star method
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
each round is a pair of aggregations and joins, and the number of rounds
grows with the logarithm of the component size rather than with its
diameter. Every vertex ends up labelled with the least vertex of its
component. Each round is checkpointed to the shared checkpoint folder so the
plan stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import checkpoint_root

MAX_ROUNDS = 64


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(hi, lo)`` pairs with ``hi > lo``; self-loops dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .distinct())


def _large_star(e: DataFrame) -> DataFrame:
    # Every vertex links each larger neighbour to the least vertex of its neighbourhood.
    # The output has at most one row per input edge, and the small-star step
    # that follows removes repeats, so no de-duplication shuffle is spent here.
    adj = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    # Stored first, so that both sides of the join are shuffled for it and
    # adaptive execution can split the partition of a hot vertex.
    mins = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return (adj.join(mins, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")))


def _small_star(e: DataFrame) -> DataFrame:
    # Every vertex links itself and its smaller neighbours to the least of them.
    mins = e.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    joined = e.join(mins, "hi")
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = mins.select(F.col("hi"), F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def _unsettled(e: DataFrame) -> int:
    """Vertices that keep the graph from being a set of stars centred on their least vertex."""
    ends = e.select(F.col("hi").alias("v"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        e.select(F.col("lo").alias("v"), F.lit(0).alias("out"), F.lit(1).alias("inn")))
    per_vertex = ends.groupBy("v").agg(F.sum("out").alias("out"), F.sum("inn").alias("inn"))
    return per_vertex.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("inn") > 0))).count()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                         stats: dict | None = None, complete: bool = False) -> DataFrame:
    """Label every vertex with the least vertex of its component, ignoring edge direction.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` of the
    same type. Isolated vertices label themselves. Returns ``(id, component)``.
    ``complete`` says that ``vertices`` has every edge end, each id once; its other columns are kept then.
    When ``stats`` is given, the number of rounds run is stored under ``"rounds"``.
    """
    checkpoint_root(vertices.sparkSession)
    e = _canonical(edges).checkpoint()
    rounds = 0
    while _unsettled(e):
        if rounds >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        rounds += 1
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
    if stats is not None:
        stats["rounds"] = rounds
    labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    # Every vertex: listed ones and every edge end (self-loops included), kept once.
    ids = vertices
    if not complete:
        ids = vertices.select("id").unionByName(edges.select(F.col("src").alias("id"))) \
                      .unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return ids.join(labels, "id", "left").select(*ids.columns, F.coalesce("component", "id").alias("component"))


def star_edges(lists: DataFrame, column: str) -> DataFrame:
    """Edges from each list's first element to every element of it (itself included)."""
    return lists.select(F.get(F.col(column), 0).alias("src"), F.explode(column).alias("dst"))


def property_graph_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per id found in vertex rows or edge endpoints.

    Attributes come together from one of the id's vertex rows (the least
    (name, age) when they differ, so the choice is repeatable); ``has_row``
    tells whether the id has any vertex row.
    """
    attrs = vertices.groupBy("id").agg(F.min(F.struct("name", "age")).alias("_a"))
    ids = vertices.select("id").unionByName(edges.select(F.col("src").alias("id"))) \
                  .unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return ids.join(attrs, "id", "left").select(
        "id", F.col("_a.name").alias("name"), F.col("_a.age").alias("age"),
        F.col("_a").isNotNull().alias("has_row"))


def page_rank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 0.001,
              max_rounds: int = 500, check_every: int = 6, heavy_source: int = 1_000_000) -> DataFrame:
    """Unnormalised PageRank: rank(v) = reset + (1 - reset) * sum over u->v of rank(u) / outdeg(u).

    Repeated edges and self-loops count as separate edges; vertices without
    out-edges pass nothing on. Rounds run until no rank moves by more than
    ``tol`` in a round. Convergence is checked (and ranks checkpointed) every
    ``check_every`` rounds; extra rounds only bring ranks closer to the fixed
    point. Each round reads the previous ranks once, so the plan grows
    linearly between checkpoints.

    The edges of a source stay in one partition, unless it has more than
    ``heavy_source`` (and more than a hundred thousandth) of them. Those are
    spread by destination and meet a copy of their sources' ranks, which are
    fewer than 100,000 rows by that definition.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    # Weights are hash-partitioned by source once, with the same partition
    # count the rank aggregation uses, so each round's join reads both sides
    # in place and a round costs a single shuffle (the sum by destination).
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = vertices.select("id").distinct().checkpoint()
    degrees = edges.groupBy("src").agg(F.count("*").alias("outdeg")).checkpoint()
    limit = max(heavy_source, (degrees.agg(F.sum("outdeg")).first()[0] or 0) // 100_000)
    weights = (edges.groupBy("src", "dst").agg(F.count("*").alias("n")).join(degrees, "src")
               .select("src", "dst", (F.col("n") / F.col("outdeg")).alias("w"), (F.col("outdeg") > limit).alias("heavy")))
    heavy_sources = degrees.where(F.col("outdeg") > limit).select("src")
    heavy = None
    if not heavy_sources.isEmpty():
        heavy = weights.where("heavy").repartition(parts, "dst").checkpoint()
        check_every = 1   # ranks are read twice a round, so the plan may not span rounds
    weights = weights.where("not heavy").drop("heavy").repartition(parts, "src").checkpoint()
    zeros = ids.select("id", F.lit(0.0).alias("s"))

    def advance(ranks: DataFrame) -> DataFrame:
        # Contributions and a zero row per vertex meet in one aggregation, so
        # vertices without in-edges keep the reset rank without another join.
        passed = [F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("s")]
        by_source = ranks.withColumnRenamed("id", "src")
        contrib = weights.join(by_source, "src").select(*passed)
        if heavy:
            few = F.broadcast(by_source.join(heavy_sources, "src", "left_semi"))
            contrib = contrib.unionByName(heavy.join(few, "src").select(*passed))
        return contrib.unionByName(zeros).groupBy("id").agg(
            (F.lit(reset) + F.lit(1 - reset) * F.sum("s")).alias("rank"))

    ranks = ids.select("id", F.lit(reset).alias("rank")).repartition(parts, "id")
    rounds = 0
    while rounds < max_rounds:
        prev = ranks
        for _ in range(check_every - 1):
            prev = advance(prev)
        # The ranks one round before the check are cached, not checkpointed:
        # the checkpoint of the new ranks cuts the lineage, and a lost cache
        # block is recomputed from the previous checkpoint.
        prev = prev.persist()
        ranks = advance(prev).checkpoint()
        rounds += check_every
        delta = (ranks.join(prev.withColumnRenamed("rank", "_old"), "id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0])
        prev.unpersist()
        if delta is None or delta <= tol:
            return ranks
    raise RuntimeError(f"page rank did not converge in {max_rounds} rounds")
