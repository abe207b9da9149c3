"""Connected components, group circles and PageRank against brute-force versions."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.operators.dictionaries import group_members
from adlens.operators.graph import connected_components, page_rank, property_graph_vertices, star_edges


def union_find(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def cc(spark, vertices, edges):
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return {r.id: r.component for r in connected_components(v, e).collect()}


def test_long_chain_and_isolated_vertices(spark):
    n = 300
    order = list(range(n))
    random.Random(7).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(n - 1)] + [(5000, 5000)]
    got = cc(spark, order + [9999], edges)
    assert set(got.values()) == {0, 5000, 9999}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_match_union_find(spark, edges):
    vertices = list(range(0, 45, 3))
    assert cc(spark, vertices, edges) == union_find(vertices, edges)


@pytest.mark.parametrize("heavy_source", [1_000_000, 5])   # 5: most sources are spread over tasks
def test_page_rank_matches_power_iteration_with_repeats_and_self_loops(spark, heavy_source):
    rng = random.Random(3)
    verts = list(range(30))
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(120)] + [(1, 1), (1, 1), (2, 3), (2, 3)]
    outdeg = {u: sum(1 for a, _ in edges if a == u) for u in verts}
    rank = {u: 0.15 for u in verts}
    for _ in range(500):
        new = {u: 0.15 for u in verts}
        for a, b in edges:
            new[b] += 0.85 * rank[a] / outdeg[a]
        rank = new
    v = spark.createDataFrame([(x,) for x in verts], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.rank for r in page_rank(v, e, heavy_source=heavy_source).collect()}
    assert all(abs(got[u] - rank[u]) / rank[u] < 0.01 for u in verts)


def test_group_circles(spark):
    lines = spark.createDataFrame([("a\tb\tc",), ("c\td\t\t",), ("e\tf",), ("g",), ("\t\t",), ("",)], "value string")
    groups = group_members(lines)
    assert [r.members for r in groups.collect()] == [["a", "b", "c"], ["c", "d"], ["e", "f"], ["g"]]
    edges = star_edges(groups, "members").distinct()
    vertices = edges.select(edges.dst.alias("id")).distinct()
    comp = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}


def test_property_graph_adds_missing_endpoints(spark):
    v = spark.createDataFrame([(1, "A", 30), (1, "B", 31), (2, None, None)], "id long, name string, age int")
    e = spark.createDataFrame([(1, 3), (3, 3)], "src long, dst long")
    got = {r.id: (r.name, r.age, r.has_row) for r in property_graph_vertices(v, e).collect()}
    assert got[1] in {("A", 30, True), ("B", 31, True)}
    assert got[2] == (None, None, True) and got[3] == (None, None, False)
