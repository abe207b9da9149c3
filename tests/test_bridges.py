"""Bridges against removing each edge in turn, on random graphs, long chains and one giant hub."""

from __future__ import annotations

import random

from adlens.operators.bridges import bridges
from adlens.operators.identity import merge_audit
from tests.rows import log_df


def reached(start, edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    seen, waiting = {start}, [start]
    while waiting:
        for v in near.get(waiting.pop(), []):
            if v not in seen:
                seen.add(v)
                waiting.append(v)
    return seen


def by_removal(edges):
    out = set()
    for edge in edges:
        left = [e for e in edges if e != edge]
        a, b = reached(edge[0], left), reached(edge[1], left)
        if edge[1] not in a:
            out.add((*edge, min(a | b), len(a), len(b)))
    return out


def found(spark, graphs):
    components = [(v, min(reached(v, edges))) for edges in graphs for v in {v for e in edges for v in e}]
    rows = bridges(spark.createDataFrame([e for edges in graphs for e in edges], "src long, dst long"),
                   spark.createDataFrame(components, "id long, component long")).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


def simple(pairs):
    """Each pair once, in either direction."""
    return list({frozenset(p): p for p in pairs if p[0] != p[1]}.values())


def test_random_graphs_a_long_chain_and_a_hub(spark):
    rng = random.Random(1)
    graphs = [simple([(rng.randrange(60), rng.randrange(60)) for _ in range(n)]) for n in (40, 55, 65, 80)]
    order = rng.sample(range(300), 300)
    graphs.append([(order[i], order[i + 1]) for i in range(299)] + [(order[100], order[110])])
    graphs.append([(0, i) for i in range(1, 700)] + [(i, i + 1) for i in range(1, 600, 3)] + [(800, 699), (800, 801)])
    # All in one table, side by side.
    graphs = [[(1000 * i + a, 1000 * i + b) for a, b in edges] for i, edges in enumerate(graphs)]
    assert found(spark, graphs) == set().union(*map(by_removal, graphs))


def test_placeholder_that_merges_two_people(spark):
    # Devices made up for the test: two phones, each with three ids seen together in turns, share one blank address.
    rows = [dict(imei="1", mac="0"), dict(imei="1", idfa="A"), dict(imei="1", androidid="x"), dict(idfa="A", androidid="x"),
            dict(imei="2", mac="0"), dict(imei="2", mac="0"), dict(imei="3"), {}]
    rows = log_df(spark, rows)
    got = {tuple(r) for r in merge_audit(rows).collect()}
    assert got == {("AD:x", "IM:1", "MC:0", 3, 2), ("AD:x", "IM:2", "MC:0", 1, 4)}


def test_no_edges(spark):
    assert merge_audit(log_df(spark, [dict(imei="1")])).count() == 0
