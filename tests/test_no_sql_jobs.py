"""Jobs without reference SQL, checked against brute-force versions on the test tables."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from adlens.operators.apps import events_with_app_names
from adlens.operators.identity import with_primary_id
from adlens.operators.models import is_held_out
from adlens.plans import graph_jobs, model_jobs, profile_jobs
from adlens.plans.common import app_dictionary, tables
from tests.conftest import tables_dir


def test_app_reach_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    est = {r.appname: r.devices for r in profile_jobs.approx_app_reach(spark, folder).collect()}
    t = tables(spark, folder)
    named = events_with_app_names(with_primary_id(t.ad_log()), app_dictionary(t))
    truth = {r.resolved_name: r.n for r in
             named.groupBy("resolved_name").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(truth)
    assert all(abs(est[k] - truth[k]) <= max(1, math.ceil(0.05 * truth[k])) for k in truth)


def test_follow_graph_vertices_brute_force(spark):
    folder = tables_dir("odd")
    t = tables(spark, folder)
    rows = defaultdict(set)
    for r in t.person_vertices().collect():
        rows[r.id].add((r.name, r.age))
    ends = {x for r in t.follow_edges().collect() for x in (r.src, r.dst)}
    got = {r.id: r for r in graph_jobs.follow_graph_vertices(spark, folder).collect()}
    assert set(got) == set(rows) | ends
    for i, r in got.items():
        assert r.has_row == (i in rows)
        assert ((r.name, r.age) in rows[i]) if i in rows else (r.name is None and r.age is None)


def test_follow_page_rank_matches_power_iteration(spark):
    folder = tables_dir("sf0.01")
    t = tables(spark, folder)
    edges = [(r.src, r.dst) for r in t.follow_edges().collect()]
    verts = {r.id for r in graph_jobs.follow_graph_vertices(spark, folder).collect()}
    outdeg = defaultdict(int)
    for a, _ in edges:
        outdeg[a] += 1
    rank = {v: 0.15 for v in verts}
    for _ in range(400):
        new = {v: 0.15 for v in verts}
        for a, b in edges:
            new[b] += 0.85 * rank[a] / outdeg[a]
        delta = max(abs(new[v] - rank[v]) for v in verts)
        rank = new
        if delta < 1e-9:
            break
    got = {r.id: r.rank for r in graph_jobs.follow_page_rank(spark, folder).collect()}
    assert set(got) == verts
    assert all(abs(got[v] - rank[v]) / rank[v] < 0.01 for v in verts)


def test_click_model_scores_every_held_out_row(spark):
    folder = tables_dir("sf0.01")
    scored = model_jobs.click_propensity_model(spark, folder)
    shown = tables(spark, folder).ad_log().where("requestmode IN (2, 3) AND iseffective = 1")
    assert scored.count() == shown.where(is_held_out()).count()
    bounds = scored.agg(F.min("p_click"), F.max("p_click")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_identity_components_match_union_find_at_larger_scale(spark):
    folder = tables_dir("sf0.1")
    ids = [r.user_ids for r in profile_jobs.event_user_ids(spark, folder).collect()]
    vertices = {i for row in ids for i in row}
    expected = _union_find([(row[0], other) for row in ids for other in row[1:]], vertices)
    got = {r.id: r.person_id for r in profile_jobs.identity_components(spark, folder).collect()}
    assert got == expected


def test_friend_circles_match_union_find_at_larger_scale(spark):
    folder = tables_dir("sf0.1")
    groups = [r.members for r in graph_jobs.group_members(spark, folder).collect()]
    names = {n for g in groups for n in g}
    label = _union_find([(g[0], n) for g in groups for n in g], names)
    circles = {}
    for n, c in label.items():
        circles.setdefault(c, []).append(n)
    expected = {c: ",".join(sorted(m)) for c, m in circles.items()}
    got = {r.component: r.members for r in graph_jobs.friend_circles(spark, folder).collect()}
    assert got == expected
