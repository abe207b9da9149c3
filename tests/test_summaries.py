"""Stored summaries answer within their error, and listed profile changes lead from one version to the other."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from adlens.operators import summaries
from adlens.operators.apps import events_with_app_names
from adlens.operators.changes import apply_changes, profile_changes
from adlens.operators.identity import with_primary_id
from adlens.operators.reports import request_day
from adlens.plans import profile_jobs
from adlens.plans.common import app_dictionary, tables
from tests.conftest import normalise, tables_dir
from tests.rows import log_df

PROFILE = "person_id string, kind string, tag string, weight long"


def _close(estimate, exact, of=None):
    return abs(estimate - exact) <= max(1, 0.05 * (exact if of is None else of))


def test_reach_of_every_period_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    t = tables(spark, folder)
    seen = events_with_app_names(with_primary_id(t.ad_log()), app_dictionary(t)).select(
        request_day().alias("day"), F.col("resolved_name").alias("app"), "user_id").distinct().collect()
    want = {}
    days = [f"2026-11-0{d}" for d in range(1, 8)]
    for first, last in [(a, b) for a in days for b in days if a <= b]:
        for r in seen:
            if first <= r.day <= last:
                want.setdefault((first, last, r.app), set()).add(r.user_id)
    got = {tuple(r)[:3]: r.devices for r in profile_jobs.reach_for_any_period(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(_close(got[k], len(want[k])) for k in want)


def test_added_days_merge_with_stored_ones(spark, tmp_path):
    no_names = spark.createDataFrame([], "appid string, appname string")
    # Devices made up for the test; the second file repeats half of the first and adds a late event.
    day = lambda date, devices: [dict(sessionid="s", appid="A", mac=f"m{d}", requestdate=date) for d in devices]
    path = str(tmp_path / "reach")
    for rows in (day("2026-11-01", range(60)), day("2026-11-02", range(30, 80)) + day("2026-11-01", [99])):
        summaries.daily_reach(log_df(spark, rows), no_names).write.mode("append").parquet(path)
    periods = [("2026-11-01", "2026-11-01"), ("2026-11-01", "2026-11-02"), ("2026-11-03", "2026-11-04")]
    got = {(r.first_day, r.last_day): r.devices
           for r in summaries.reach_between(spark.read.parquet(path), periods).collect()}
    assert got == {periods[0]: 61, periods[1]: 81}


def test_overlap_of_audiences_within_five_percent(spark):
    folder = tables_dir("sf0.1")
    carried = {}
    for r in profile_jobs.device_profiles(spark, folder).where("tag rlike '^(LC|D000[123])'").collect():
        carried.setdefault(r.tag, set()).add(r.user_id)
    got = {(r.tag_a, r.tag_b): r for r in profile_jobs.audience_overlap(spark, folder).collect()}
    assert set(got) == set(combinations(sorted(carried), 2))
    for (a, b), r in got.items():
        one, other = carried[a], carried[b]
        either = len(one | other)
        assert _close(r.both, len(one & other), either)
        assert _close(r.only_a, len(one - other), either) and _close(r.only_b, len(other - one), either)


def test_overlap_of_large_audiences(spark):
    # 200,000 made-up devices, more than a sketch holds exactly.
    tags = spark.range(200_000).select(F.col("id").cast("string").alias("user_id"), F.explode(F.array_compact(F.array(
        F.when(F.col("id") < 120_000, "a"), F.when(F.col("id") >= 100_000, "b"), F.when(F.col("id") == 7, "c")))).alias("tag"))
    got = {(r.tag_a, r.tag_b): tuple(r)[2:]
           for r in summaries.audience_overlap(summaries.tag_audiences(tags), ["b", "a", "a", "c", "none"]).collect()}
    want = {("a", "b"): (20_000, 100_000, 80_000), ("a", "c"): (1, 119_999, 0), ("b", "c"): (0, 100_000, 1)}
    assert set(got) == set(want)
    assert all(abs(g - w) <= 5_000 for pair in want for g, w in zip(got[pair], want[pair]))


@pytest.mark.parametrize("swapped", [False, True])
def test_changes_lead_from_one_version_to_the_other(spark, swapped):
    # People made up for the test: "q" is merged into "p".
    old = [("p", "id", "p", 0), ("p", "tag", "x", 2), ("p", "tag", "y", 1), ("q", "id", "q", 0), ("q", "tag", "x", 3),
           (None, "tag", "x", 1)]
    new = [("p", "id", "p", 0), ("p", "id", "q", 0), ("p", "tag", "x", 5), ("p", "tag", "y", 1), (None, "tag", "x", 1)]
    want = {("p", "id", "q", None, 0), ("p", "tag", "x", 2, 5), ("q", "id", "q", 0, None), ("q", "tag", "x", 3, None)}
    if swapped:
        old, new, want = new, old, {(*key, b, a) for *key, a, b in want}
    old, new = spark.createDataFrame(old, PROFILE), spark.createDataFrame(new, PROFILE)
    changes = profile_changes(old, new)
    assert {tuple(r) for r in changes.collect()} == want
    assert normalise(apply_changes(old, changes).collect()) == normalise(new.collect())
    assert profile_changes(old, old).count() == 0
