"""Estimates within their error bounds, and model quality on held-out rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from adlens.operators.identity import with_primary_id
from adlens.operators.models import area_under_roc, is_held_out
from adlens.plans import log_jobs, model_jobs, profile_jobs
from adlens.plans.common import tables
from tests.conftest import tables_dir


def test_area_reach_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    est = {(r.provincename, r.cityname): r.devices for r in profile_jobs.approx_area_reach(spark, folder).collect()}
    log = with_primary_id(tables(spark, folder).ad_log())
    truth = {(r.provincename, r.cityname): r.n for r in
             log.groupBy("provincename", "cityname").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(truth)
    assert all(abs(est[k] - truth[k]) <= max(1, math.ceil(0.05 * truth[k])) for k in truth)


def test_winprice_quantiles_are_ranked_values(spark):
    folder = tables_dir("sf0.01")
    got = {r.appid: r for r in log_jobs.approx_winprice_quantiles(spark, folder).collect()}
    won = (tables(spark, folder).ad_log()
           .where("iseffective = 1 AND isbilling = 1 AND iswin = 1 AND appid IS NOT NULL AND appid <> ''")
           .groupBy("appid").agg(F.sort_array(F.collect_list("winprice")).alias("v")).collect())
    assert {r.appid for r in won} == set(got)
    for r in won:
        n = len(r.v)
        assert got[r.appid].n_won == n
        for q, value in ((0.5, got[r.appid].p50), (0.95, got[r.appid].p95)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(r.v) if x == value]
            assert any(abs(k - target) <= slack for k in ranks)


def test_win_rate_model_beats_base_rate(spark):
    folder = tables_dir("sf0.1")
    scored = model_jobs.win_rate_model(spark, folder)
    bids = tables(spark, folder).ad_log().where("isbid = 1")
    labels = bids.where(is_held_out()).select("sessionid", "iswin")
    # Repeats share a session id and their score, so pair scores with held-out rows by session.
    paired = scored.distinct().join(labels, "sessionid")
    assert scored.count() == labels.count()
    assert area_under_roc(paired, "p_win", "iswin") >= 0.70
    base = bids.where(~is_held_out()).agg(F.avg("iswin")).first()[0]
    loss = lambda p: F.avg(-(F.col("iswin") * F.log(p) + (1 - F.col("iswin")) * F.log(1 - p)))
    model_loss = paired.select(loss(F.least(F.greatest("p_win", F.lit(1e-12)), F.lit(1 - 1e-12)))).first()[0]
    base_loss = paired.select(loss(F.lit(base))).first()[0]
    assert model_loss < base_loss
