"""Clicks tied to impressions: hand-made cases, and exposures numbered across partitions."""

from __future__ import annotations

from random import Random

from adlens.operators import attribution as ops
from adlens.plans.click_jobs import click_attribution
from tests.rows import log_df

IMPRESSION = ("sessionid string, shown_ms long, adorderid long, adcreativeid long, adpayment double, imei string, "
              "idfa string, mac string, androidid string, openudid string")


def shown(spark, *rows):
    # Devices made up for the test.
    return spark.createDataFrame([(s, at, 1, creative, 500.0, "", "", device, "", "") for s, at, creative, device in rows],
                                 IMPRESSION)


def clicks(spark, *rows):
    return spark.createDataFrame(list(rows), "sessionid string, clicked_ms long")


def test_clicks_follow_the_earliest_row_of_their_impression(spark, tmp_path):
    # "a" is reported again later; "b" is clicked before it was shown; "x" was never shown.
    shown(spark, ("a", 10, 7, "m"), ("a", 90, 8, "m"), ("a", 10, 7, "m"), ("b", 50, 7, "m"), ("c", 5, 9, "")).write.parquet(
        str(tmp_path / "ad_impressions.parquet"))
    clicks(spark, ("a", 10), ("a", 20), ("a", 20), ("b", 49), ("x", 1)).write.parquet(str(tmp_path / "ad_clicks.parquet"))
    out = str(tmp_path / "clicks")
    got = {tuple(r) for r in click_attribution(spark, str(tmp_path), clicks_path=out).collect()}
    assert got == {(7, 2, 1, 2, 0.5, 1.0), (9, 1, 0, 0, 0.0, 0.5)}
    stored = {(r.sessionid, r.clicked_ms, r.shown_ms, r.follows) for r in spark.read.parquet(out).collect()}
    assert stored == {("a", 10, 10, "true"), ("a", 20, 10, "true"), ("b", 49, None, "false"), ("x", 1, None, "false")}


def test_exposures_of_one_hot_device_are_numbered_over_all_partitions(spark):
    rows = [(f"s{i:04}", i // 3, 7, "hot") for i in range(3000)] + [("t", 1, 7, "m"), ("u", 0, 7, "")]
    impressions = ops.distinct_impressions(shown(spark, *rows))
    followed = ops.clicks_with_impressions(impressions, clicks(spark, ("s2999", 10**6), ("t", 1))).where("follows")
    got = {r.exposure: (r.impressions, r.clicked) for r in ops.exposure_frequency(impressions, followed).collect()}
    assert got == {1: (2, 1), 3000: (1, 1)} | {i: (1, 0) for i in range(2, 3000)}


def test_without_rows(spark):
    impressions = ops.distinct_impressions(spark.createDataFrame([], IMPRESSION))
    followed = ops.clicks_with_impressions(impressions, clicks(spark, ("a", 1))).where("follows")
    assert ops.creative_report(impressions, followed).count() == 0
    assert ops.exposure_frequency(impressions, followed).count() == 0


def test_last_touch_of_a_device_with_most_events_equals_a_scan_in_order(spark):
    random = Random(5)
    # Events made up for the test: one device holds nine tenths of them, and many share a second.
    rows = [dict(sessionid=f"s{random.randrange(2500):04}", mac="hot" if random.random() < 0.9 else f"m{i % 40}",
                 requestmode=random.choice((1, 2, 3, 3)), iseffective=int(random.random() < 0.9),
                 requestdate=f"2026-11-0{random.randrange(1, 4)}{random.choice((' ', ' ', 'T'))}0{random.randrange(10)}"
                             f":{random.randrange(60):02}:0{random.randrange(10)}") for i in range(4000)]
    rows += [dict(rows[0]), dict(sessionid="x", mac="hot", requestmode=3, iseffective=1, requestdate="2026-02-30 00:00:00"),
             dict(sessionid="y", mac="hot", requestmode=3, iseffective=1, requestdate="2026/11/09 00:00:00"),
             dict(sessionid="z", requestmode=3, iseffective=1, requestdate="2026-11-09 00:00:00")]
    events = sorted({(r["mac"], r["requestdate"].replace("/", "-"), r["requestmode"], r["sessionid"]) for r in rows
                     if r.get("mac") and r["iseffective"] and r["requestmode"] > 1
                     and "T" not in r["requestdate"] and r["sessionid"] != "x"})
    want, last = set(), {}
    for device, at, mode, session in events:
        if mode == 2:
            last[device] = (session, at)
        else:
            want.add((session, "MC:" + device, at, *last.get(device, (None, None))))
    got = [tuple(r) for r in ops.last_touch(log_df(spark, rows)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
