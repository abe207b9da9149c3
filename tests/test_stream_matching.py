"""Clicks and visits over streams: any order of arrival, and a restart between any two files, give one result."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest

from adlens.operators.visits import join_slots, visit_slots
from adlens.streaming import jobs
from tests.conftest import normalise
from tests.rows import log_df

SHOWN = "sessionid string, shown_ms long, adorderid long, adcreativeid long"
CLICKED = "sessionid string, clicked_ms long"


@pytest.mark.parametrize("seed", [1, 2])
def test_clicks_match_in_any_order_of_arrival(spark, tmp_path, seed):
    random = Random(seed)
    # Sessions made up for the test; "hot" has half of all clicks, and impressions are reported up to several times.
    session = lambda: random.choice(["hot", f"s{random.randrange(30)}"])
    shown = [(session(), random.randrange(100), random.randrange(3), random.randrange(3)) for _ in range(60)]
    clicks = [(session(), random.randrange(120)) for _ in range(300)]
    first = {}
    for name, *row in sorted(shown, reverse=True):
        first[name] = tuple(row)
    want = {(s, at, *first[s]) for s, at in clicks if s in first and at >= first[s][0]}

    folders = {"shown": (tmp_path / "shown", SHOWN), "clicks": (tmp_path / "clicks", CLICKED)}
    for path, schema in folders.values():
        spark.createDataFrame([], schema).write.parquet(str(path))
    files = [("shown", shown[i::3]) for i in range(3)] + [("clicks", clicks[i::3]) for i in range(3)]
    random.shuffle(files)
    run = lambda: jobs.run_click_attribution(spark, str(folders["shown"][0]), str(folders["clicks"][0]),
                                             str(tmp_path / "state"))
    for kind, rows in files:
        path, schema = folders[kind]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))
        out = run()
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(want) and set(got) == want
    assert normalise(run().collect()) == normalise(got)


def test_a_stopped_batch_is_repeated_without_harm(spark, tmp_path):
    from adlens.streaming.clicks import MatchedClicks, arrivals
    state = MatchedClicks(spark, str(tmp_path))
    batch = lambda shown, clicks: arrivals(spark.createDataFrame(shown, SHOWN), spark.createDataFrame(clicks, CLICKED))
    state.apply_batch(batch([("a", 50, 1, 1)], [("a", 60), ("b", 5)]), 0)
    later = batch([("a", 40, 2, 2), ("b", 9, 1, 1)], [("a", 45)])
    state.apply_batch(later, 1)
    state.apply_batch(later, 1)
    assert {tuple(r) for r in state.matched().collect()} == {("a", 60, 40, 2, 2), ("a", 45, 40, 2, 2)}


def _visits(events, pause):
    out = set()
    for device, own in groupby(sorted(events), key=lambda e: e[0]):
        run = []
        for _, at in own:
            if run and at - run[-1] > pause:
                out.add((device, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        out.add((device, run[0], run[-1], len(run)))
    return out


@pytest.mark.parametrize("pause", [1, 30])
def test_visits_equal_a_scan_in_order(spark, tmp_path, pause):
    random = Random(pause)
    text = lambda s: f"2026-11-{1 + s // 86400:02} {s // 3600 % 24:02}:{s // 60 % 60:02}:{s % 60:02}"
    # Events made up for the test: pauses of exactly the limit, a second more, and repeated events.
    events, at = [], 0
    for _ in range(400):
        at += random.choice((0, 1, pause * 30, pause * 60, pause * 60 + 1))
        events.append((random.choice("aab"), at))
    want = {("MC:" + d, text(a), text(b), n) for d, a, b, n in _visits(events, pause * 60)}
    rows = [dict(sessionid="s", mac=d, requestdate=text(s)) for d, s in events]
    rows += [dict(sessionid="s", mac="a", requestdate=""), dict(sessionid="s", requestdate=text(0))]
    log = log_df(spark, rows)
    assert {tuple(r) for r in join_slots(visit_slots(log, pause), pause).collect()} == want

    random.shuffle(rows)
    for part in range(3):
        log_df(spark, rows[part::3]).write.mode("append").parquet(str(tmp_path / "log"))
        out = jobs.run_device_visits(spark, str(tmp_path / "log"), str(tmp_path / "state"), pause)
    assert {tuple(r) for r in out.collect()} == want
