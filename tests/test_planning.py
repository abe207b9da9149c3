"""Media plans and lookalike audiences equal plain versions over the same rows."""

from __future__ import annotations

from random import Random

import pytest

from adlens.operators.profiles import lookalike_audience
from adlens.operators.reports import media_plan


@pytest.mark.parametrize("apps", [3, 50])
def test_media_plan_takes_what_adds_most(spark, apps):
    random = Random(apps)
    # Apps and devices made up for the test; "copy" reaches just what "app0" does.
    rows = [(f"app{i}", f"d{random.randrange(60)}") for i in range(12) for _ in range(30 - 2 * i)]
    rows += [("copy", d) for a, d in rows if a == "app0"] + rows[:9]
    reach = {}
    for app, device in rows:
        reach.setdefault(app, set()).add(device)
    want, seen = [], set()
    for step in range(1, apps + 1):
        app = min(reach, key=lambda a: (-len(reach[a] - seen), a))
        new = reach[app] - seen
        if not new:
            break
        seen |= new
        want.append((step, app, len(reach[app]), len(new), len(seen)))
    got = media_plan(spark.createDataFrame(rows, "appname string, user_id string"), apps).collect()
    assert sorted(tuple(r) for r in got) == want


def test_media_plan_without_rows(spark):
    assert media_plan(spark.createDataFrame([], "appname string, user_id string")).count() == 0


def test_lookalikes_are_scored_by_mean_lift(spark):
    # People made up for the test: "a" and "b" carry the target tag.
    tags = {"a": "tx", "b": "txy", "c": "xy", "d": "yz", "e": "z"}
    rows = [(p, "tag", t, 3) for p, own in tags.items() for t in own] + [(p, "id", p, 0) for p in [*tags, "f"]]
    persons = spark.createDataFrame(rows, "person_id string, kind string, tag string, weight long")
    # Of six people three carry x and three y; of the audience of two, both carry x and one y.
    want = {"c": (2, (2.0 + 1.0) / 2), "d": (2, 0.5), "e": (1, 0.0)}
    got = {r.person_id: (r.tags, pytest.approx(r.score)) for r in lookalike_audience(persons, ["t"]).collect()}
    assert got == want
    assert lookalike_audience(persons, ["nobody"]).count() == 0
