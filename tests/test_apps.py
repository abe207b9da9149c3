"""App catalogue parsing, publishing and the two app-name resolutions."""

from __future__ import annotations

from adlens.operators.apps import app_dict, app_dict_conflicts, events_with_app_names, publish_app_dict
from adlens.operators.reports import media_kpis
from tests.rows import log_df


def catalogue(spark):
    lines = [(1, "h0\th1\th2\th3\th4"), (2, "x\tOld\tx\tx\ta1"), (3, "x\tNews\tx\tx\ta1"),
             (4, "x\t\tx\tx\ta2"), (5, "too\tshort"), (6, ""), (7, "x\tNoId\tx\tx\t")]
    return spark.createDataFrame(lines, "line_no long, value string")


def test_last_line_wins_and_empties_are_kept(spark):
    d = {r.appid: r.appname for r in app_dict(catalogue(spark)).collect()}
    assert d == {"h4": "h1", "a1": "News", "a2": "", "": "NoId"}
    conflicts = app_dict_conflicts(catalogue(spark)).collect()
    assert [(r.appid, r.n_lines, r.n_names, r.winning_name) for r in conflicts] == [("a1", 2, 2, "News")]


def test_publish_upserts_without_deleting(spark):
    existing = spark.createDataFrame([("a1", "Stale"), ("zz", "Kept")], "appid string, appname string")
    out = {r.appid: r.appname for r in publish_app_dict(existing, catalogue(spark)).collect()}
    assert out == {"a1": "News", "zz": "Kept", "h4": "h1"}


def test_resolution_fallbacks(spark):
    log = log_df(spark, [dict(sessionid="1", appid="a1", appname="Mine"), dict(sessionid="2", appid="a1"),
                         dict(sessionid="3", appid="a2"), dict(sessionid="4", appid="a9"),
                         dict(sessionid="5"), dict(sessionid="6", appid="a1 ")])
    d = app_dict(catalogue(spark))
    loose = {r.sessionid: r.resolved_name for r in events_with_app_names(log, d).collect()}
    assert loose == {"1": "Mine", "2": "News", "3": "", "4": "a9", "6": "a1 "}
    store = publish_app_dict(spark.createDataFrame([], "appid string, appname string"), catalogue(spark))
    strict = {r.sessionid: r.resolved_name for r in events_with_app_names(log, store, strict=True).collect()}
    assert strict == {"1": "Mine", "2": "News", "3": None, "4": None, "6": None}
    groups = {r.appname for r in media_kpis(log, store, strict=True).collect()}
    assert groups == {"Mine", "News", None}


def test_catalogue_text_file_keeps_line_order(spark, tmp_path):
    from adlens.sources.dictionaries import read_app_dict_text
    # A catalogue export made up for the test: the same id three times, newest last.
    text = "x\tFirst\tx\tx\tz1\nshort\nx\tSecond\tx\tx\tz1\nx\tOther\tx\tx\tz2\nx\tThird\tx\tx\tz1\n"
    (tmp_path / "catalogue.txt").write_text(text, encoding="utf-8")
    got = {r.appid: r.appname for r in app_dict(read_app_dict_text(spark, str(tmp_path / "catalogue.txt"))).collect()}
    assert got == {"z1": "Third", "z2": "Other"}
