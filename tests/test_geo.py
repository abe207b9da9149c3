"""Service box, geohash cells and geocoder answer parsing."""

from __future__ import annotations

from adlens.functions.geohash import with_geohash
from adlens.operators.filters import filter_in_box
from adlens.operators.geo import build_business_dict, geocoder_labels
from tests.rows import log_df


def test_geohash_examples(spark):
    pts = [(39.983424, 116.322987, "wx4eqyzb"), (39.983425, 116.322988, "wx4eqyzb"), (3.0, 73.0, "t8ecj4hu"),
           (54.0, 136.0, "z18eny2h"), (45.0, 90.0, "y0000000"), (57.64911, 10.40744, "u4pruydq"),
           (-90.0, -180.0, "00000000"), (90.0, 180.0, "zzzzzzzz")]
    df = spark.createDataFrame([(lat, lon) for lat, lon, _ in pts], "lat double, lon double")
    got = [r.geo_hash_code for r in with_geohash(df, "lon", "lat").collect()]
    assert got == [c for _, _, c in pts]


def test_box_reads_decimals_only(spark):
    cases = [("116.3", "39.9", True), ("73", "3", True), ("136", "54", True), ("136.0001", "40", False),
             ("", "", False), ("null", "4.9E-324", False), ("x", "40", False), ("1.2e2", "4e1", True),
             ("116.3d", "39.9", False), ("0", "0", False), ("39.9", "116.3", False)]
    df = log_df(spark, [dict(sessionid=str(i), long=lo, lat=la) for i, (lo, la, _) in enumerate(cases)])
    kept = {int(r.sessionid) for r in filter_in_box(df).collect()}
    assert kept == {i for i, c in enumerate(cases) if c[2]}


def test_geocoder_answer_rules(spark):
    # Geocoder answers made up for the test, including broken ones.
    rows = [
        ("1", "1", 200, '{"status":0,"result":{"business":"North,Park","pois":[]}}', "North;Park"),
        ("2", "2", 200, 'renderReverse&&renderReverse({"status":0,"result":{"business":"North,Park"}})', "North;Park"),
        ("3", "3", 200, '{"status":0,"result":{"business":"","pois":[{"tag":"food;cafe"},{"tag":"food;cafe"},'
                        '{"tag":"food;bar"},{"tag":""}]}}', "food;bar;food;cafe"),
        ("4", "4", 500, None, None),
        ("5", "5", 200, '{"status":1,"result":{"business":"x"}}', None),
        ("6", "6", 200, '{"status":0,"result":{"business":"","pois":[]}}', None),
        ("7", "7", 200, '{"status":0,"result":{"business":"tr', None),
        ("8", "8", 200, '<html>busy</html>', None),
        ("9", "9", 429, '{"status":0,"result":{"business":"x"}}', None),
    ]
    df = spark.createDataFrame([r[:4] for r in rows], "long string, lat string, http_status int, body string")
    got = {r.long: r.business for r in geocoder_labels(df).collect()}
    assert got == {r[0]: r[4] for r in rows if r[4]}


def test_business_dict_upsert_keeps_other_cells(spark):
    log = log_df(spark, [dict(long="116.322987", lat="39.983424"), dict(long="116.322988", lat="39.983425"),
                         dict(long="120.5", lat="30.5")])
    answers = spark.createDataFrame([
        ("116.322987", "39.983424", 200, '{"status":0,"result":{"business":"A"}}'),
        ("116.322988", "39.983425", 200, '{"status":0,"result":{"business":"B"}}'),
    ], "long string, lat string, http_status int, body string")
    existing = spark.createDataFrame([("wx4eqyzb", "Old"), ("zzzzzzzz", "Keep")], "geo_hash_code string, business string")
    out = {r.geo_hash_code: r.business for r in build_business_dict(log, answers, existing).collect()}
    assert out == {"wx4eqyzb": "B", "zzzzzzzz": "Keep"}


def test_only_valid_json_answers_give_labels(spark):
    # Geocoder answers made up for the test, some deliberately malformed.
    good = '{"status":0,"result":{"business":"Old Port"}}'
    bodies = [good, good + "\n", good.replace('"', "'"), good + "}", good + good, good[:-1],
              f"renderReverse&&renderReverse({good})", good.replace("0", "NaN", 1), good[:-1] + ',"x":NaN}', good + ',"z":' + good]
    rows = spark.createDataFrame([(str(i), "1", 200, b) for i, b in enumerate(bodies)],
                                 "long string, lat string, http_status int, body string")
    assert sorted(r.long for r in geocoder_labels(rows).collect()) == ["0", "1", "6"]
