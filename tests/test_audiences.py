"""Custom tags in profiles, the nightly audience batch, tag lift and nearest business areas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions.geohash import with_cell_centre, with_geohash
from adlens.operators.geo import geocode_worklist, nearest_business_areas
from adlens.operators.profiles import audience_tag_lift, device_profiles
from adlens.operators.tags import advertiser_tags
from adlens.plans import profile_jobs
from adlens.schema import AD_LOG_SCHEMA
from tests.conftest import tables_dir
from tests.rows import log_df, raw_line


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small tables folder: two devices in the log, linked by a row among the new lines."""
    root = tmp_path_factory.mktemp("tables")

    def save(df, name):
        df.write.parquet(str(root / f"{name}.parquet"))

    # Identifiers made up for the test.
    save(log_df(spark, [dict(imei="1", requestmode=2, advertisersid=4), dict(imei="1", requestmode=3, advertisersid=4),
                        dict(mac="m", requestmode=1, advertisersid=4), dict(mac="m", requestmode=3, advertisersid=0)]), "ad_log")
    save(spark.createDataFrame([(raw_line(imei="1", mac="m", mediatype=1),), ("short,line",)], "value string"), "log_lines")
    save(spark.createDataFrame([], "line_no long, value string"), "app_dict_lines")
    save(spark.createDataFrame([], "value string"), "stopword_lines")
    save(spark.createDataFrame([], "geo_hash_code string, business string"), "business_areas")
    return str(root)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_custom_tags_add_their_weights(spark, folder):
    plain, custom = (rows(profile_jobs.custom_tag_profiles(spark, folder, t)) for t in ([], None))
    assert plain == rows(profile_jobs.person_profiles(spark, folder))
    assert set(custom) - set(plain) == {("IM:1", "tag", "AV4", 6)}


def test_custom_tag_named_like_a_built_in_one_adds_to_it(spark):
    log = log_df(spark, [dict(imei="1", client=1)])

    def android(df, key):
        return df.select(*key, F.lit("D00010001").alias("tag"), F.lit(4).alias("weight"))

    none = [spark.createDataFrame([], s) for s in ("appid string, appname string", "word string",
                                                   "geo_hash_code string, business string")]
    got = {r.tag: r.weight for r in device_profiles(log, *none, taggers=[android, advertiser_tags]).collect()}
    assert got["D00010001"] == 5 and "AV0" not in got


def test_new_lines_merge_people_and_a_rerun_counts_them_once(spark, folder, tmp_path):
    paths = dict(log_path=str(tmp_path / "log"), profiles_path=str(tmp_path / "profiles"),
                 export_path=str(tmp_path / "lines"), replace=True)
    first = rows(profile_jobs.nightly_profiles(spark, folder, **paths))
    assert {(p, t) for p, kind, t, _ in first if kind == "id"} == {("IM:1", "IM:1"), ("IM:1", "MC:m")}
    assert ("IM:1", "tag", "D00010004", 5) in first
    assert rows(profile_jobs.nightly_profiles(spark, folder, **paths)) == first
    assert spark.read.schema(AD_LOG_SCHEMA).parquet(paths["log_path"]).count() == 1
    assert spark.read.text(paths["export_path"]).count() == 1
    # Another night's events join those before.
    later = rows(profile_jobs.nightly_profiles(spark, folder, night="next", **paths))
    assert ("IM:1", "tag", "D00010004", 6) in later


def test_tag_lift(spark):
    persons = spark.createDataFrame(
        [(p, "id", p, 0) for p in "abcd"] + [("a", "tag", "x", 9), ("a", "tag", "y", 1), ("b", "tag", "x", 1),
                                             ("c", "tag", "y", 2), ("c", "tag", "z", 1)],
        "person_id string, kind string, tag string, weight long")
    assert rows(audience_tag_lift(persons, ["x"])) == [("x", 2, 2, 2.0), ("y", 1, 2, 1.0)]
    assert rows(audience_tag_lift(persons, ["x", "z"])) == []
    assert rows(audience_tag_lift(persons.limit(0), ["x"])) == []


def metres(lon, lat, other_lon, other_lat):
    a, b = ([math.cos(math.radians(y)) * math.cos(math.radians(x)), math.cos(math.radians(y)) * math.sin(math.radians(x)),
             math.sin(math.radians(y))] for x, y in ((lon, lat), (other_lon, other_lat)))
    return 6_371_000 * 2 * math.asin(min(1, math.dist(a, b) / 2))


@pytest.mark.parametrize("reach", [0.0, 500.0, 40_000.0, 9_000_000.0])
def test_nearest_area_equals_a_search_of_all_areas(spark, reach):
    log = spark.read.parquet(tables_dir("sf0.001") + "/ad_log.parquet")
    listed = spark.read.parquet(tables_dir("sf0.001") + "/business_areas.parquet")
    far = spark.createDataFrame([("80000000", "far west"), ("ZZZZZZZZ", "no code"), ("short", "no code"), ("xbpbpbpb", "far east")],
                                "geo_hash_code string, business string")
    areas = listed.unionByName(far)
    centres = [(r.geo_hash_code, r.lon, r.lat) for r in with_cell_centre(areas, "geo_hash_code", "lon", "lat").collect()]
    assert len(centres) == areas.count() - 2
    want = {}
    for r in geocode_worklist(log).collect():
        distance, code = min((metres(float(r.long), float(r.lat), lon, lat), code) for code, lon, lat in centres)
        if distance <= reach:
            want[r.long, r.lat] = distance
    got = {(r.long, r.lat): r.distance_m for r in nearest_business_areas(log, areas, reach).collect()}
    assert got.keys() == want.keys() and (reach < 40_000 or got)
    assert all(abs(got[k] - want[k]) < 0.01 for k in want)


def test_cell_centre_lies_in_its_cell(spark):
    areas = spark.read.parquet(tables_dir("sf0.001") + "/business_areas.parquet").select("geo_hash_code")
    again = with_geohash(with_cell_centre(areas, "geo_hash_code", "lon", "lat"), "lon", "lat", "again")
    assert again.count() == areas.count() and again.where("again <> geo_hash_code").count() == 0
