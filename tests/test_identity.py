"""Identifier priority, identity components and person profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.operators import identity
from adlens.operators.dictionaries import sent_if_small
from adlens.operators.identity import identity_components, identity_edges, with_all_ids, with_primary_id
from adlens.operators.profiles import device_profiles, person_profiles
from tests.rows import log_df
from tests.test_plans import plan


def rows(spark):
    # Device identifiers made up for the test.
    return log_df(spark, [
        dict(sessionid="r1", imei="1", idfa="a", keywords="xxx"),
        dict(sessionid="r2", idfa="a", mac="m", keywords="xxx"),
        dict(sessionid="r3", mac="m", keywords="xxx"),
        dict(sessionid="r4", imei="Aa", keywords="xxx"),
        dict(sessionid="r5", imei="BB", keywords="xxx"),
        dict(sessionid="r6", keywords="xxx"),
        dict(sessionid="r7", openudidsha1=" ", androididmd5="q", keywords="xxx"),
    ])


def test_primary_and_all_ids(spark):
    prim = {r.sessionid: r.user_id for r in with_primary_id(rows(spark)).collect()}
    assert prim == {"r1": "IM:1", "r2": "ID:a", "r3": "MC:m", "r4": "IM:Aa", "r5": "IM:BB", "r7": "ADM:q"}
    ids = {r.sessionid: r.user_ids for r in with_all_ids(rows(spark)).collect()}
    assert ids["r1"] == ["IM:1", "ID:a"] and ids["r7"] == ["ADM:q", "OUS: "]


def test_components_label_with_least_id(spark):
    comp = {r.id: r.person_id for r in identity_components(rows(spark)).collect()}
    assert comp["IM:1"] == comp["ID:a"] == comp["MC:m"] == "ID:a"
    # Ids whose 32-bit string hashes collide stay apart.
    assert comp["IM:Aa"] == "IM:Aa" and comp["IM:BB"] == "IM:BB"
    edges = {(r.src, r.dst) for r in identity_edges(rows(spark)).collect()}
    assert edges == {("IM:1", "ID:a"), ("ID:a", "MC:m"), ("ADM:q", "OUS: ")}


@pytest.mark.parametrize("clashes", [0, 1, 3])
def test_ids_are_linked_by_numbers_that_no_two_share(spark, monkeypatch, clashes):
    linked, number = [], identity._number
    components = identity.connected_components
    monkeypatch.setattr(identity, "connected_components",
                        lambda ids, *rest, **kw: linked.append(dict(ids.dtypes)["id"]) or components(ids, *rest, **kw))
    monkeypatch.setattr(identity, "_number",
                        lambda text, seed: F.length(text).cast("long") if seed < clashes else number(text, seed))
    comp = {r.id: r.person_id for r in identity_components(rows(spark)).collect()}
    assert comp == {"IM:1": "ID:a", "ID:a": "ID:a", "MC:m": "ID:a", "IM:Aa": "IM:Aa", "IM:BB": "IM:BB",
                    "ADM:q": "ADM:q", "OUS: ": "ADM:q"}
    assert linked == ["string" if clashes == identity.NUMBERINGS else "bigint"]


def test_person_profiles_count_each_event_once(spark):
    empty_app = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    biz = spark.createDataFrame([], "geo_hash_code string, business string")
    log = rows(spark)
    devices = device_profiles(log, empty_app, stop, biz)
    persons = person_profiles(identity_components(log), devices)
    kx = {(r.person_id, r.weight) for r in persons.where("kind = 'tag' AND tag = 'Kxxx'").collect()}
    assert kx == {("ID:a", 3), ("IM:Aa", 1), ("IM:BB", 1), ("ADM:q", 1)}
    ids = {(r.person_id, r.tag, r.weight) for r in persons.where("kind = 'id'").collect()}
    assert ("ID:a", "MC:m", 0) in ids and len(ids) == 7
    total = lambda df: df.agg({"weight": "sum"}).first()[0]
    assert total(devices) == total(persons.where("kind = 'tag'"))


def test_tags_of_a_device_are_summed_in_one_partition(spark):
    # Devices made up for the test.
    log = log_df(spark, [dict(imei=str(n % 5), client=n % 3, provincename=f"p{n % 7}", keywords="aaa|bbb") for n in range(60)])
    dictionaries = [spark.createDataFrame([], schema) for schema in
                    ("appid string, appname string", "word string", "geo_hash_code string, business string")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        devices = device_profiles(log, *dictionaries)
        places = devices.select("user_id", F.spark_partition_id().alias("place")).distinct().collect()
        assert len(places) == len({r.user_id for r in places}) == 5
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Devices with very many events are spread, with the same result.
    spread = device_profiles(log.unionByName(log.where("imei = '1'")), *dictionaries, heavy_device=12)
    expected = {(r.user_id, r.tag, r.weight * (2 if r.user_id == "IM:1" else 1)) for r in devices.collect()}
    assert {tuple(r) for r in spread.collect()} == expected and spread.count() == len(expected)


def test_small_dictionaries_cause_no_shuffle_of_the_log(spark):
    # Entries made up for the test.
    log = log_df(spark, [dict(imei="1", appid="a", keywords="aaa|bbb")])
    dictionaries = [spark.createDataFrame([("a", "Chess")], "appid string, appname string").distinct(),
                    spark.createDataFrame([("bbb",)], "word string"),
                    spark.createDataFrame([("wx4g0ec1", "Park")], "geo_hash_code string, business string")]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as if their sizes were not known
    try:
        devices = device_profiles(log, *dictionaries)
        assert "SortMergeJoin" not in plan(devices)
        assert {"APPChess", "Kaaa"} == {r.tag for r in devices.collect() if r.tag[0] in "AK"}
        assert "SortMergeJoin" in plan(log.join(sent_if_small(dictionaries[0], most_rows=0), "appid"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
