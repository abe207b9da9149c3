"""The nine tag rules on hand-made events."""

from __future__ import annotations

from collections import Counter

from adlens.operators.tags import event_tags, keyword_tags, simple_tags
from tests.rows import log_df


def dictionaries(spark):
    app = spark.createDataFrame([("a1", "News")], "appid string, appname string")
    stop = spark.createDataFrame([("spam",), ("abc ",)], "word string")
    business = spark.createDataFrame([("wx4eqyzb", "North;Park"), ("wx4eqyzc", ";A;;B;;")],
                                     "geo_hash_code string, business string")
    return app, stop, business


def test_one_event_gets_every_tag(spark):
    app, stop, business = dictionaries(spark)
    log = log_df(spark, [dict(sessionid="e", adspacetype=3, adplatformproviderid=100018, provincename="P1",
                              client=9, networkmannername="Wifi", ispname="联通", appid="a1",
                              keywords="ab|abc|abc|spam|abcdefgh|abcdefghi", lat="39.983424", long="116.322987")])
    tags = Counter(r.tag for r in event_tags(log, app, stop, business).collect())
    assert tags == Counter({"LC03": 1, "CN100018": 1, "ZPP1": 1, "D00010004": 1, "D00020001": 1,
                            "D00030002": 1, "APPNews": 1, "Kabc": 2, "Kabcdefgh": 1, "BTNorth": 1, "BTPark": 1})


def test_rule_edges(spark):
    log = log_df(spark, [dict(sessionid="a", adspacetype=12, adplatformproviderid=-1, client=2,
                              networkmannername="4g", ispname="mobile"),
                         dict(sessionid="b", adspacetype=0, adplatformproviderid=0, client=0,
                              networkmannername=None, ispname="移动", provincename="Q ", cityname="C")])
    def tags(rule):
        return sorted((r.sessionid, r.tag) for r in simple_tags(log, rule).collect())
    assert tags("ad_slot") == [("a", "LC12")]
    assert tags("channel") == [("a", "CN-1")]
    assert tags("os") == [("a", "D00010002"), ("b", "D00010004")]
    assert tags("network") == [("a", "D00020002"), ("b", "D00020005")]
    assert tags("carrier") == [("a", "D00030004"), ("b", "D00030001")]
    assert tags("region") == [("b", "ZCC"), ("b", "ZPQ ")]


def test_keyword_lengths_count_utf16_units(spark):
    _, stop, _ = dictionaries(spark)
    log = log_df(spark, [dict(sessionid="k", keywords=" abc|abc |𝄞𝄞𝄞𝄞|𝄞𝄞𝄞|好好好|||x|"),
                         dict(sessionid="n", keywords=None)])
    got = Counter(r.tag for r in keyword_tags(log, stop).collect())
    # ' abc' has 4 units; 'abc ' is a stop word; four clefs are 8 units, three are 6.
    assert got == Counter({"K abc": 1, "K𝄞𝄞𝄞𝄞": 1, "K𝄞𝄞𝄞": 1, "K好好好": 1})


def test_business_pieces_keep_inner_empties(spark):
    app, stop, business = dictionaries(spark)
    from adlens.operators.tags import business_tag_rows
    lon, lat = 116.32299, 39.98345
    log = log_df(spark, [dict(sessionid="b", long=str(lon), lat=str(lat))])
    from adlens.functions.geohash import with_geohash
    cell = with_geohash(spark.createDataFrame([(lon, lat)], "x double, y double"), "x", "y").first().geo_hash_code
    biz = spark.createDataFrame([(cell, ";A;;B;;")], "geo_hash_code string, business string")
    assert sorted(r.tag for r in business_tag_rows(log, biz).collect()) == ["BT", "BT", "BTA", "BTB"]
