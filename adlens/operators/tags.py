"""Audience tags: each event becomes weighted (key, tag) rows.

Nine rules each turn an event into zero or more tags: ad slot, channel,
region, operating system, network, carrier, app, keywords and business area.
Every rule is a column expression, so all tags of an event are built in one
projection and exploded once: one scan of the log, broadcast lookups against
the fixed-size dictionaries, and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.text import split_drop_trailing, utf16_length
from adlens.operators.apps import resolve_app_name
from adlens.operators.filters import has_app, in_box, with_coordinates

KEYWORD_MIN, KEYWORD_MAX = 3, 8


def _opt(value: Column) -> Column:
    """An array holding ``value`` when it is not NULL, else empty."""
    return F.array_compact(F.array(value))


def _prefixed_if_present(prefix: str, name: str) -> Column:
    c = F.col(name)
    return F.when(c.isNotNull() & (c != F.lit("")), F.concat(F.lit(prefix), c))


def ad_slot_tag() -> Column:
    """LC03 for slot type 3, LC12 for 12; nothing for 0 or below."""
    t = F.col("adspacetype")
    return F.when(t > 0, F.format_string("LC%02d", t))


def channel_tag() -> Column:
    """CN plus the platform provider id, unless it is 0 (negatives are kept)."""
    c = F.col("adplatformproviderid")
    return F.when(c != 0, F.concat(F.lit("CN"), c.cast("string")))


def region_tags() -> Column:
    """ZP plus province and ZC plus city, each when not empty."""
    return F.array_compact(F.array(_prefixed_if_present("ZP", "provincename"),
                                   _prefixed_if_present("ZC", "cityname")))


# Operating system, network and carrier codes.
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
NETWORK_CODES = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"


def _code(value: Column, codes: dict, other: str) -> Column:
    expr = None
    for key, code in codes.items():
        expr = (F.when(value == F.lit(key), F.lit(code)) if expr is None
                else expr.when(value == F.lit(key), F.lit(code)))
    return expr.otherwise(F.lit(other))


def os_tag() -> Column:
    return _code(F.col("client"), OS_CODES, OS_OTHER)


def network_tag() -> Column:
    return _code(F.upper(F.col("networkmannername")), NETWORK_CODES, NETWORK_OTHER)


def carrier_tag() -> Column:
    return _code(F.col("ispname"), CARRIER_CODES, CARRIER_OTHER)


def app_tag() -> Column:
    """APP plus the resolved app name; needs ``resolved_name`` (see ``resolve_app_name``)."""
    return F.when(has_app(), F.concat(F.lit("APP"), F.col("resolved_name")))


def keyword_candidates() -> Column:
    """K plus each '|'-separated keyword of 3 to 8 UTF-16 units; stop words are removed later."""
    pieces = F.split(F.col("keywords"), r"\|", -1)
    kept = F.filter(pieces, lambda w: utf16_length(w).between(KEYWORD_MIN, KEYWORD_MAX))
    return F.coalesce(F.transform(kept, lambda w: F.concat(F.lit("K"), w)), F.array().cast("array<string>"))


def business_tags() -> Column:
    """BT plus each piece of the cell's business entry; needs ``business`` (NULL gives nothing)."""
    pieces = split_drop_trailing(F.col("business"), ";")
    return F.coalesce(F.transform(pieces, lambda p: F.concat(F.lit("BT"), p)), F.array().cast("array<string>"))


def with_business(log: DataFrame, business_areas: DataFrame) -> DataFrame:
    """Add ``business``: the dictionary entry of the event's cell when the event is in the box."""
    located = with_coordinates(log).withColumns({
        "lon_value": F.when(in_box(), F.col("lon_value")), "lat_value": F.when(in_box(), F.col("lat_value"))})
    located = with_geohash(located, "lon_value", "lat_value", "_cell")
    d = business_areas.select(F.col("geo_hash_code").alias("_cell"), "business")
    return located.join(d, "_cell", "left").drop("_cell", "lon_value", "lat_value")


def stop_tags(stopwords: DataFrame) -> DataFrame:
    """Keyword tags that stop words suppress: K plus each stop word."""
    return stopwords.select(F.concat(F.lit("K"), F.col("word")).alias("tag")).distinct()


def drop_stopword_tags(tags: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove keyword tags equal to K plus a stop word (exact, case-sensitive).

    Only keyword tags start with K, so one anti join on the tag is exact.
    """
    return tags.join(stop_tags(stopwords), "tag", "left_anti").select(*tags.columns)


# The simple rules: one optional tag or a short array per event, no lookups.
SIMPLE_RULES: dict[str, Callable[[], Column]] = {
    "ad_slot": lambda: _opt(ad_slot_tag()),
    "channel": lambda: _opt(channel_tag()),
    "region": region_tags,
    "os": lambda: F.array(os_tag()),
    "network": lambda: F.array(network_tag()),
    "carrier": lambda: F.array(carrier_tag()),
}


def tag_rows(log: DataFrame, key: list[str], rules: list[Callable[[], Column]]) -> DataFrame:
    """Explode the concatenated tag arrays of ``rules`` into ``(key..., tag)`` rows."""
    arrays = [r() for r in rules]
    all_tags = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    return log.select(*key, F.explode(all_tags).alias("tag"))


def simple_tags(log: DataFrame, rule: str, key: list[str] | None = None) -> DataFrame:
    """Tags of one simple rule (ad_slot, channel, region, os, network, carrier)."""
    return tag_rows(log, ["sessionid"] if key is None else key, [SIMPLE_RULES[rule]])


def app_tags(log: DataFrame, app_dictionary: DataFrame, key: list[str] | None = None) -> DataFrame:
    resolved = resolve_app_name(log, app_dictionary)
    return tag_rows(resolved, ["sessionid"] if key is None else key, [lambda: _opt(app_tag())])


def keyword_tags(log: DataFrame, stopwords: DataFrame, key: list[str] | None = None) -> DataFrame:
    return drop_stopword_tags(tag_rows(log, ["sessionid"] if key is None else key, [keyword_candidates]), stopwords)


def business_tag_rows(log: DataFrame, business_areas: DataFrame, key: list[str] | None = None) -> DataFrame:
    return tag_rows(with_business(log, business_areas), ["sessionid"] if key is None else key, [business_tags])


def event_tags(log: DataFrame, app_dictionary: DataFrame, stopwords: DataFrame, business_areas: DataFrame,
               key: list[str] | None = None) -> DataFrame:
    """All tags of every event from the nine rules, repeats kept, keyed by ``key``."""
    enriched = with_business(resolve_app_name(log, app_dictionary), business_areas)
    rules = list(SIMPLE_RULES.values()) + [lambda: _opt(app_tag()), keyword_candidates, business_tags]
    return drop_stopword_tags(tag_rows(enriched, ["sessionid"] if key is None else key, rules), stopwords)


Tagger = Callable[[DataFrame, list[str]], DataFrame]


def apply_taggers(log: DataFrame, key: list[str], taggers: list[Tagger]) -> DataFrame | None:
    """Rows ``(key..., tag, weight)`` of custom tag rules, None without any.

    A rule is a function of the log and the key columns that returns
    ``(key..., tag)`` rows, with a whole-number ``weight`` if it is not always 1.
    A rule that needs dictionary tables holds them itself.
    """
    out = None
    for tagger in taggers:
        rows = tagger(log, key)
        weight = F.col("weight") if "weight" in rows.columns else F.lit(1)
        rows = rows.where("tag is not null").select(*key, "tag", weight.cast("long").alias("weight"))
        out = rows if out is None else out.unionByName(rows)
    return out


def advertiser_tags(log: DataFrame, key: list[str]) -> DataFrame:
    """A custom rule: AV plus the advertiser, at weight 1 for an impression and 5 for a click."""
    weight = F.when(F.col("requestmode") == 2, 1).when(F.col("requestmode") == 3, 5)
    return log.where((F.col("advertisersid") != 0) & F.col("requestmode").isin(2, 3)).select(
        *key, F.concat(F.lit("AV"), F.col("advertisersid").cast("string")).alias("tag"), weight.alias("weight"))
