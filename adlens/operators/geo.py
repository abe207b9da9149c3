"""Coordinates to geohash cells and business-area labels.

Reverse geocoding is not called per row: the distinct in-box points form a
work list, stored geocoder answers are parsed as a table, and labels are
keyed by 8-character geohash cell into the business-area dictionary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.geohash import with_cell_centre, with_geohash
from adlens.operators.filters import filter_in_box, with_coordinates
from adlens.sources.keyed_store import upsert

# An answer is parsed as the first field of an object of our own. That object is valid
# and has just its two fields if, and only if, the answer is exactly one JSON value.
GEOCODER_SCHEMA = T.StructType([T.StructField("doc", T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("result", T.StructType([
        T.StructField("business", T.StringType()),
        T.StructField("pois", T.ArrayType(T.StructType([T.StructField("tag", T.StringType())]))),
    ])),
]))])

EARTH_RADIUS_M = 6_371_000.0

# The callback wrapper some geocoder answers arrive in.
JSONP_PREFIX = "renderReverse&&renderReverse("


def with_geo_cell(points: DataFrame) -> DataFrame:
    """Add ``geo_hash_code`` from ``lon_value`` and ``lat_value``."""
    return with_geohash(points, "lon_value", "lat_value")


def event_geo_cells(log: DataFrame) -> DataFrame:
    """In-box events with their cell."""
    return with_geo_cell(filter_in_box(log))


def geocode_worklist(log: DataFrame) -> DataFrame:
    """Distinct in-box (long, lat) pairs, compared as text."""
    return filter_in_box(log.select("long", "lat")).select("long", "lat").distinct()


def geocoder_labels(responses: DataFrame) -> DataFrame:
    """One business label per usable stored geocoder answer.

    Needs HTTP 200, a body that is JSON (after removing the JSONP wrapper)
    and status 0. The label is ``result.business`` with ',' turned into ';',
    else the distinct non-empty POI tags sorted and joined with ';'.
    """
    body = F.col("body")
    unwrapped = F.replace(body, F.lit(JSONP_PREFIX), F.lit(""))
    trimmed = F.when(body.startswith("{"), unwrapped).otherwise(
        F.expr("substring(_u, 1, length(_u) - 1)")
    )
    parsed = (responses.where((F.col("http_status") == 200) & body.isNotNull())
              .withColumn("_u", unwrapped)
              .withColumn("_whole", F.concat(F.lit('{"doc":'), trimmed, F.lit(',"closed":1}')))
              .where(F.json_object_keys("_whole") == F.array(F.lit("doc"), F.lit("closed")))
              .withColumn("_j", F.from_json("_whole", GEOCODER_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})))
    business = F.col("_j.doc.result.business")
    tags = F.filter(F.transform(F.col("_j.doc.result.pois"), lambda p: p["tag"]),
                    lambda t: t.isNotNull() & (t != ""))
    from_pois = F.array_join(F.array_sort(F.array_distinct(tags)), ";")
    label = F.when(business.isNotNull() & (business != ""), F.replace(business, F.lit(","), F.lit(";"))) \
             .otherwise(from_pois)
    return (parsed.where(F.col("_j.doc.status") == 0)
            .select("long", "lat", label.alias("business"))
            .where(F.col("business").isNotNull() & (F.col("business") != "")))


def labelled_points(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Work-list points joined to their labels, with their cell."""
    points = geocode_worklist(log).join(geocoder_labels(responses), ["long", "lat"])
    return with_geo_cell(with_coordinates(points))


def new_cell_labels(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Per cell, the greatest label of its labelled points."""
    return labelled_points(log, responses).groupBy("geo_hash_code").agg(F.max("business").alias("business"))


def build_business_dict(log: DataFrame, responses: DataFrame, existing: DataFrame) -> DataFrame:
    """The dictionary with newly labelled cells replacing or adding entries."""
    return upsert(existing.select("geo_hash_code", "business"), new_cell_labels(log, responses),
                  ["geo_hash_code"])


def business_dict_conflicts(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Cells whose labelled points disagree, with the label the dictionary build keeps."""
    pts = labelled_points(log, responses)
    return (pts.groupBy("geo_hash_code")
            .agg(F.count_distinct("long", "lat").alias("n_points"),
                 F.count_distinct("business").alias("n_labels"),
                 F.max("business").alias("chosen"))
            .where(F.col("n_labels") >= 2))


def geocode_coverage(log: DataFrame, responses: DataFrame) -> DataFrame:
    """How many work-list points have a stored answer, and how many got a label."""
    work = geocode_worklist(log)
    answered = responses.select("long", "lat").distinct().withColumn("_answered", F.lit(True))
    labelled = geocoder_labels(responses).select("long", "lat").distinct().withColumn("_labelled", F.lit(True))
    joined = work.join(answered, ["long", "lat"], "left").join(labelled, ["long", "lat"], "left")
    return joined.agg(F.count("*").alias("points"),
                      F.count_if(F.col("_answered")).alias("answered"),
                      F.count_if(F.col("_labelled")).alias("labelled"))


def event_business(log: DataFrame, business_areas: DataFrame) -> DataFrame:
    """In-box events with the dictionary entry of their exact cell (NULL when none)."""
    cells = event_geo_cells(log)
    return cells.join(business_areas.select("geo_hash_code", "business"), "geo_hash_code", "left")


def business_labels(business: str = "business"):
    """Distinct non-empty labels of a ';'-joined business entry."""
    return F.array_distinct(F.filter(F.split(F.col(business), ";", -1), lambda s: s != ""))


def nearest_business_areas(log: DataFrame, business_areas: DataFrame, reach_m: float = 500.0) -> DataFrame:
    """Per work-list point the nearest business area within ``reach_m`` metres, ties to the least code.

    Points and areas meet in bins of latitude bands about one reach high; in
    each band bins are as wide as the reach spans in longitude at most. A point
    lies in one bin, and an area is copied to every bin that its reach touches,
    so the join is one on equal keys and misses no pair.
    """
    angle = max(reach_m, 1.0) / EARTH_RADIUS_M * (1 + 1e-6)
    height = math.degrees(angle)
    # Farthest latitude from the equator that a pair in the band can have, and how far in longitude it can reach.
    edge = F.least(F.greatest(F.abs(F.col("_band")), F.abs(F.col("_band") + 1)) * height + height, F.lit(90.0))
    ratio = F.lit(math.sin(min(angle, math.pi) / 2)) / F.greatest(F.cos(F.radians(edge)), F.lit(1e-12))
    width = F.degrees(2 * F.asin(F.least(ratio, F.lit(1.0)))) * (1 + 1e-6)

    points = with_coordinates(geocode_worklist(log)).withColumn("_band", F.floor(F.col("lat_value") / height)) \
        .withColumn("_bin", F.floor(F.col("lon_value") / width))
    areas = with_cell_centre(business_areas.select("geo_hash_code", "business"), "geo_hash_code", "_lon", "_lat")
    row = F.floor(F.col("_lat") / height)
    copies = (areas.withColumn("_band", F.explode(F.sequence(row - 1, row + 1))).withColumn("_width", width)
              # Longitudes meet at 180 degrees, so an area also stands one turn to the east and west.
              .withColumn("_at", F.explode(F.array(*[F.col("_lon") + turn for turn in (-360, 0, 360)])))
              .where((F.col("_at") + F.col("_width") >= -180) & (F.col("_at") - F.col("_width") <= 180))
              .withColumn("_bin", F.explode(F.sequence(F.floor((F.col("_at") - F.col("_width")) / F.col("_width")),
                                                       F.floor((F.col("_at") + F.col("_width")) / F.col("_width"))))))
    lat, other = F.radians("lat_value"), F.radians("_lat")
    half = F.pow(F.sin((lat - other) / 2), 2) + F.cos(lat) * F.cos(other) * F.pow(
        F.sin(F.radians(F.col("lon_value") - F.col("_lon")) / 2), 2)
    distance = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    near = points.join(copies, ["_band", "_bin"]).withColumn("distance_m", distance).where(
        F.col("distance_m") <= reach_m)
    best = near.groupBy("long", "lat").agg(F.min(F.struct("distance_m", "geo_hash_code", "business")).alias("_near"))
    return best.select("long", "lat", "_near.geo_hash_code", "_near.business", "_near.distance_m")
