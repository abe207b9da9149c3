"""Identity resolution: device identifiers linked into people.

Every identified event links its primary id to each of its other ids (a star,
not all pairs, so a row adds at most 14 edges). Connected components over
those edges give each id the least id of its person. Placeholder ids such as
the all-zero MAC are ordinary ids and merge everything they touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.identifiers import all_user_ids, has_identity, primary_user_id
from adlens.operators.bridges import bridges
from adlens.operators.graph import connected_components
from adlens.session import checkpoint_root

#: Ways to number the ids that are tried before they are linked by their texts.
NUMBERINGS = 3


def with_primary_id(log: DataFrame) -> DataFrame:
    """Identified events with ``user_id``, the first present identifier, prefixed."""
    return log.where(has_identity()).withColumn("user_id", primary_user_id())


def with_all_ids(log: DataFrame) -> DataFrame:
    """Identified events with ``user_ids``, every present identifier in priority order."""
    return log.where(has_identity()).withColumn("user_ids", all_user_ids())


def star_edges(log: DataFrame) -> DataFrame:
    """Edges from each event's primary id to each of its other ids, repeats included."""
    ids = with_all_ids(log).select(F.col("user_ids")[0].alias("src"), F.col("user_ids").alias("_ids"))
    return ids.select("src", F.explode(F.slice("_ids", 2, 14)).alias("dst")).where(F.col("src") != F.col("dst"))


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct edges from each event's primary id to each of its other ids."""
    return star_edges(log).distinct()


def _number(text: Column, seed: int) -> Column:
    return F.xxhash64(text, F.lit(seed))


def _linked(texts: DataFrame, links: DataFrame, stats: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """People as ``(id, text, component)``, and the distinct edges between their ids as ``(src, dst)``.

    ``texts`` has every id as ``text``, ``links`` the texts ``src`` and ``dst``; both may repeat.
    Ids are linked by a number each, a hash of their text: a number takes a
    fraction of the room of a text in every round. No two texts may share a
    number. If two do, other numbers are tried, and then the texts themselves.
    """
    checkpoint_root(texts.sparkSession)
    for seed in range(NUMBERINGS + 1):
        number = (lambda text: _number(text, seed)) if seed < NUMBERINGS else (lambda text: text)
        ids = texts.select(number(F.col("text")).alias("id"), "text").distinct().checkpoint()
        if seed == NUMBERINGS or ids.groupBy("id").count().where("count > 1").isEmpty():
            break
    edges = links.select(number(F.col("src")).alias("src"), number(F.col("dst")).alias("dst")).distinct().checkpoint()
    return connected_components(ids, edges, stats=stats, complete=True).checkpoint(), edges


def _named(people: DataFrame) -> DataFrame:
    """``people`` with ``person_id``, the least text of each component."""
    # Stored, so that the ids of a giant person can be split over tasks in the join.
    names = people.groupBy("component").agg(F.min("text").alias("person_id")).checkpoint()
    return people.join(names, "component")


def people(ids: DataFrame, links: DataFrame, stats: dict | None = None) -> DataFrame:
    """``(id, person_id)``: each ``id`` labelled with the least id that ``links`` (src, dst) connect to it.

    Both tables may have repeated rows; every end of a link must be among the ids.
    """
    linked, _ = _linked(ids.select(F.col("id").alias("text")), links, stats)
    return _named(linked).select(F.col("text").alias("id"), "person_id")


def event_ids(log: DataFrame) -> DataFrame:
    """Every id of every identified event, repeats included."""
    return with_all_ids(log).select(F.explode("user_ids").alias("id"))


def identity_components(log: DataFrame, stats: dict | None = None) -> DataFrame:
    """``(id, person_id)``: each id labelled with the least id connected to it."""
    return people(event_ids(log), star_edges(log), stats)


def identifier_fanout(log: DataFrame) -> DataFrame:
    """Per id, the number of distinct other ids seen on a row together with it.

    Rows hold at most 15 ids, so the pairs of one row are bounded (at most 210).
    """
    ids = with_all_ids(log).select(F.array_distinct("user_ids").alias("ids"))
    pairs = (ids.select(F.explode("ids").alias("id"), "ids")
             .select("id", F.explode(F.array_remove("ids", F.col("id"))).alias("other"))
             .distinct())
    return pairs.groupBy("id").agg(F.count("*").alias("fanout"))


def merge_audit(log: DataFrame) -> DataFrame:
    """Edges that alone hold a person together, with the number of ids on either side.

    Many ids on both sides of one edge hint at strangers merged by a placeholder or a shared device.
    """
    linked, edges = _linked(event_ids(log).withColumnRenamed("id", "text"), star_edges(log))
    found = bridges(edges, linked.select("id", "component"))
    ends = _named(linked).select(F.col("id").alias("src"), F.col("text").alias("src_text"), "person_id")
    return (found.join(ends, "src").join(linked.select(F.col("id").alias("dst"), F.col("text").alias("dst_text")), "dst")
            .select("person_id", F.col("src_text").alias("src"), F.col("dst_text").alias("dst"), "src_ids", "dst_ids"))
