"""Audience profiles per device and per person, and their text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.dictionaries import sent_if_small
from adlens.operators.identity import with_primary_id
from adlens.operators.lists import ordered_join
from adlens.operators.tags import Tagger, apply_taggers, event_tags
from adlens.session import checkpoint_root

TOP_SALT_BUCKETS = 64


def device_profiles(log: DataFrame, app_dictionary: DataFrame, stopwords: DataFrame,
                    business_areas: DataFrame, taggers: list[Tagger] | None = None,
                    heavy_device: int = 1_000_000) -> DataFrame:
    """``(user_id, tag, weight)``: tag occurrences summed per primary user id.

    Tags of the custom rules ``taggers`` are added at their own weights.

    The tags of a device are brought together in one partition, where they
    can be summed and joined with its person without another shuffle. A
    placeholder id with more than ``heavy_device`` events is spread by tag.
    """
    dictionaries = [sent_if_small(d) for d in (app_dictionary, stopwords, business_areas)]

    def tag_weights(events: DataFrame) -> DataFrame:
        tags = event_tags(events, *dictionaries, key=["user_id"])
        tags = tags.withColumn("weight", F.lit(1).cast("long"))
        extra = apply_taggers(events, ["user_id"], taggers or [])
        return tags if extra is None else tags.unionByName(extra)

    def summed(tags: DataFrame) -> DataFrame:
        return tags.groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))

    checkpoint_root(log.sparkSession)
    identified = with_primary_id(log)
    heavy = identified.groupBy("user_id").count().where(F.col("count") > heavy_device).select("user_id").checkpoint()
    if heavy.isEmpty():
        return summed(tag_weights(identified).repartition("user_id"))
    few = F.broadcast(heavy)   # each has many events, so there are few of them
    return summed(tag_weights(identified.join(few, "user_id", "left_anti")).repartition("user_id")).unionByName(
        summed(tag_weights(identified.join(few, "user_id", "left_semi"))))


def person_profiles(components: DataFrame, devices: DataFrame) -> DataFrame:
    """``(person_id, kind, tag, weight)``: a person's ids at weight 0 and its summed tags.

    Each event counts once, through its primary id, because device profiles
    are keyed by primary id and every id belongs to exactly one person.
    """
    id_rows = components.select("person_id", F.lit("id").alias("kind"), F.col("id").alias("tag"),
                                F.lit(0).cast("long").alias("weight"))
    tag_rows = (devices.join(components.withColumnRenamed("id", "user_id"), "user_id")
                .groupBy("person_id", "tag").agg(F.sum("weight").alias("weight"))
                .select("person_id", F.lit("tag").alias("kind"), "tag", "weight"))
    return id_rows.unionByName(tag_rows)


def profile_lines(rows: DataFrame, key: str, sort_by, entry, chunk=None) -> DataFrame:
    """One text line per key: the key, a tab, then its entries sorted by ``sort_by`` and joined by ','.

    Entries are joined in ordered chunks (see ``ordered_join``), so a merged
    person with a large share of all ids is never sorted in a single task.
    """
    joined = ordered_join(rows, key, sort_by, entry, ",", "_e", chunk)
    return joined.select(F.concat(F.col(key), F.lit("\t"), F.col("_e")).alias("value"))


def device_profile_lines(devices: DataFrame) -> DataFrame:
    """``user_id<TAB>tag:weight,...`` sorted by tag.

    Nothing is shuffled if the tags of a device share a partition, as they do in ``device_profiles``.
    """
    entry = F.concat(F.col("tag"), F.lit(":"), F.col("weight").cast("string"))
    return profile_lines(devices, "user_id", F.col("tag"), entry, chunk=F.substring("tag", 1, 2))


def person_profile_lines(persons: DataFrame) -> DataFrame:
    """``person_id<TAB>name:weight,...`` with ids and tags together, sorted by entry text."""
    entry = F.concat(F.col("tag"), F.lit(":"), F.col("weight").cast("string"))
    return profile_lines(persons, "person_id", entry, entry)


def tag_reach(devices: DataFrame) -> DataFrame:
    """Per tag, how many devices carry it (one row each) and its total weight."""
    return devices.groupBy("tag").agg(F.count("*").alias("devices"),
                                      F.sum("weight").alias("weight"))


def tag_reach_by_day(log: DataFrame, app_dictionary: DataFrame, stopwords: DataFrame,
                     business_areas: DataFrame) -> DataFrame:
    """Per request day and tag: devices carrying it that day and its weight, to follow audiences over time.

    Tags are counted per (user id, day) first, so the distinct-device count
    only meets one row per device and day.
    """
    from adlens.operators.reports import request_day
    identified = with_primary_id(log).withColumn("day", request_day())
    tags = event_tags(identified, app_dictionary, stopwords, business_areas, key=["user_id", "day"])
    per_device = tags.groupBy("day", "tag", "user_id").agg(F.count("*").alias("n"))
    return per_device.groupBy("day", "tag").agg(F.count("*").alias("devices"), F.sum("n").alias("weight"))


def person_tag_reach(persons: DataFrame) -> DataFrame:
    """Per tag, how many people carry it (one row each) and its total weight."""
    tags = persons.where(F.col("kind") == "tag")
    return tags.groupBy("tag").agg(F.count("*").alias("persons"),
                                   F.sum("weight").alias("weight"))


def top_tags_per_person(persons: DataFrame, k: int = 5) -> DataFrame:
    """Each person's ``k`` heaviest tags, ties by tag text.

    A merged person can carry a large share of all tags, so candidates are
    first cut to ``k`` per (person, tag bucket) in parallel, then ranked per
    person over at most ``k`` times the bucket count rows. The result is exact.
    """
    tags = persons.where(F.col("kind") == "tag").select("person_id", "tag", "weight")
    order = [F.col("weight").desc(), F.col("tag").asc()]
    salted = tags.withColumn("_b", F.pmod(F.xxhash64("tag"), F.lit(TOP_SALT_BUCKETS)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("person_id", "_b").orderBy(*order)))
    cands = local.where(F.col("_r") <= k).drop("_r", "_b")
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy("person_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("person_id", F.col("rank").cast("int"), "tag", "weight")


def audience_segment(persons: DataFrame, tags: list[str]) -> DataFrame:
    """People carrying every listed tag with weight at least 1, and their summed weight over them."""
    wanted = sorted(set(tags))
    rows = persons.where((F.col("kind") == "tag") & F.col("tag").isin(wanted) & (F.col("weight") >= 1))
    return (rows.groupBy("person_id")
            .agg(F.count("*").alias("_n"), F.sum("weight").alias("weight"))
            .where(F.col("_n") == len(wanted)).select("person_id", "weight"))


def audience_tag_lift(persons: DataFrame, tags: list[str]) -> DataFrame:
    """Per tag of the people selected by ``tags``: how many of them and of all people carry it, and the lift.

    ``persons`` is a stored profile table. No rows when nobody is selected.
    """
    checkpoint_root(persons.sparkSession)
    selected = audience_segment(persons, tags).select("person_id", F.lit(1).alias("_in")).checkpoint()
    chosen, people = selected.count(), persons.select("person_id").distinct().count()
    # Profiles have one row per person and tag, so rows count people.
    counts = (persons.where(F.col("kind") == "tag").join(selected, "person_id", "left")
              .groupBy("tag").agg(F.count("_in").alias("audience"), F.count("*").alias("everyone")))
    share = F.col("everyone") / F.lit(max(people, 1))
    return counts.where("audience > 0").select(
        "tag", "audience", "everyone", (F.col("audience") / F.lit(max(chosen, 1)) / share).alias("lift"))


def lookalike_audience(persons: DataFrame, tags: list[str]) -> DataFrame:
    """Everyone outside the audience selected by ``tags``, scored by the mean lift of their tags.

    ``persons`` is a stored profile table. A tag that nobody of the audience
    carries has lift 0. No rows when nobody is selected.
    """
    # Stored, so that the people who carry a very common tag can be split over tasks.
    lifts = audience_tag_lift(persons, tags).select("tag", "lift").checkpoint()
    others = persons.where(F.col("kind") == "tag").join(
        audience_segment(persons, tags).select("person_id"), "person_id", "left_anti")
    if lifts.isEmpty():
        others = others.where(F.lit(False))
    return others.join(lifts, "tag", "left").groupBy("person_id").agg(
        F.count("*").alias("tags"), F.avg(F.coalesce("lift", F.lit(0.0))).alias("score"))
