"""Identity and audience profile jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators import changes, summaries
from adlens.operators import identity as ident
from adlens.operators import profiles as ops
from adlens.operators.apps import events_with_app_names
from adlens.operators.approx import approx_reach
from adlens.operators.ingest import ingest
from adlens.operators.reports import person_kpis as person_report
from adlens.operators.tags import SIMPLE_RULES, Tagger, advertiser_tags, event_tags, tag_rows
from adlens.plans.common import app_dictionary, stopwords, tables
from adlens.schema import AD_LOG_SCHEMA
from adlens.session import work_path
from adlens.sources.exports import write_lines
from adlens.sources.keyed_store import store_new_version
from adlens.sources.logs import write_log

IDENTITY_COLUMNS = ["sessionid", "requestmode", "processnode", "imei", "mac", "idfa", "openudid", "androidid",
                    "imeimd5", "macmd5", "idfasha1", "androididsha1"]

DEFAULT_SEGMENT = ["D00010001", "D00020001"]


def events_with_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events carrying at least one device identifier: the input of every profile."""
    log = tables(spark, tables_dir).ad_log()
    return ident.with_primary_id(log).select(*IDENTITY_COLUMNS)


def event_primary_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each identified event's primary user id (first present identifier, prefixed)."""
    return ident.with_primary_id(tables(spark, tables_dir).ad_log()).select("sessionid", "user_id")


def event_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each identified event's prefixed identifiers in priority order."""
    return ident.with_all_ids(tables(spark, tables_dir).ad_log()).select("sessionid", "user_ids")


def _device_profiles(t, log: DataFrame | None = None, taggers: list[Tagger] | None = None) -> DataFrame:
    return ops.device_profiles(log or t.ad_log(), app_dictionary(t), stopwords(t), t.business_areas(), taggers)


def device_profiles(spark: SparkSession, tables_dir: str, export_path: str | None = None,
                    mode: str = "errorifexists", taggers: list[Tagger] | None = None) -> DataFrame:
    """Tags summed per primary user id; the profiles are stored and exported as text lines."""
    stored = work_path(spark, "device_profiles")
    # Kept on disk with each device in one partition, so that its line is joined without a shuffle.
    profiles = _device_profiles(tables(spark, tables_dir), taggers=taggers).persist(StorageLevel.DISK_ONLY)
    try:
        profiles.write.parquet(stored)
        write_lines(ops.device_profile_lines(profiles), export_path or work_path(spark, "device_profile_lines"), mode)
    finally:
        profiles.unpersist()
    return spark.read.parquet(stored)


def device_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device profiles as text lines: user id, a tab, then sorted tag:weight entries."""
    return ops.device_profile_lines(_device_profiles(tables(spark, tables_dir)))


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identity graph: each event links its primary id to each of its other ids."""
    return ident.identity_edges(tables(spark, tables_dir).ad_log())


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device identifiers resolved into people, each labelled by its least linked id."""
    return ident.identity_components(tables(spark, tables_dir).ad_log())


def person_merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person the links whose removal would split it, to review merges caused by placeholder ids."""
    return ident.merge_audit(tables(spark, tables_dir).ad_log())


def _person_profiles(spark: SparkSession, t, log: DataFrame | None = None, taggers: list[Tagger] | None = None,
                     path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Person profiles, materialised once in the shared folder (components are iterative)."""
    components = ident.identity_components(log or t.ad_log())
    persons = ops.person_profiles(components, _device_profiles(t, log, taggers))
    path = path or work_path(spark, "person_profiles")
    persons.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def person_profiles(spark: SparkSession, tables_dir: str, export_path: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Tags summed per resolved person plus the person's ids; exported as text lines."""
    persons = _person_profiles(spark, tables(spark, tables_dir))
    write_lines(ops.person_profile_lines(persons), export_path or work_path(spark, "person_profile_lines"), mode)
    return persons


def custom_tag_profiles(spark: SparkSession, tables_dir: str, taggers: list[Tagger] | None = None) -> DataFrame:
    """Person profiles that also carry tags of custom weighted rules (default: advertisers seen and clicked)."""
    return _person_profiles(spark, tables(spark, tables_dir),
                            taggers=[advertiser_tags] if taggers is None else taggers)


def nightly_profiles(spark: SparkSession, tables_dir: str, log_path: str | None = None, night: str = "latest",
                     profiles_path: str | None = None, export_path: str | None = None,
                     replace: bool = False) -> DataFrame:
    """The nightly audience batch: ingest the raw lines, then renew the person profiles over old and new events.

    Each night's events are stored whole in a folder of their own below
    ``log_path``, beside those of earlier nights. With ``replace``, a run over
    the same paths replaces its night's events, the profiles and the text
    lines, so a rerun after a stop counts no line twice and loses none.
    """
    t, mode = tables(spark, tables_dir), "overwrite" if replace else "errorifexists"
    nights = (log_path or work_path(spark, "nightly", "ad_log")).rstrip("/")
    write_log(ingest(t.log_lines()), f"{nights}/night={night}", mode)
    added = spark.read.schema(AD_LOG_SCHEMA).parquet(nights).select(AD_LOG_SCHEMA.names)
    persons = _person_profiles(spark, t, t.ad_log().unionByName(added), path=profiles_path, mode=mode)
    write_lines(ops.person_profile_lines(persons), export_path or work_path(spark, "person_profile_lines"), mode)
    return persons


def person_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person profiles as text lines: person id, a tab, then sorted id and tag entries."""
    return ops.person_profile_lines(_person_profiles(spark, tables(spark, tables_dir)))


def event_person_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each identified event with the person its primary id resolves to."""
    t = tables(spark, tables_dir)
    events = ident.with_primary_id(t.ad_log()).select("sessionid", "user_id")
    # Stored, so that the events of a placeholder id can be split over tasks in the join.
    components = ident.identity_components(t.ad_log()).withColumnRenamed("id", "user_id").checkpoint()
    return events.join(components, "user_id").select("sessionid", "user_id", "person_id")


def identity_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: distinct ids and identified events."""
    t = tables(spark, tables_dir)
    components = ident.identity_components(t.ad_log())
    ids = components.groupBy("person_id").agg(F.count("*").alias("n_ids"))
    # Events are pre-aggregated per primary id before meeting the components,
    # so a giant person costs one row per id, not one per event.
    per_user = ident.with_primary_id(t.ad_log()).groupBy("user_id").agg(F.count("*").alias("n"))
    events = (per_user.join(components.withColumnRenamed("id", "user_id"), "user_id")
              .groupBy("person_id").agg(F.sum("n").alias("n_events")))
    return ids.join(events, "person_id", "left").select(
        "person_id", "n_ids", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"))


def identifier_fanout_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 ids seen with the most other ids: likely placeholders that merge strangers."""
    fan = ident.identifier_fanout(tables(spark, tables_dir).ad_log())
    top = fan.orderBy(F.col("fanout").desc(), F.col("id").asc()).limit(k)
    # The window runs over the k rows left after the limit only.
    w = Window.orderBy(F.col("fanout").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "fanout")


def person_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine KPIs per resolved person."""
    t = tables(spark, tables_dir)
    return person_report(ident.with_primary_id(t.ad_log()), ident.identity_components(t.ad_log()))


def tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, how many devices carry it and its total weight."""
    return ops.tag_reach(_device_profiles(tables(spark, tables_dir)))


def tag_reach_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day and tag: how many devices carry it that day, and its weight."""
    t = tables(spark, tables_dir)
    return ops.tag_reach_by_day(t.ad_log(), app_dictionary(t), stopwords(t), t.business_areas())


def person_tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, how many people carry it and its total weight."""
    return ops.person_tag_reach(_person_profiles(spark, tables(spark, tables_dir)))


def top_tags_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's five heaviest tags."""
    return ops.top_tags_per_person(_person_profiles(spark, tables(spark, tables_dir)))


def audience_segment(spark: SparkSession, tables_dir: str, segment: list[str] | None = None) -> DataFrame:
    """People whose profiles carry every tag of a segment (default: Android on Wi-Fi)."""
    persons = _person_profiles(spark, tables(spark, tables_dir))
    return ops.audience_segment(persons, segment or DEFAULT_SEGMENT)


def audience_tag_lift(spark: SparkSession, tables_dir: str, segment: list[str] | None = None) -> DataFrame:
    """Which tags set the people of a segment apart from everyone else."""
    return ops.audience_tag_lift(_person_profiles(spark, tables(spark, tables_dir)), segment or DEFAULT_SEGMENT)


def lookalike_audience(spark: SparkSession, tables_dir: str, segment: list[str] | None = None) -> DataFrame:
    """Everyone outside a segment, scored by how much their tags resemble it."""
    return ops.lookalike_audience(_person_profiles(spark, tables(spark, tables_dir)), segment or DEFAULT_SEGMENT)


def approx_area_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per province and city."""
    events = ident.with_primary_id(tables(spark, tables_dir).ad_log())
    return approx_reach(events, ["provincename", "cityname"])


def approx_app_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct devices per resolved app name."""
    t = tables(spark, tables_dir)
    named = events_with_app_names(ident.with_primary_id(t.ad_log()), app_dictionary(t))
    return approx_reach(named, [F.col("resolved_name").alias("appname")])


def add_daily_reach(spark: SparkSession, tables_dir: str, summaries_path: str) -> None:
    """Add the reach summaries of a folder's log to the stored ones, which stay as they are."""
    t = tables(spark, tables_dir)
    summaries.daily_reach(t.ad_log(), app_dictionary(t)).write.mode("append").parquet(summaries_path)


def reach_for_any_period(spark: SparkSession, tables_dir: str, periods: list[tuple[str, str]] | None = None,
                         summaries_path: str | None = None) -> DataFrame:
    """Estimated devices per app in each period of days, from summaries stored per day and app.

    By default all periods of the week from 2026-11-01. To ask for more
    periods later, pass the stored summaries to ``summaries.reach_between``.
    """
    path = summaries_path or work_path(spark, "daily_reach")
    add_daily_reach(spark, tables_dir, path)
    days = [f"2026-11-{day:02}" for day in range(1, 8)]
    return summaries.reach_between(spark.read.parquet(path),
                                   periods or [(a, b) for a in days for b in days if a <= b])


def audience_overlap(spark: SparkSession, tables_dir: str, tags: list[str] | None = None,
                     audiences_path: str | None = None) -> DataFrame:
    """How many devices any two tags share, from summaries stored per tag.

    By default all tags for ad slots, operating systems, networks and
    carriers. To ask for more pairs later, pass the stored summaries to
    ``summaries.audience_overlap``.
    """
    t = tables(spark, tables_dir)
    path = audiences_path or work_path(spark, "tag_audiences")
    identified = ident.with_primary_id(t.ad_log())
    carried = event_tags(identified, app_dictionary(t), stopwords(t), t.business_areas(), key=["user_id"])
    summaries.tag_audiences(carried).write.parquet(path)
    if tags is None:
        rules = [SIMPLE_RULES[rule] for rule in ("ad_slot", "os", "network", "carrier")]
        tags = [row.tag for row in tag_rows(identified, [], rules).distinct().collect()]
    return summaries.audience_overlap(spark.read.parquet(path), tags)


def profile_changes(spark: SparkSession, tables_dir: str, old_path: str | None = None, new_path: str | None = None,
                    changes_path: str | None = None) -> DataFrame:
    """What changed between two stored versions of the person profiles; the changes are stored too.

    By default the profiles before and after the nightly batch.
    """
    old = spark.read.parquet(old_path) if old_path else _person_profiles(spark, tables(spark, tables_dir))
    new = spark.read.parquet(new_path) if new_path else nightly_profiles(spark, tables_dir)
    return store_new_version(changes.profile_changes(old, new), changes_path or work_path(spark, "profile_changes"))


JOBS = [
    "events_with_identity",
    "event_primary_ids",
    "event_user_ids",
    "device_profiles",
    "device_profile_lines",
    "identity_edges",
    "identity_components",
    "person_merge_audit",
    "person_profiles",
    "person_profile_lines",
    "custom_tag_profiles",
    "nightly_profiles",
    "event_person_ids",
    "identity_component_sizes",
    "identifier_fanout_top",
    "person_kpis",
    "tag_reach",
    "tag_reach_by_day",
    "person_tag_reach",
    "top_tags_per_person",
    "audience_segment",
    "audience_tag_lift",
    "lookalike_audience",
    "approx_area_reach",
    "approx_app_reach",
    "reach_for_any_period",
    "audience_overlap",
    "profile_changes",
]
