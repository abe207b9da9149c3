"""Streaming jobs: the reports and profiles kept current as log files land.

Each job keeps its progress and state in a checkpoint folder, so a stopped
run restarts where it left off without losing or double-counting rows.
``max_files_per_trigger`` bounds how many landed files one micro-batch
takes, so a large backlog is worked off in several batches. With
``once=True`` a job processes everything available and returns the
current result; with ``once=False`` it returns the running
``StreamingQuery`` (read the result later with the same call and ``once=True``).
Aggregations keep their running totals in Spark's state store and publish
updated rows as per-batch change sets; the current report is the newest row
per key. Every job takes a ``root`` folder for its checkpoint and tables;
the ``(spark, tables_dir)`` entry points use a fresh one and process
everything available once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import reports
from adlens.operators.ingest import ingest
from adlens.operators.profiles import person_profiles as person_profile_rows
from adlens.operators.tags import event_tags
from adlens.operators.identity import with_primary_id
from adlens.operators.visits import PAUSE_MINUTES, join_slots, visit_slots
from adlens.plans.common import app_dictionary, stopwords, tables
from adlens.plans.ingest_jobs import INGEST_COLUMNS
from adlens.schema import AD_LOG_SCHEMA
from adlens.session import table_path, work_path
from adlens.sources.keyed_store import ChangeLog
from adlens.streaming import runner
from adlens.streaming.clicks import MatchedClicks, arrivals
from adlens.streaming.identity import PersonProfileState
from adlens.streaming.sources import stream_ad_log, stream_parquet, stream_text

DEDUP_COLUMNS = ["sessionid", "requestmode", "processnode", "requestdate", "appid", "appname", "adpayment",
                 "winprice"]


def _paths(root: str) -> tuple[str, str]:
    return f"{root.rstrip('/')}/table", f"{root.rstrip('/')}/checkpoint"


_KPI_SCHEMA = ("rawReq bigint, effReq bigint, adReq bigint, rtbReq bigint, winReq bigint, adShow bigint, "
               "adClick bigint, adCost double, adPayment double")


def _aggregate_stream(spark, stream, root, keys, schema, once):
    table_root, ckpt = _paths(root)
    table = ChangeLog(spark, table_root, keys, schema)
    query = runner.changes_to_table(stream, table, ckpt, once)
    if not once:
        return query
    runner.run_to_end(query)
    return table.current()


def run_region_counts(spark: SparkSession, source: str, root: str, once: bool = True,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running events per province and city."""
    stream = reports.region_counts(stream_ad_log(spark, source, max_files_per_trigger=max_files_per_trigger))
    return _aggregate_stream(spark, stream, root, reports.REGION,
                             "provincename string, cityname string, ct bigint", once)


def run_area_kpis(spark: SparkSession, source: str, root: str, once: bool = True,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The area report (independent win rule), updated rows published as they change."""
    stream = reports.area_kpis(stream_ad_log(spark, source, max_files_per_trigger=max_files_per_trigger))
    return _aggregate_stream(spark, stream, root, reports.REGION,
                             "provincename string, cityname string, " + _KPI_SCHEMA, once)


def run_media_kpis(spark: SparkSession, source: str, root: str, app_dict: DataFrame,
                   once: bool = True,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The media report (catalogue names, exclusive win rule) against a static catalogue."""
    stream = reports.media_kpis(stream_ad_log(spark, source, max_files_per_trigger=max_files_per_trigger), app_dict)
    return _aggregate_stream(spark, stream, root, ["appname"], "appname string, " + _KPI_SCHEMA, once)


def run_daily_kpis(spark: SparkSession, source: str, root: str, once: bool = True,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day KPIs; a late event updates its own earlier day, so no watermark drops it."""
    stream = reports.daily_kpis(stream_ad_log(spark, source, max_files_per_trigger=max_files_per_trigger))
    return _aggregate_stream(spark, stream, root, ["day"], "day string, " + _KPI_SCHEMA, once)


def run_device_profiles(spark: SparkSession, source: str, root: str, app_dict: DataFrame, stop: DataFrame,
                        business_areas: DataFrame, once: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Device tag profiles summed as identified events arrive."""
    identified = with_primary_id(stream_ad_log(spark, source, max_files_per_trigger=max_files_per_trigger))
    tags = event_tags(identified, app_dict, stop, business_areas, key=["user_id"])
    stream = tags.groupBy("user_id", "tag").agg(F.count("*").alias("weight"))
    return _aggregate_stream(spark, stream, root, ["user_id", "tag"],
                             "user_id string, tag string, weight bigint", once)


def run_dedup_sessions(spark: SparkSession, source: str, root: str, once: bool = True,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each session id passes once; the seen ids live in the checkpointed state."""
    table, ckpt = _paths(root)
    stream = stream_ad_log(spark, source, max_files_per_trigger=max_files_per_trigger).dropDuplicates(["sessionid"])
    query = runner.append_to_parquet(stream, table, ckpt, once)
    if not once:
        return query
    runner.run_to_end(query)
    return spark.read.schema(AD_LOG_SCHEMA).parquet(table)


def run_ingest(spark: SparkSession, source: str, root: str, once: bool = True,
               max_files_per_trigger: int | None = None, text: bool = False) -> DataFrame:
    """Ingest raw log files exactly once into an appended Parquet log.

    ``source`` holds raw text files when ``text`` is set, else Parquet files
    with a ``value`` column of raw lines.
    """
    table, ckpt = _paths(root)
    lines = (stream_text(spark, source, max_files_per_trigger) if text
             else stream_parquet(spark, source, "value string", max_files_per_trigger))
    query = runner.append_to_parquet(ingest(lines), table, ckpt, once)
    if not once:
        return query
    runner.run_to_end(query)
    return spark.read.schema(AD_LOG_SCHEMA).parquet(table)


def run_person_profiles(spark: SparkSession, source: str, root: str, app_dict: DataFrame, stop: DataFrame,
                        business_areas: DataFrame, once: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Person profiles kept current: device counts and identity components updated per batch."""
    state = PersonProfileState(spark, root, app_dict, stop, business_areas)
    query = runner.for_each_batch(stream_ad_log(spark, source, max_files_per_trigger=max_files_per_trigger), state.apply_batch, f"{root}/checkpoint", once)
    if not once:
        return query
    runner.run_to_end(query)
    return person_profile_rows(state.components(), state.devices())


def run_click_attribution(spark: SparkSession, impressions: str, clicks: str, root: str, once: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks matched with their impressions, whichever of the two arrives first."""
    state = MatchedClicks(spark, root)
    stream = arrivals(
        stream_parquet(spark, impressions, "sessionid string, shown_ms bigint, adorderid bigint, adcreativeid bigint",
                       max_files_per_trigger),
        stream_parquet(spark, clicks, "sessionid string, clicked_ms bigint", max_files_per_trigger))
    query = runner.for_each_batch(stream, state.apply_batch, f"{root}/checkpoint", once)
    if not once:
        return query
    runner.run_to_end(query)
    return state.matched()


def run_device_visits(spark: SparkSession, source: str, root: str, pause_minutes: int = PAUSE_MINUTES,
                      once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits of every device; a late event extends its own visit or joins two.

    Keep ``pause_minutes`` the same for every run over one ``root``.
    """
    stream = visit_slots(stream_ad_log(spark, source, max_files_per_trigger=max_files_per_trigger), pause_minutes)
    out = _aggregate_stream(spark, stream, root, ["user_id", "slot"],
                            "user_id string, slot bigint, started string, ended string, events bigint", once)
    return join_slots(out, pause_minutes) if once else out


# Entry points over a tables folder: a fresh state root, everything available processed once.

def stream_ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log files ingested exactly once into an appended typed log, as they land."""
    return run_ingest(spark, table_path(tables_dir, "log_lines"), work_path(spark, "stream_ingest_log")) \
        .select(*INGEST_COLUMNS)


def stream_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running events per province and city over the arriving log."""
    return run_region_counts(spark, tables_dir, work_path(spark, "stream_region_counts"))


def stream_area_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area report kept current as events arrive."""
    return run_area_kpis(spark, tables_dir, work_path(spark, "stream_area_kpis"))


def stream_media_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The media report kept current as events arrive, names from a static catalogue."""
    app_dict = app_dictionary(tables(spark, tables_dir))
    return run_media_kpis(spark, tables_dir, work_path(spark, "stream_media_kpis"), app_dict)


def stream_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day KPIs kept current; late events update their own earlier day."""
    return run_daily_kpis(spark, tables_dir, work_path(spark, "stream_daily_kpis"))


def stream_device_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device tag profiles kept current as identified events arrive."""
    t = tables(spark, tables_dir)
    return run_device_profiles(spark, tables_dir, work_path(spark, "stream_device_profiles"),
                               app_dictionary(t), stopwords(t), t.business_areas())


def stream_dedup_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session id passed through once, later arrivals dropped across restarts."""
    return run_dedup_sessions(spark, tables_dir, work_path(spark, "stream_dedup_sessions")).select(*DEDUP_COLUMNS)


def stream_person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person profiles kept current, merging people when new events link their ids."""
    t = tables(spark, tables_dir)
    return run_person_profiles(spark, tables_dir, work_path(spark, "stream_person_profiles"),
                               app_dictionary(t), stopwords(t), t.business_areas())


def stream_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with the impression it followed, both read as streams in any order of arrival."""
    return run_click_attribution(spark, table_path(tables_dir, "ad_impressions"), table_path(tables_dir, "ad_clicks"),
                                 work_path(spark, "stream_click_attribution"))


def stream_device_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's events grouped into visits as they arrive, however late."""
    return run_device_visits(spark, tables_dir, work_path(spark, "stream_device_visits"))


JOBS = [
    "stream_ingest_log",
    "stream_region_counts",
    "stream_area_kpis",
    "stream_media_kpis",
    "stream_daily_kpis",
    "stream_device_profiles",
    "stream_dedup_sessions",
    "stream_person_profiles",
    "stream_click_attribution",
    "stream_device_visits",
]
