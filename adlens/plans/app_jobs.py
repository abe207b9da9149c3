"""App catalogue and app-name jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import apps as ops
from adlens.operators.dictionaries import stop_words as parse_stop_words
from adlens.operators.filters import filter_has_app
from adlens.plans.common import app_dictionary, tables
from adlens.session import work_path
from adlens.sources.keyed_store import store_new_version

EVENTS_WITH_APP_COLUMNS = ["sessionid", "requestmode", "processnode", "iseffective", "isbilling", "iswin",
                           "appid", "appname", "adpayment", "winprice", "provincename", "cityname"]


def app_dict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app catalogue as one name per app id; the newest line for an id wins, empty names kept."""
    return app_dictionary(tables(spark, tables_dir))


def app_dict_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids the catalogue names in more than one way, with the name that wins; a catalogue quality check."""
    return ops.app_dict_conflicts(tables(spark, tables_dir).app_dict_lines())


def publish_app_dict(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert catalogue names into the published store, stored as a new version beside the old one."""
    t = tables(spark, tables_dir)
    merged = ops.publish_app_dict(t.app_registry(), t.app_dict_lines())
    return store_new_version(merged, target or work_path(spark, "app_registry"))


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword stop list, one exact word per distinct line."""
    return parse_stop_words(tables(spark, tables_dir).stopword_lines())


def unknown_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids seen in the log that the catalogue does not know, with their traffic, to grow the catalogue."""
    t = tables(spark, tables_dir)
    return ops.unknown_apps(t.ad_log(), app_dictionary(t))


def events_with_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events naming an app by id or by name: the input of the media reports."""
    return filter_has_app(tables(spark, tables_dir).ad_log()).select(*EVENTS_WITH_APP_COLUMNS)


def event_app_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app-bearing event's app name: logged name, else catalogue name, else the app id."""
    t = tables(spark, tables_dir)
    named = ops.events_with_app_names(t.ad_log(), app_dictionary(t))
    return named.select("sessionid", "appid", "appname", "resolved_name")


def event_app_names_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app-bearing event's app name through the published store only; unknown apps stay NULL."""
    t = tables(spark, tables_dir)
    published = ops.publish_app_dict(t.app_registry(), t.app_dict_lines())
    named = ops.events_with_app_names(t.ad_log(), published, strict=True)
    return named.select("sessionid", "appid", "appname", "resolved_name")


JOBS = [
    "app_dict",
    "app_dict_conflicts",
    "publish_app_dict",
    "stop_words",
    "unknown_apps",
    "events_with_app",
    "event_app_names",
    "event_app_names_strict",
]
