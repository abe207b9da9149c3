"""App catalogue parsing, publishing and app-name resolution.

The catalogue export is tab-separated: field 1 is the app name and field 4
the app id (zero-based). Later lines are newer, so for an id on several lines
the line with the greatest ``line_no`` wins. Dictionaries are small,
fixed-size tables; joins against them are planned as broadcast hash joins by
Spark's size threshold, and fall back to sort-merge joins if one ever grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.filters import filter_has_app
from adlens.sources.keyed_store import upsert

_MIN_FIELDS = 5


def parse_app_dict_lines(lines: DataFrame) -> DataFrame:
    """Kept catalogue lines as ``(line_no, appid, appname)``."""
    f = F.split(F.col("value"), "\t", -1)
    return (lines.select("line_no", f.alias("_f"))
            .where(F.size("_f") >= _MIN_FIELDS)
            .select("line_no", F.get("_f", 4).alias("appid"), F.get("_f", 1).alias("appname")))


def last_name_per_id(parsed: DataFrame) -> DataFrame:
    """One row per appid: the name on its greatest ``line_no``."""
    return parsed.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


def app_dict(lines: DataFrame) -> DataFrame:
    """The catalogue as ``(appid, appname)``, empties kept as ordinary values."""
    return last_name_per_id(parse_app_dict_lines(lines))


def app_dict_conflicts(lines: DataFrame) -> DataFrame:
    """Ids whose kept lines carry two or more distinct names, with the winning name."""
    return (parse_app_dict_lines(lines).groupBy("appid")
            .agg(F.count("*").alias("n_lines"),
                 F.count_distinct("appname").alias("n_names"),
                 F.max_by("appname", "line_no").alias("winning_name"))
            .where(F.col("n_names") >= 2))


def publishable_names(lines: DataFrame) -> DataFrame:
    """New store entries: lines with an empty id or name are dropped before the last line wins."""
    parsed = parse_app_dict_lines(lines).where((F.col("appid") != "") & (F.col("appname") != ""))
    return last_name_per_id(parsed)


def publish_app_dict(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the catalogue's names into the published store; nothing is deleted."""
    return upsert(existing.select("appid", "appname"), publishable_names(lines), ["appid"])


def resolve_app_name(log: DataFrame, dictionary: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``resolved_name``: the logged name, else the dictionary's, else the id (or NULL when strict).

    The logged name counts when it is neither NULL nor ''. A dictionary name
    counts even when empty. Ids compare as exact text.
    """
    d = dictionary.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"))
    joined = log.join(d, log["appid"] == d["_dict_appid"], "left")
    logged = F.when(F.col("appname") != F.lit(""), F.col("appname"))
    fallback = [F.col("_dict_name")] if strict else [F.col("_dict_name"), F.col("appid")]
    return joined.withColumn("resolved_name", F.coalesce(logged, *fallback)).drop("_dict_appid", "_dict_name")


def events_with_app_names(log: DataFrame, dictionary: DataFrame, strict: bool = False) -> DataFrame:
    """App-bearing events with their resolved app name."""
    return resolve_app_name(filter_has_app(log), dictionary, strict)


def unknown_apps(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Non-empty app ids of the log that the catalogue does not know, with their traffic."""
    seen = log.where(F.col("appid").isNotNull() & (F.col("appid") != ""))
    unknown = seen.join(dictionary.select("appid"), "appid", "left_anti")
    named = F.col("appname").isNotNull() & (F.col("appname") != "")
    return unknown.groupBy("appid").agg(F.count("*").alias("events"), F.count_if(named).alias("named_events"))
