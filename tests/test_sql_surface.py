"""The SQL surface agrees with the DataFrame operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.functions.sql_functions import app_name_view, register_functions
from adlens.operators.apps import publish_app_dict
from adlens.operators.reports import conditional_sums, media_kpis
from adlens.plans import report_jobs
from adlens.sources.tables import TableFolder
from tests.conftest import normalise, tables_dir


def test_conditional_sums_in_sql_and_dataframes(spark):
    rows = spark.createDataFrame(
        [("a", True, 2.0), ("a", False, 5.0), ("a", None, 7.0), ("a", True, None), ("b", False, 1.0), (None, True, 3.0)],
        "k string, c boolean, v double")
    expected = [("a", 2.0), ("b", 0.0), (None, 3.0)]
    assert normalise(conditional_sums(rows, ["k"], {"s": (F.col("c"), F.col("v"))}).collect()) == normalise(expected)
    register_functions(spark)
    found = spark.sql("SELECT k, sum(value_if(c, v)) AS s FROM {rows} GROUP BY k", rows=rows)
    assert normalise(found.collect()) == normalise(expected)


def test_custom_report_by_app(spark):
    t = TableFolder(spark, tables_dir("odd"))
    report = {r.app_name: r for r in report_jobs.custom_report(spark, tables_dir("odd")).collect()}
    app_name_view(t.ad_log(), publish_app_dict(t.app_registry(), t.app_dict_lines()))
    register_functions(spark)
    in_sql = spark.sql("SELECT resolved_name, sum(value_if(isbid = 1 AND iswin = 0, 1)) AS lost_bids "
                       "FROM log_with_app_names GROUP BY resolved_name").collect()
    assert {r.resolved_name: r.lost_bids for r in in_sql} == {name: r.lost_bids for name, r in report.items()}


def test_app_name_view_groups_like_strict_media_report(spark):
    t = TableFolder(spark, tables_dir("sf0.01"))
    store = publish_app_dict(t.app_registry(), t.app_dict_lines())
    app_name_view(t.ad_log(), store)
    counts = spark.sql("SELECT resolved_name AS appname, count_if(requestmode = 1 AND processnode >= 1) AS n "
                       "FROM log_with_app_names GROUP BY resolved_name").collect()
    report = media_kpis(t.ad_log(), store, strict=True).select("appname", "rawReq").collect()
    assert normalise(counts) == normalise(report)
