"""Plan shape: pruned scans, pushed filters, broadcast lookups, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from adlens.plans import app_jobs, profile_jobs, report_jobs, tag_jobs
from tests.conftest import tables_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_area_report_reads_only_needed_columns(spark):
    from adlens.operators.reports import area_kpis
    from adlens.sources.tables import TableFolder
    df = area_kpis(TableFolder(spark, tables_dir("sf0.01")).ad_log())
    text = plan(df)
    read = text.split("ReadSchema: ")[1].split(">")[0]
    # Province, city and the nine columns the measures read.
    assert "title" not in read and "keywords" not in read and read.count(":") == 11


def test_app_filter_pushed_to_scan(spark):
    df = app_jobs.events_with_app(spark, tables_dir("sf0.01"))
    assert "PushedFilters: [Or(" in plan(df)


def test_tagging_has_no_shuffle_of_the_log_and_no_python(spark):
    text = plan(tag_jobs.event_tags(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_reports_stay_in_the_jvm(spark):
    for df in (report_jobs.media_kpis_by_region(spark, tables_dir("sf0.01")),
               profile_jobs.device_profile_lines(spark, tables_dir("sf0.01"))):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_identity_filter_pushed_to_scan(spark):
    text = plan(profile_jobs.events_with_identity(spark, tables_dir("sf0.01")))
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    assert pushed.startswith("[Or(") and "imei" in pushed and "openudidsha1" in pushed


def test_area_report_aggregates_partially_before_its_one_shuffle(spark):
    from adlens.operators.reports import area_kpis
    from adlens.sources.tables import TableFolder
    text = plan(area_kpis(TableFolder(spark, tables_dir("sf0.01")).ad_log()))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1 and tree.count("HashAggregate") == 2
    assert "partial_sum" in text
