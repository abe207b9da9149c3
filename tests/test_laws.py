"""Laws that tie the jobs together, checked on the test tables and on generated logs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.plans import (app_jobs, geo_jobs, ingest_jobs, profile_jobs, report_jobs, tag_jobs)
from adlens.plans.common import tables
from adlens.schema import KPI_NAMES
from tests.conftest import normalise, tables_dir
from tests.rows import log_df

ODD = "odd"


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_ingest_and_rejects_account_for_every_line(spark):
    folder = tables_dir(ODD)
    lines = tables(spark, folder).log_lines().count()
    assert ingest_jobs.ingest_log(spark, folder).count() + ingest_jobs.rejected_log_lines(spark, folder).count() == lines


def test_event_tags_are_the_nine_rules(spark):
    folder = tables_dir(ODD)
    parts = [tag_jobs.ad_slot_tags, tag_jobs.channel_tags, tag_jobs.region_tags, tag_jobs.os_tags,
             tag_jobs.network_tags, tag_jobs.carrier_tags, tag_jobs.app_tags, tag_jobs.keyword_tags,
             tag_jobs.business_tags]
    assert tag_jobs.event_tags(spark, folder).count() == sum(p(spark, folder).count() for p in parts)


def test_profile_weights_and_sizes_add_up(spark):
    folder = tables_dir(ODD)
    devices = profile_jobs.device_profiles(spark, folder)
    persons = profile_jobs.person_profiles(spark, folder)
    assert total(devices, "weight") == total(persons.where("kind = 'tag'"), "weight")
    sizes = profile_jobs.identity_component_sizes(spark, folder)
    assert total(sizes, "n_events") == profile_jobs.events_with_identity(spark, folder).count()
    assert total(sizes, "n_ids") == profile_jobs.identity_components(spark, folder).count()
    reach = {r.tag: r for r in profile_jobs.tag_reach(spark, folder).collect()}
    assert all(r.persons <= reach[r.tag].devices for r in profile_jobs.person_tag_reach(spark, folder).collect())


def test_report_totals_agree(spark):
    folder = tables_dir(ODD)
    area = report_jobs.area_kpis(spark, folder)
    exclusive = {(r.provincename, r.cityname): r for r in report_jobs.area_kpis_exclusive(spark, folder).collect()}
    for r in area.collect():
        e = exclusive[(r.provincename, r.cityname)]
        assert r.rawReq >= r.effReq >= r.adReq and e.winReq <= r.winReq
        assert (r.rtbReq, r.adCost, r.adPayment) == (e.rtbReq, e.adCost, e.adPayment)
    assert total(report_jobs.region_counts(spark, folder), "ct") == tables(spark, folder).ad_log().count()
    by_region = report_jobs.media_kpis_by_region(spark, folder).groupBy("appname").agg(
        *[F.sum(k).alias(k) for k in KPI_NAMES if k != "winReq"])
    media = report_jobs.media_kpis(spark, folder).drop("winReq")
    assert normalise(by_region.collect()) == normalise(media.collect())
    identified = profile_jobs.person_kpis(spark, folder).agg(*[F.sum(k).alias(k) for k in KPI_NAMES])
    from adlens.operators.identity import with_primary_id
    from adlens.operators.reports import area_kpis
    expected = area_kpis(with_primary_id(tables(spark, folder).ad_log())).agg(
        *[F.sum(k).alias(k) for k in KPI_NAMES])
    assert normalise(identified.collect()) == normalise(expected.collect())


def test_geocode_coverage_is_ordered(spark):
    row = geo_jobs.geocode_coverage(spark, tables_dir(ODD)).first()
    assert row.labelled <= row.answered <= row.points


def test_strict_names_only_come_from_store_or_log(spark):
    folder = tables_dir(ODD)
    store = {r.appid: r.appname for r in app_jobs.publish_app_dict(spark, folder).collect()}
    for r in app_jobs.event_app_names_strict(spark, folder).collect():
        if r.appname:
            assert r.resolved_name == r.appname
        else:
            assert r.resolved_name == store.get(r.appid)


events = st.fixed_dictionaries({
    "provincename": st.sampled_from(["", "A", "A ", "B"]),
    "cityname": st.sampled_from(["", "x"]),
    "requestmode": st.integers(0, 4), "processnode": st.integers(0, 4),
    "iseffective": st.integers(0, 1), "isbilling": st.integers(0, 1), "isbid": st.integers(0, 1),
    "iswin": st.integers(0, 1), "adorderid": st.integers(0, 2),
    "winprice": st.integers(0, 5000).map(float), "adpayment": st.integers(0, 5000).map(float),
})


@settings(max_examples=10, deadline=None)
@given(st.lists(events, min_size=1, max_size=40))
def test_kpi_laws_and_partition_independence(spark, rows):
    from adlens.operators.reports import area_kpis
    log = log_df(spark, rows)
    one = normalise(area_kpis(log.repartition(1)).collect())
    many = normalise(area_kpis(log.repartition(7)).collect())
    assert one == many
    for r in area_kpis(log).collect():
        assert r.rawReq >= r.effReq >= r.adReq
    assert sum(r.rawReq for r in area_kpis(log).collect()) == sum(
        1 for r in rows if r["requestmode"] == 1 and r["processnode"] >= 1)
