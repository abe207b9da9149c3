"""Streaming jobs: results equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from adlens.operators import reports
from adlens.operators.apps import app_dict
from adlens.operators.dictionaries import stop_words
from adlens.operators.identity import identity_components
from adlens.operators.ingest import ingest
from adlens.operators.profiles import device_profiles, person_profiles
from adlens.plans import report_jobs
from adlens.schema import AD_LOG_SCHEMA
from adlens.sources.tables import TableFolder
from adlens.streaming import jobs
from tests.conftest import normalise, tables_dir


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """The odd-rows log cut into three files that arrive one after another."""
    src = TableFolder(spark, tables_dir("odd")).ad_log()
    parts = src.withColumn("_part", F.pmod(F.xxhash64("sessionid", "processnode"), F.lit(3)))
    staged = tmp_path_factory.mktemp("staged") / "parts"
    parts.write.partitionBy("_part").parquet(str(staged))
    return src, staged


def _land(spark, staged, landing, part):
    spark.read.schema(AD_LOG_SCHEMA).parquet(f"{staged}/_part={part}").write.mode("append").parquet(str(landing))


def _run_in_steps(spark, split_log, tmp_path, run):
    src, staged = split_log
    landing = tmp_path / "landing"
    root = str(tmp_path / "state")
    out = None
    for part in range(3):
        _land(spark, staged, landing, part)
        out = run(str(landing), root)
    rerun = run(str(landing), root)   # a restart with nothing new changes nothing
    assert normalise(rerun.collect()) == normalise(out.collect())
    return src, out


def test_area_kpis_stream_equals_batch(spark, split_log, tmp_path):
    src, out = _run_in_steps(spark, split_log, tmp_path, lambda s, r: jobs.run_area_kpis(spark, s, r))
    assert normalise(out.collect()) == normalise(reports.area_kpis(src).collect())


def test_daily_and_region_streams_equal_batch(spark, split_log, tmp_path):
    src, out = _run_in_steps(spark, split_log, tmp_path / "d", lambda s, r: jobs.run_daily_kpis(spark, s, r))
    assert normalise(out.collect()) == normalise(reports.daily_kpis(src).collect())
    src, out = _run_in_steps(spark, split_log, tmp_path / "r", lambda s, r: jobs.run_region_counts(spark, s, r))
    assert normalise(out.collect()) == normalise(reports.region_counts(src).collect())


def test_profile_streams_equal_batch(spark, split_log, tmp_path):
    t = TableFolder(spark, tables_dir("odd"))
    d, stop, biz = app_dict(t.app_dict_lines()), stop_words(t.stopword_lines()), t.business_areas()
    src, out = _run_in_steps(spark, split_log, tmp_path / "dev",
                             lambda s, r: jobs.run_device_profiles(spark, s, r, d, stop, biz))
    devices = device_profiles(src, d, stop, biz)
    assert normalise(out.collect()) == normalise(devices.collect())
    src, out = _run_in_steps(spark, split_log, tmp_path / "per",
                             lambda s, r: jobs.run_person_profiles(spark, s, r, d, stop, biz))
    assert normalise(out.collect()) == normalise(person_profiles(identity_components(src), devices).collect())


def test_dedup_stream_keeps_one_row_per_session(spark, split_log, tmp_path):
    src, out = _run_in_steps(spark, split_log, tmp_path, lambda s, r: jobs.run_dedup_sessions(spark, s, r))
    assert out.count() == out.select("sessionid").distinct().count() == src.select("sessionid").distinct().count()
    assert out.subtract(src).count() == 0   # EXCEPT compares NULL as equal to NULL


def test_ingest_stream_equals_batch(spark, tmp_path):
    lines = TableFolder(spark, tables_dir("odd")).log_lines()
    landing = tmp_path / "raw"
    halves = lines.randomSplit([0.5, 0.5], seed=1)
    root = str(tmp_path / "state")
    for half in halves:
        half.write.mode("append").parquet(str(landing))
        out = jobs.run_ingest(spark, str(landing), root)
    assert normalise(out.collect()) == normalise(ingest(lines).collect())


def test_ingest_stream_reads_landing_bzip2_text(spark, tmp_path):
    import bz2

    from tests.rows import raw_line
    landing = tmp_path / "raw"
    landing.mkdir()
    root = str(tmp_path / "state")
    # Raw log files made up for the test; the second holds a short line that ingest drops.
    (landing / "a.log.bz2").write_bytes(bz2.compress((raw_line(sessionid="t1") + "\n").encode()))
    first = jobs.run_ingest(spark, str(landing), root, text=True)
    assert [r.sessionid for r in first.collect()] == ["t1"]
    (landing / "b.log.bz2").write_bytes(bz2.compress((raw_line(sessionid="t2") + "\nshort\n").encode()))
    again = jobs.run_ingest(spark, str(landing), root, text=True)
    assert sorted(r.sessionid for r in again.collect()) == ["t1", "t2"]


def test_continuous_run_then_read(spark, split_log, tmp_path):
    src, staged = split_log
    landing = tmp_path / "landing"
    for part in range(3):
        _land(spark, staged, landing, part)
    root = str(tmp_path / "state")
    query = jobs.run_region_counts(spark, str(landing), root, once=False)
    query.processAllAvailable()
    query.stop()
    out = jobs.run_region_counts(spark, str(landing), root)
    assert normalise(out.collect()) == normalise(reports.region_counts(src).collect())


def test_backlog_in_several_batches(spark, split_log, tmp_path):
    src, staged = split_log
    landing = tmp_path / "landing"
    for part in range(3):
        _land(spark, staged, landing, part)
    out = jobs.run_daily_kpis(spark, str(landing), str(tmp_path / "state"), max_files_per_trigger=1)
    assert normalise(out.collect()) == normalise(reports.daily_kpis(src).collect())


def test_later_rows_merge_earlier_people(spark, tmp_path):
    from tests.rows import log_df
    empty_app = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    biz = spark.createDataFrame([], "geo_hash_code string, business string")
    landing = tmp_path / "landing"
    root = str(tmp_path / "state")
    # Device identifiers made up for the test.
    first = log_df(spark, [dict(sessionid="1", imei="1", idfa="a", keywords="aaa"),
                           dict(sessionid="2", imei="9", mac="z", keywords="bbb")])
    first.write.mode("append").parquet(str(landing))
    out = jobs.run_person_profiles(spark, str(landing), root, empty_app, stop, biz)
    assert {r.person_id for r in out.where("kind = 'id'").collect()} == {"ID:a", "IM:9"}
    second = log_df(spark, [dict(sessionid="3", idfa="a", mac="z", keywords="ccc")])
    second.write.mode("append").parquet(str(landing))
    out = jobs.run_person_profiles(spark, str(landing), root, empty_app, stop, biz)
    ids = {(r.person_id, r.tag) for r in out.where("kind = 'id'").collect()}
    assert ids == {("ID:a", "ID:a"), ("ID:a", "IM:1"), ("ID:a", "IM:9"), ("ID:a", "MC:z")}
    keywords = {(r.person_id, r.tag, r.weight) for r in out.where("kind = 'tag' AND tag LIKE 'K%'").collect()}
    assert keywords == {("ID:a", "Kaaa", 1), ("ID:a", "Kbbb", 1), ("ID:a", "Kccc", 1)}


@pytest.mark.parametrize("as_address", [str, "file://{}".format])
@pytest.mark.parametrize("single_file", [True, False])
def test_stream_jobs_read_the_same_table_for_every_path(spark, tmp_path, as_address, single_file):
    source = tables_dir("sf0.001")
    for table in ("ad_log", "group_lines"):
        target = tmp_path / f"{table}.parquet"
        if single_file:
            shutil.copy(f"{source}/{table}.parquet", target)
        else:
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(str(target))
    found = jobs.stream_region_counts(spark, as_address(tmp_path)).collect()
    assert normalise(found) == normalise(report_jobs.region_counts(spark, source).collect())
