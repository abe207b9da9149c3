"""Round trips through the sinks: report stores, JSON reports, text exports, keyed stores."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from adlens.operators.profiles import device_profile_lines
from adlens.operators.reports import area_kpis
from adlens.sources.exports import write_lines
from adlens.sources.keyed_store import latest_per_key, store_new_version, upsert, write_change_batch
from adlens.sources.reports import ReportStore, write_report_json
from adlens.sources.tables import TableFolder
from tests.conftest import normalise, tables_dir
from tests.test_plans import plan


def test_folder_report_store_round_trip_and_replace(spark, tmp_path):
    report = area_kpis(TableFolder(spark, tables_dir("sf0.001")).ad_log())
    store = ReportStore(folder=str(tmp_path / "reports"))
    store.write(report, "area_kpis")
    assert normalise(store.read(spark, "area_kpis").collect()) == normalise(report.collect())
    assert len(glob.glob(str(tmp_path / "reports" / "area_kpis" / "*.parquet"))) <= 4
    with pytest.raises(AnalysisException):
        store.write(report, "area_kpis")   # an existing table is kept unless replacing is asked for
    ReportStore(folder=str(tmp_path / "reports"), replace=True).write(report.limit(1), "area_kpis")
    assert store.read(spark, "area_kpis").count() == 1


def test_json_report_is_one_file(spark, tmp_path):
    report = area_kpis(TableFolder(spark, tables_dir("sf0.001")).ad_log())
    write_report_json(report, str(tmp_path / "json"))
    files = [f for f in os.listdir(tmp_path / "json") if f.endswith(".json")]
    assert len(files) == 1
    assert spark.read.json(str(tmp_path / "json")).count() == report.count()


def test_profile_lines_text_round_trip(spark, tmp_path):
    profiles = spark.createDataFrame([("u1", "Kb", 2), ("u1", "Ka", 1), ("u2", "ZPx", 3)],
                                     "user_id string, tag string, weight long")
    lines = device_profile_lines(profiles)
    write_lines(lines, str(tmp_path / "lines"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "lines")).collect()) == \
        ["u1\tKa:1,Kb:2", "u2\tZPx:3"]
    with pytest.raises(AnalysisException):
        write_lines(lines, str(tmp_path / "lines"))
    write_lines(lines, str(tmp_path / "lines"), mode="overwrite")


def test_device_lines_are_exported_without_another_shuffle(spark, tmp_path, monkeypatch):
    from adlens.plans import profile_jobs
    plans = []
    monkeypatch.setattr(profile_jobs, "write_lines",
                        lambda lines, *where: (plans.append(plan(lines)), write_lines(lines, *where)))
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    profiles = profile_jobs.device_profiles(spark, tables_dir("sf0.001"), str(tmp_path / "lines"))
    assert "Exchange" not in plans[0].split("InMemoryRelation")[0]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
    assert normalise(spark.read.text(str(tmp_path / "lines")).collect()) == \
        normalise(device_profile_lines(profiles).collect())


def test_new_version_leaves_the_old_one(spark, tmp_path):
    old = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    old.write.parquet(str(tmp_path / "v1"))
    current = spark.read.parquet(str(tmp_path / "v1"))
    merged = upsert(current, spark.createDataFrame([("b", "3"), ("c", "4")], "k string, v string"), ["k"])
    stored = store_new_version(merged, str(tmp_path / "v2"))
    assert sorted(map(tuple, stored.collect())) == [("a", "1"), ("b", "3"), ("c", "4")]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "v1")).collect())) == [("a", "1"), ("b", "2")]


def test_change_log_takes_newest_value_and_tolerates_repeated_attempts(spark, tmp_path):
    root = str(tmp_path / "changes")
    write_change_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), root, 0)
    write_change_batch(spark.createDataFrame([("a", 5)], "k string, n long"), root, 1)
    write_change_batch(spark.createDataFrame([("a", 5)], "k string, n long"), root, 1)   # a retried batch
    got = sorted(map(tuple, latest_per_key(spark.read.parquet(root), ["k"]).collect()))
    assert got == [("a", 5), ("b", 1)]


def test_change_log_snapshots_agree_with_full_history(spark, tmp_path):
    from adlens.sources.keyed_store import ChangeLog
    log = ChangeLog(spark, str(tmp_path / "t"), ["k"], "k string, n long", snapshot_every=2)
    expected = {}
    for batch in range(5):
        rows = [(f"k{batch % 3}", batch), (f"x{batch}", 1)]
        expected.update(dict(rows))
        log.write(spark.createDataFrame(rows, "k string, n long"), batch)
        assert dict(map(tuple, log.current(before=batch + 1).collect())) == expected
    assert dict(map(tuple, log.current().collect())) == expected
    assert dict(map(tuple, log.current(before=2).collect())) == {"k0": 0, "x0": 1, "k1": 1, "x1": 1}


def test_change_log_current_uses_newest_snapshot(spark, tmp_path):
    from adlens.sources.keyed_store import ChangeLog
    log = ChangeLog(spark, str(tmp_path / "t"), ["k"], "k string, n long", snapshot_every=3)
    for batch in range(7):
        log.write(spark.createDataFrame([("a", batch), (f"b{batch}", batch)], "k string, n long"), batch)
    got = dict(map(tuple, log.current().collect()))
    assert got == {"a": 6, **{f"b{i}": i for i in range(7)}}


def test_change_log_stores_its_first_rows_once(spark, tmp_path):
    from adlens.sources.keyed_store import ChangeLog
    log = ChangeLog(spark, str(tmp_path / "t"), ["k"], "k string, n long", snapshot_every=2)
    for batch in range(3):
        log.write(spark.createDataFrame([("a", batch)], "k string, n long"), batch)
        assert [tuple(r) for r in log.current().collect()] == [("a", batch)]
        assert (tmp_path / "t" / "snapshots").exists() == (batch == 2)


def test_nightly_rerun_replaces_every_output(spark, tmp_path):
    from adlens.plans.ingest_jobs import nightly_reports
    folder = tables_dir("sf0.001")
    log_path = str(tmp_path / "log")
    store = ReportStore(folder=str(tmp_path / "reports"), replace=True)
    first = normalise(nightly_reports(spark, folder, log_path, store, replace=True).collect())
    again = normalise(nightly_reports(spark, folder, log_path, store, replace=True).collect())
    assert first == again
    lines = TableFolder(spark, folder).log_lines().count()
    rejected = spark.read.parquet(folder + "/log_lines.parquet").where("size(split(value, ',', -1)) < 85").count()
    assert spark.read.parquet(log_path).count() == lines - rejected
    for table in ("region_counts", "area_kpis", "media_kpis"):
        stored = store.read(spark, table)
        assert stored.count() == stored.distinct().count()


def test_dedup_log_writes_full_rows_once(spark, tmp_path):
    from adlens.plans.log_jobs import dedup_log
    from adlens.schema import AD_LOG_SCHEMA
    folder = tables_dir("odd")
    target = str(tmp_path / "dedup")
    returned = dedup_log(spark, folder, target)
    stored = spark.read.parquet(target)
    assert stored.schema == AD_LOG_SCHEMA
    source = TableFolder(spark, folder).ad_log()
    assert stored.count() == source.distinct().count() == returned.count()
    assert stored.subtract(source).count() == 0
