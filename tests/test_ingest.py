"""Ingest: splitting, width rules and lenient number parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.functions.numbers import lenient_double, lenient_int
from adlens.operators.ingest import field_parse_failures, ingest, rejected_lines, split_records
from tests.rows import raw_line


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_split_keeps_trailing_empty_fields(spark):
    fields = split_records(lines(spark, ["x,,y" + "," * 82, "too,short,,"])).collect()
    assert [list(r[0]) for r in fields] == [["x", "", "y"] + [""] * 82]


def test_width_rules(spark):
    # Malformed raw lines made up for the test.
    short = "," * 83           # 84 fields: dropped
    exact = "," * 84           # 85 fields: one row of '' and zeros
    wide = "," * 86            # 87 fields: kept, extras ignored
    quoted = '"a,b"' + "," * 83  # the quote means nothing: 85 fields
    out = ingest(lines(spark, [short, exact, wide, quoted, ""])).collect()
    assert len(out) == 3
    row = out[0].asDict()
    assert row["sessionid"] == "" and row["advertisersid"] == 0 and row["adprice"] == 0.0
    assert sorted(r["sessionid"] for r in out) == ["", "", '"a']
    rejected = rejected_lines(lines(spark, [short, exact, ""])).collect()
    assert sorted((r.value, r.n_fields) for r in rejected) == [("", 1), (short, 84)]


@pytest.mark.parametrize("text,as_int,as_double", [
    ("+7", 7, 7.0), ("007", 7, 7.0), (" 12", 0, 12.0), ("1.5", 0, 1.5), ("1e3", 0, 1000.0),
    ("1.5d", 0, 1.5), ("2147483648", 0, 2147483648.0), ("", 0, 0.0), ("abc", 0, 0.0), ("inf", 0, 0.0),
    ("-3", -3, -3.0), ("2f", 0, 2.0), ("NaN", 0, float("nan")), ("Infinity", 0, float("inf")),
    ("nan", 0, 0.0), ("12\r", 0, 12.0), ("0x1p3", 0, 0.0), (".5", 0, 0.5), ("5.", 0, 5.0), ("1 2", 0, 0.0),
])
def test_number_parsing(spark, text, as_int, as_double):
    row = lines(spark, [text]).select(lenient_int(F.col("value")).alias("i"),
                                      lenient_double(F.col("value")).alias("d")).first()
    assert row.i == as_int
    if as_double != as_double:
        assert row.d != row.d
    else:
        assert row.d == as_double


def test_typed_columns_and_failure_counts(spark):
    # Log lines with deliberately bad numbers, made up for the test.
    good = raw_line(sessionid="s1", advertisersid="+7", adprice="1e3", winprice="1.5d", mediatype="007")
    bad = raw_line(sessionid="s2", advertisersid="1.5", adprice="inf", winprice="", mediatype="2147483648")
    out = {r.sessionid: r for r in ingest(lines(spark, [good, bad])).collect()}
    assert (out["s1"].advertisersid, out["s1"].adprice, out["s1"].winprice, out["s1"].mediatype) == (7, 1000.0, 1.5, 7)
    assert (out["s2"].advertisersid, out["s2"].adprice, out["s2"].winprice, out["s2"].mediatype) == (0, 0.0, 0.0, 0)
    failures = {r.column_name: r.failures for r in field_parse_failures(lines(spark, [good, bad])).collect()}
    assert len(failures) == 37
    assert failures["advertisersid"] == 1 and failures["adprice"] == 1 and failures["mediatype"] == 1
    assert failures["winprice"] == 0   # empty fields are not failures


def test_ingest_reads_bzip2_text(spark, tmp_path):
    import bz2

    from adlens.plans.ingest_jobs import ingest_text
    path = tmp_path / "raw.log.bz2"
    path.write_bytes(bz2.compress((raw_line(sessionid="z1", adprice="2.5") + "\n" + "short\n").encode()))
    log = ingest_text(spark, str(path), str(tmp_path / "log"))
    assert [(r.sessionid, r.adprice) for r in log.collect()] == [("z1", 2.5)]
    assert len(log.columns) == 85


def test_nightly_reports_from_raw_files_equal_those_from_tables(spark, tmp_path):
    import bz2

    from adlens.plans.ingest_jobs import nightly_reports
    from adlens.sources.reports import ReportStore
    from tests.conftest import normalise, tables_dir
    source = tables_dir("sf0.001")
    lines = [r.value for r in spark.read.parquet(f"{source}/log_lines.parquet").collect()]
    # Carriage returns inside the table's lines would end a line of a text file.
    lines = [line for line in lines if "\r" not in line and "\n" not in line]
    names = [r.value for r in spark.read.parquet(f"{source}/app_dict_lines.parquet").orderBy("line_no").collect()]
    raw, stored = tmp_path / "raw", tmp_path / "stored"
    (raw / "log_lines").mkdir(parents=True)
    for i in range(2):
        (raw / "log_lines" / f"day{i}.bz2").write_bytes(bz2.compress(("\n".join(lines[i::2]) + "\n").encode()))
    (raw / "app_dict_lines.txt").write_text("\n".join(names) + "\n", encoding="utf-8")
    spark.createDataFrame([(v,) for v in lines], "value string").write.parquet(str(stored / "log_lines.parquet"))
    spark.read.parquet(f"{source}/app_dict_lines.parquet").write.parquet(str(stored / "app_dict_lines.parquet"))
    reports = []
    for folder in (raw, stored):
        store = ReportStore(folder=str(folder / "reports"))
        area = nightly_reports(spark, str(folder), store=store)
        reports.append((normalise(area.collect()), normalise(store.read(spark, "media_kpis").collect())))
    assert reports[0] == reports[1] and reports[0][0]
