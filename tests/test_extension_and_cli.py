"""The custom-tagger extension point and the command line."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.__main__ import main
from adlens.operators.tags import apply_taggers, simple_tags
from tests.conftest import tables_dir
from tests.rows import log_df


def test_custom_taggers_union_with_built_in_rules(spark):
    log = log_df(spark, [dict(sessionid="a", client=1, pw=720), dict(sessionid="b", client=2, pw=0)])

    def screen_width(df, key):
        return df.where(F.col("pw") > 0).select(*key, F.concat(F.lit("PW"), F.col("pw").cast("string")).alias("tag"))

    def os_rule(df, key):
        return simple_tags(df, "os", key)

    got = sorted((r.sessionid, r.tag) for r in apply_taggers(log, ["sessionid"], [os_rule, screen_width]).collect())
    assert got == [("a", "D00010001"), ("a", "PW720"), ("b", "D00010002")]


def test_command_line_lists_and_runs_jobs(spark, tmp_path, capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert "area_kpis" in listed and "stream_person_profiles" in listed
    out = tmp_path / "stop_words"
    main(["run", "stop_words", tables_dir("sf0.001"), "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(
        tables_dir("sf0.001") + "/stopword_lines.parquet").distinct().count()


def test_sizing_scales_and_caps_partitions():
    from adlens.session import sizing_conf
    small = sizing_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert sizing_conf(500 << 30)["spark.sql.shuffle.partitions"] == "500"
    assert sizing_conf(100 << 40)["spark.sql.shuffle.partitions"] == "20000"
    assert small["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
