"""Ordered joins of a group's values, with one key holding most of the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adlens.operators.lists import ordered_join
from tests.test_plans import plan


def test_hot_key_is_joined_in_order(spark):
    rng = random.Random(5)
    rows = [("hot", f"v{rng.randrange(100000):05d}") for _ in range(6000)]
    rows += [(f"k{i % 7}", f"w{rng.randrange(1000)}") for i in range(500)] + [("solo", "")]
    df = spark.createDataFrame(rows, "k string, v string").repartition(5)
    got = {r.k: r.joined for r in ordered_join(df, "k", F.col("v"), F.col("v")).collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        expected[k] = ",".join(sorted(v for kk, v in rows if kk == k))
    assert got == expected


def test_numeric_order_is_kept(spark):
    df = spark.createDataFrame([(1, 10), (1, 9), (1, 100), (2, 3)], "k int, id long")
    got = {r.k: r.joined for r in ordered_join(df, "k", F.col("id"), F.col("id").cast("string")).collect()}
    assert got == {1: "9,10,100", 2: "3"}


def test_keys_in_one_partition_are_joined_without_another_shuffle(spark):
    # Words made up for the test; missing values are left out, empty ones are not.
    words = ["", "a", "a", "ab", "abc", "abd", "b", "é", "éa", "中文", "中", "😀", "\uffee", None]
    rows = [("all", w) for w in reversed(words)] + [("none", None), (None, "x")]
    df = spark.createDataFrame(rows, "k string, v string").repartition("k")
    joined = ordered_join(df, "k", F.col("v"), F.col("v"), chunk=F.substring("v", 1, 2))
    assert plan(joined).split("\n\n")[0].count("Exchange") == 1
    by_code_point = ",".join(sorted(w for w in words if w is not None))
    assert {r.k: r.joined for r in joined.collect()} == {"all": by_code_point, "none": "", None: "x"}
