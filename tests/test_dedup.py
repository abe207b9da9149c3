"""Exact repeats in the log: what counts as equal, and which rows are moved to find them."""

from __future__ import annotations

from adlens.operators.dedup import dedup_log
from adlens.schema import AD_LOG_SCHEMA
from tests.conftest import normalise
from tests.rows import log_df, log_row
from tests.test_plans import plan


def test_rows_that_occur_once_are_not_shuffled(spark):
    log = log_df(spark, [dict(sessionid=str(n % 8), client=n % 2) for n in range(12)])
    tree = plan(dedup_log(log)).split("\n\n")[0].splitlines()
    once = "\n".join(line for line in tree if line.strip().startswith(":"))   # the first branch of the union
    assert "LeftAnti" in once and "Exchange" not in once.replace("BroadcastExchange", "")


def test_equal_rows_are_kept_once_whatever_they_hold(spark):
    # Values made up for the test.
    empty = tuple(None for _ in AD_LOG_SCHEMA)
    kept = [log_row(sessionid="a", winprice=0.0), log_row(sessionid="a", winprice=float("nan")),
            log_row(sessionid="a", imei=None, mac="x"), log_row(sessionid="a", imei="x", mac=None),
            log_row(sessionid="b"), log_row(sessionid=None), empty]
    repeats = [log_row(sessionid="a", winprice=-0.0), log_row(sessionid="a", winprice=float("nan")),
               log_row(sessionid="a", imei=None, mac="x"), log_row(sessionid=None), empty, empty]
    log = spark.createDataFrame(kept + repeats, AD_LOG_SCHEMA).repartition(4)
    for most_repeated in (1_000_000, 1):   # with more repeats than that, every row is compared
        assert normalise(dedup_log(log, most_repeated).collect()) == normalise(kept)
    alone = dedup_log(spark.createDataFrame([log_row(winprice=-0.0)], AD_LOG_SCHEMA)).first()
    assert str(alone.winprice) == "0.0"
    assert dedup_log(log.limit(0)).isEmpty()
