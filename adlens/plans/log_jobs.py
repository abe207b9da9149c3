"""Log hygiene and bidding statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import dedup as ops
from adlens.operators.approx import approx_quantiles
from adlens.plans.common import tables
from adlens.schema import AD_LOG_SCHEMA
from adlens.session import work_path
from adlens.sources.logs import write_log

DEDUP_COLUMNS = ["sessionid", "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
                 "adpayment", "winprice", "requestdate", "appid", "appname"]


def dedup_log(spark: SparkSession, tables_dir: str, target: str | None = None,
              mode: str = "errorifexists") -> DataFrame:
    """Write the log without exact repeated rows (all 85 columns) and return the kept rows."""
    path = target or work_path(spark, "dedup_log")
    write_log(ops.dedup_log(tables(spark, tables_dir).ad_log()), path, mode)
    return spark.read.schema(AD_LOG_SCHEMA).parquet(path).select(*DEDUP_COLUMNS)


def duplicate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session ids on several log rows, and how many of those rows differ: a feed quality check."""
    return ops.duplicate_sessions(tables(spark, tables_dir).ad_log())


def approx_winprice_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: won rows and estimated median and 95th percentile of the winning price."""
    log = tables(spark, tables_dir).ad_log()
    won = log.where((F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
                    & F.col("appid").isNotNull() & (F.col("appid") != ""))
    q = approx_quantiles(won, ["appid"], "winprice", [0.5, 0.95])
    return q.select("appid", F.col("n").alias("n_won"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


JOBS = [
    "dedup_log",
    "duplicate_sessions",
    "approx_winprice_quantiles",
]
