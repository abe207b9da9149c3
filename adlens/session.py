"""Spark session settings and the shared work folder jobs write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins at runtime (a side is only
# broadcast when its measured size is under the threshold, otherwise the join
# stays a sort-merge join) and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    # Streaming state can outgrow memory: ids are kept for ever so that nothing is counted twice.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def sizing_conf(input_bytes: int, split_bytes: int = 256 << 20, shuffle_bytes_per_partition: int = 1 << 30,
                max_shuffle_partitions: int = 20000) -> dict[str, str]:
    """Settings sized for a job reading about ``input_bytes`` of Parquet.

    Scan splits stay at ``split_bytes`` so tasks fit executor memory. The
    shuffle partition count is an upper bound (about one per GiB of input,
    since pruning and partial aggregation shrink what is shuffled); adaptive
    execution coalesces it down to the advisory size at runtime.
    """
    parts = int(min(max_shuffle_partitions, max(8, -(-input_bytes // shuffle_bytes_per_partition))))
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    }


def build_session(master: str | None = None, app_name: str = "adlens", **conf: str) -> SparkSession:
    """Create (or get) a session with the library's defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the folder must be set (it has to be shared storage every
    executor can reach). Only a local-mode session without one gets a fresh
    folder on this machine, since there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running adlens jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "adlens", *parts, uuid.uuid4().hex])


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a tables folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
