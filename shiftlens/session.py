"""Spark session defaults and the shared storage folder the jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (partition
# coalescing and skew-join splitting at runtime) and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Session setting naming the folder for tables the jobs publish. When unset,
# the jobs fall back to the checkpoint folder, then to the warehouse folder.
TABLES_DIR_KEY = "spark.shiftlens.tables.dir"


# Target bytes of one shuffle partition after adaptive coalescing, and of one scan split.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings sized for a run reading about ``input_bytes`` on ``cores`` executor cores:
    one initial shuffle partition per 256 MB of input, between two and four
    per core (shuffles carry a projected, pre-aggregated part of the input, and
    adaptive execution merges small partitions and splits skewed ones), and
    256 MB scan splits."""
    partitions = min(4 * cores, max(2 * cores, -(-int(input_bytes) // PARTITION_BYTES)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "shiftlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None, cores: int | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied. With
    ``input_bytes`` and ``cores`` the shuffle and scan sizes follow
    :func:`scale_settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if input_bytes and cores:
        conf.update(scale_settings(input_bytes, cores))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that every executor can reach."""
    explicit = _conf(spark, TABLES_DIR_KEY)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/shiftlens"
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or os.path.abspath("spark-warehouse")
    if warehouse.startswith(("/", "file:")) and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(f"executors don't share the warehouse folder {warehouse}; name a shared one in "
                         f"{TABLES_DIR_KEY} or spark.checkpoint.dir")
    return warehouse.rstrip("/") + "/shiftlens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return its folder: the context's
    folder if set, else the cluster's ``spark.checkpoint.dir``, else (only when
    neither is named, as in local tests) a folder under the shared folder."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    ckpt = _conf(spark, "spark.checkpoint.dir") or shared_dir(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt


def new_run_token() -> str:
    """A unique name for one run's output folder."""
    return uuid.uuid4().hex[:16]
