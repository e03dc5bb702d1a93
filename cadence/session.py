"""Session set-up and the shared folder that jobs write intermediate tables to.

Jobs never pick a machine-local folder on a cluster. Materialized intermediates (checkpoints, job outputs of the
query helpers) go below the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session with no
such setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all source times are UTC), adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion from measured sizes).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "cadence", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's defaults and the web UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Date parts and epoch conversions are defined in UTC; pin the session clock to it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialized tables.

    Read from the session (``spark.checkpoint.dir``). A local-mode session without it gets a fresh private
    folder; a cluster session without it is a configuration error, since executors cannot share a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="cadence-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared folder, for one job run's outputs."""
    return f"{shared_dir(spark)}/cadence-work/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def run_concurrently(actions, max_workers: int | None = None) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs and return their results.

    Spark schedules jobs from several threads side by side, so a job with few or slow tasks (many small files)
    no longer leaves the rest of the cluster idle. Errors are re-raised after every action has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max_workers or len(actions) or 1) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions are sized so that each holds about ``target_partition_bytes`` of the input (at least two
    per core, so every core has work while stragglers finish); adaptive execution then coalesces the small ones
    and splits skewed ones. Scan splits match the same size, and a partition counts as skewed once it is five
    times the median and above twice the target.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(target_partition_bytes // 4),
    }
