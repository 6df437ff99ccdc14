"""Session helpers: a tuned ``SparkSession`` and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes (a side
# becomes a broadcast only once its materialised size is known to be under the
# threshold), coalesces small shuffle partitions and splits skewed join keys --
# a seller or zip code holding a large share of all rows -- even where the
# split costs an extra shuffle.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "parcelytics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


LOCAL_WORK_DIR_KEY = "parcelytics.localWorkDir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, models and streaming progress.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh private folder (remembered under the session's
    ``parcelytics.localWorkDir`` setting, since the checkpoint setting cannot
    change once the application runs), so that tests and single-machine runs
    work; on a cluster the setting is required, because a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_WORK_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="parcelytics-")
        spark.conf.set(LOCAL_WORK_DIR_KEY, configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(configured, "rdd-checkpoints"))
    return configured.rstrip("/")


def scale_conf(input_bytes: int, cores: int, shuffle_partition_bytes: int = 256 << 20,
               scan_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of raw tables on
    ``cores`` executor cores, to pass as ``build_session(extra_conf=...)``.

    Shuffles start with enough partitions for each to stay near
    ``shuffle_partition_bytes`` even if a join widens the rows (AQE then
    merges the ones that come out small), and never fewer than two waves of
    tasks; Parquet scans are split at ``scan_partition_bytes``.
    """
    partitions = max(2 * cores, -(-input_bytes // shuffle_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(scan_partition_bytes),
    }
