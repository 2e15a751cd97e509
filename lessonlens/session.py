"""Session settings and the shared work folder.

Jobs that write tables or keep streaming checkpoints need a folder every executor can
reach. That folder is the one the cluster names in ``spark.checkpoint.dir``; jobs never
fall back to a machine-local folder on their own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew handling,
# dynamic partition overwrite for report tables, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # State of streams lives on local disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Sizing for large clusters: start with many shuffle partitions and let adaptive execution
# coalesce them towards the advisory size, so one course holding a large share of the
# viewing rows is split by the skew-join rule rather than spilling one task. Scans cut
# Parquet into 256 MB splits. Broadcasts decided at run time stay under 64 MB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str = "local[*]", app_name: str = "lessonlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  cluster: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``cluster`` adds the sizing of ``CLUSTER_CONF`` for large inputs.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    if cluster:
        settings.update(CLUSTER_CONF)
    for key, value in settings.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    found = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if found:
        spark.sparkContext.setCheckpointDir(found)
    return found


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a folder of its own. A cluster session raises:
    writing job state to a folder only one machine sees would break as soon as an
    executor is lost.
    """
    found = spark.sparkContext.getCheckpointDir() or _conf_checkpoint_dir(spark)
    if not found and spark.sparkContext.master.startswith("local"):
        # A local session is one machine, so a folder of its own is shared by all of its
        # executors; clusters must name a shared folder.
        found = tempfile.mkdtemp(prefix="lessonlens-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return found.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/lessonlens/{name}-{uuid.uuid4().hex[:12]}"
