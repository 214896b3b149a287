"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Shuffle partitions should be sized to
# the data (about 128-256 MB per partition after the map-side aggregation);
# adaptive execution coalesces small partitions and splits skewed ones.
RECOMMENDED_CONF = {
    # Broadcast only what is measured: no static broadcast from file-size
    # estimates; adaptive execution broadcasts a side whose materialised
    # shuffle output is small, and the jobs add explicit checked hints.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # partition values such as period=202607 stay strings
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lendspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When unset and Spark runs in local mode, a fresh local folder is created
    and registered; on a cluster an unset setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendspark-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/lendspark/{name}-{uuid.uuid4().hex[:12]}"


def sizing_conf(shuffle_bytes: int, executors: int, cores_per_executor: int,
                target_partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Partition settings for a run whose largest shuffle moves `shuffle_bytes`.

    For the whole-history reports the largest shuffle is the loan/snapshot
    join after projection and the grant-month filter (roughly the loan key
    columns of all loans plus one snapshot month per loan); the aggregated
    facts are orders of magnitude smaller.  Scan splits are
    `target_partition_bytes`; the initial shuffle partition count covers the
    largest shuffle at that size, and at least three waves of the cluster's
    task slots.  Adaptive execution coalesces the small shuffles and splits
    skewed partitions above the same size.
    """
    slots = max(1, executors * cores_per_executor)
    by_size = -(-shuffle_bytes // target_partition_bytes)
    partitions = max(by_size, 3 * slots)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }
