"""Session helpers: where jobs keep intermediate and stored data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep scratch tables there, because it is the one
    location every executor and the Spark driver can reach.  When the setting
    is absent (a bare local session) the caller must set it first.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run's table."""
    return f"{checkpoint_root(spark)}/viewtrends-{label}-{uuid.uuid4().hex}"


# Spark's driver keeps a status for each pair of map task and shuffle partition; beyond this
# many partitions they grow larger instead.
MOST_SHUFFLE_PARTITIONS = 40_000


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on
    ``total_cores`` executor cores.

    Scan splits and shuffle partitions both target ``partition_bytes`` so a
    task's share fits in executor memory, up to ``MOST_SHUFFLE_PARTITIONS``; adaptive execution then merges
    small shuffle partitions, splits skewed ones (joins and rebalanced
    writes) and turns joins with a small side into broadcasts at run time.
    """
    shuffle_partitions = min(max(2 * total_cores, -(-input_bytes // partition_bytes)), max(MOST_SHUFFLE_PARTITIONS, 2 * total_cores))
    partition_bytes = max(partition_bytes, -(-input_bytes // shuffle_partitions))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
