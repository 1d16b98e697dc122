"""Spark session settings for the analyses, and the shared folder for state and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for. Adaptive execution re-plans joins at run time from real
# sizes (broadcasting a side only when its measured size is under the threshold) and splits
# skewed join partitions, such as the items of one best-selling product.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "orderlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; ``master`` only when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs keep state and outputs.

    When the setting is unset on a local session, a fresh temporary folder is taken and set;
    on a cluster the setting is required, since a machine-local folder would not survive the
    loss of that machine.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state and outputs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`checkpoint_root` for one run's outputs."""
    root = checkpoint_root(spark)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    return f"{root}/{name}" if "://" in root else os.path.join(root, name)


def stable_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under :func:`checkpoint_root` named by ``parts``, reused across runs (for restarts)."""
    root = checkpoint_root(spark)
    return "/".join([root, *parts]) if "://" in root else os.path.join(root, *parts)
