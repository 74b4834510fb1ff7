"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for any timestamp rendering, adaptive query
# execution for partition coalescing, skew-join splitting and runtime broadcast.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "probestats",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _machine_local(uri: str) -> bool:
    """Whether a folder lies on one machine's own disk (no scheme, or ``file:``)."""
    return uri.startswith("file:") or "://" not in uri


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or stage intermediate
    tables write below this folder, which must be visible to every executor.
    A session that names none gets a folder below ``spark.sql.warehouse.dir``;
    on a cluster that is refused when the warehouse is a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    master = spark.sparkContext.master
    one_machine = master == "local" or master.startswith("local[")
    if not one_machine and _machine_local(warehouse):
        raise RuntimeError(
            "spark.checkpoint.dir is not set and the warehouse is a local folder; point the setting at a "
            "shared folder (for example an HDFS or object-store path) before running this job")
    return f"{warehouse.rstrip('/')}/_intermediate"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame ``checkpoint()`` writes to the configured folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def unique_subdir(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint root for one run of a job."""
    import uuid

    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
