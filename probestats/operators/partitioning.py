"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_python(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before a CPU-heavy Python step.

    Only when the input arrives in fewer partitions than the default
    parallelism (for example one large unsplittable file) are rows dealt out
    round-robin; inputs already split into many tasks are left as they are,
    so large scans pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
