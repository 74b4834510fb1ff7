"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a lookup join ships to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably holds at most ``max_rows`` rows.

    A larger side is returned
    unchanged, so the planner falls back to a shuffled join (and adaptive
    execution may still broadcast it if its runtime size turns out small).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def summaries(measurements: DataFrame) -> DataFrame:
    """Lookup table of measurement id to its summary type name and target."""
    return measurements.select(
        F.col("msm_id").alias("_summary_msm_id"),
        F.col("type.name").alias("summary_type"),
        F.col("dst_name").alias("summary_target"),
    )


def attach_summary(results: DataFrame, measurements: DataFrame, id_col: str = "msm_id") -> DataFrame:
    """Left lookup of each result's summary: adds ``summary_type``, ``summary_target``
    and ``has_summary``. Result rows are never dropped or repeated, because a
    measurement id occurs at most once in the summary table (its key)."""
    lookup = summaries(measurements)
    joined = results.join(lookup, results[id_col] == lookup["_summary_msm_id"], "left")
    return (joined
            .withColumn("has_summary", F.col("_summary_msm_id").isNotNull())
            .drop("_summary_msm_id"))

