"""Failure flags on results and the two-stage failure analysis (key, then count)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probestats.functions.keys import key_or_sentinel, sentinel_to_null
from probestats.functions.loss import failure_flag, loss_rate, packets_lost

NO_PROBE_ID = "NO_PROBE_ID"
NO_TIMESTAMP = "NO_TIMESTAMP"
FAILURE_THRESHOLD = 0.1


def flag_failures(results: DataFrame, threshold: float = FAILURE_THRESHOLD) -> DataFrame:
    """Add ``packets_lost``, ``loss_rate`` and ``is_failure``.

    Only rows whose own type is exactly ``ping`` are judged: a ping fails when
    its loss rate is at least ``threshold``. Everything else, DNS and
    traceroute rows with errors included, gets NULL in all three columns.
    """
    is_ping = F.col("type") == F.lit("ping")
    sent, rcvd = F.col("sent"), F.col("rcvd")
    return (results
            .withColumn("packets_lost", F.when(is_ping, packets_lost(sent, rcvd)))
            .withColumn("loss_rate", F.when(is_ping, loss_rate(sent, rcvd)))
            .withColumn("is_failure", failure_flag(F.col("type"), sent, rcvd, threshold)))


def key_by_probe_time(flagged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """First stage of the failure analysis: each flagged record keyed by probe and second."""
    return flagged.select(
        key_or_sentinel(F.col("prb_id"), NO_PROBE_ID).alias("probe_key"),
        key_or_sentinel(F.col("timestamp"), NO_TIMESTAMP).alias("time_key"),
        "msm_id", "type", "is_failure", *carry)


def count_per_probe_second(keyed: DataFrame) -> DataFrame:
    """Second stage: results per (probe, second) from the keyed records, any type."""
    counted = keyed.groupBy("probe_key", "time_key").agg(F.count(F.lit(1)).alias("results"))
    return counted.select(
        sentinel_to_null(F.col("probe_key"), NO_PROBE_ID).alias("prb_id"),
        sentinel_to_null(F.col("time_key"), NO_TIMESTAMP).alias("timestamp"),
        "results")


def key_by_probe(results: DataFrame) -> DataFrame:
    """Re-key every record by its probe (``NO_PROBE_ID`` when absent); no reduction."""
    return results.select(key_or_sentinel(F.col("prb_id"), NO_PROBE_ID).alias("probe_key"),
                          "msm_id", "timestamp", "type", "file_name")


def failure_counts(flagged: DataFrame, keys: list[str]) -> DataFrame:
    """Results, classified results and failures per key."""
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("results"),
        F.count("is_failure").alias("classified"),
        F.count_if(F.col("is_failure")).alias("failures"),
    )


def failure_attribution(flagged: DataFrame) -> DataFrame:
    """Per measurement: failed pings that point to the probe, to the target, to both or to neither.

    A failure points to the probe if at least half of the probe's pings for
    other measurements failed in the same UTC hour, and to the target if at
    least half of the other probes' pings did. Pings are counted per hour,
    measurement and probe first; the windows see only these counts.
    """
    known = flagged.where(F.col("prb_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("is_failure").isNotNull())
    counts = known.groupBy("msm_id", "prb_id", F.floor(F.col("timestamp") / 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_failure").alias("failed"))

    def others_fail(key: str) -> Column:
        same = Window.partitionBy("hour", key)
        n, failed = F.sum("n").over(same) - F.col("n"), F.sum("failed").over(same) - F.col("failed")
        return (n > 0) & (2 * failed >= n)

    judged = counts.withColumn("probe", others_fail("prb_id")).withColumn("target", others_fail("msm_id"))

    def failures(probe: bool, target: bool) -> Column:
        return F.sum(F.when((F.col("probe") == probe) & (F.col("target") == target), F.col("failed")).otherwise(0))

    return judged.groupBy("msm_id").agg(
        F.sum("n").alias("pings"), F.sum("failed").alias("failures"), failures(True, False).alias("probe_faults"),
        failures(False, True).alias("target_faults"), failures(True, True).alias("shared_faults"), failures(False, False).alias("unexplained"))
