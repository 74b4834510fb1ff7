"""Failure-analysis jobs: flags, keyed records, per-second counts and per-probe counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.operators import failures as ops
from probestats.session import unique_subdir
from probestats.sources.schemas import RESULT_TABLES
from probestats.sources.sinks import write_parquet
from probestats.sources.tables import read_results, read_table

FLAG_INPUT = ["msm_id", "prb_id", "timestamp", "type", "from", "sent", "rcvd"]


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return ops.flag_failures(read_results(spark, root, FLAG_INPUT))


def failure_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every result with its loss and failure flag (pings fail at 10 percent loss or more)."""
    return _flagged(spark, root).select(
        "msm_id", "prb_id", "timestamp", "type", F.col("from").alias("origin"),
        "packets_lost", "loss_rate", "is_failure")


def failure_keyed_by_probe_time(spark: SparkSession, root: str) -> DataFrame:
    """Every result flagged and keyed by probe and second, for the counting stage."""
    return ops.key_by_probe_time(_flagged(spark, root))


def failure_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Whether failing pings are the fault of the probe or of the target, from what else failed in the same hour."""
    return ops.failure_attribution(ops.flag_failures(read_results(spark, root, FLAG_INPUT, ("ping_results",))))


def keyed_failure_records(spark: SparkSession, root: str) -> DataFrame:
    """The keyed, flagged records with each whole input record kept as JSON text in ``record``.

    The three result shapes differ, so the full record travels as text
    beside the typed keys and flag.
    """
    frames = []
    for name in RESULT_TABLES:
        t = read_table(spark, root, name)
        whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in t.columns])).alias("record")
        cols = [F.col(f"`{c}`") if c in t.columns else F.lit(None).cast("bigint").alias(c) for c in FLAG_INPUT]
        frames.append(t.select(*cols, whole))
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return ops.key_by_probe_time(ops.flag_failures(rows), ("record",))


def write_keyed_failures(spark: SparkSession, root: str, out: str) -> None:
    """Store the keyed whole records, clustered by key so the counting stage reads runs of one key."""
    keyed = keyed_failure_records(spark, root)
    (keyed.repartitionByRange("probe_key", "time_key").sortWithinPartitions("probe_key", "time_key")
          .write.mode("overwrite").parquet(out))


def count_keyed_failures(spark: SparkSession, keyed_path: str) -> DataFrame:
    """The counting stage over a keyed data set written by :func:`write_keyed_failures`."""
    return ops.count_per_probe_second(spark.read.parquet(keyed_path))


def write_probe_second_counts(spark: SparkSession, keyed_path: str, out: str) -> None:
    """Run the counting stage over a stored keyed data set and store the counts."""
    write_parquet(count_keyed_failures(spark, keyed_path), out)


def results_per_probe_second(spark: SparkSession, root: str) -> DataFrame:
    """Number of results per probe and second, any type (NULL is a value of its own).

    Runs both stages of the failure analysis: the keyed data set is stored
    first, then counted, and the stored counts are returned.
    """
    keyed_path, out = unique_subdir(spark, "keyed-results"), unique_subdir(spark, "probe-second-counts")
    write_parquet(failure_keyed_by_probe_time(spark, root), keyed_path)
    write_probe_second_counts(spark, keyed_path, out)
    return spark.read.parquet(out)


def probe_keyed_results(spark: SparkSession, root: str) -> DataFrame:
    """Every result re-keyed by its probe."""
    return ops.key_by_probe(read_results(spark, root, ["prb_id", "msm_id", "timestamp", "type", "file_name"]))


def write_probe_keyed_results(spark: SparkSession, root: str, out: str) -> None:
    """Store the re-keyed records so that one probe's records are contiguous.

    Range partitioning on (probe, time) keeps a probe's records together in
    consecutive files while still splitting a probe that holds a large share
    of all rows over several tasks.
    """
    keyed = probe_keyed_results(spark, root)
    (keyed.repartitionByRange("probe_key", "timestamp").sortWithinPartitions("probe_key", "timestamp")
          .write.mode("overwrite").parquet(out))


def failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per probe: results, classified results and failures."""
    return ops.failure_counts(_flagged(spark, root), ["prb_id"])


_ALL = """(SELECT msm_id, prb_id, timestamp, type, "from", sent, rcvd FROM ping_results
  UNION ALL SELECT msm_id, prb_id, timestamp, type, "from", NULL, NULL FROM dns_results
  UNION ALL SELECT msm_id, prb_id, timestamp, type, "from", NULL, NULL FROM traceroute_results)"""

_FLAGGED = f"""(SELECT *,
   CASE WHEN type = 'ping' THEN sent - rcvd END AS packets_lost,
   CASE WHEN type = 'ping' THEN CAST(sent - rcvd AS DOUBLE) / NULLIF(sent, 0) END AS loss_rate,
   CASE WHEN type = 'ping' THEN CAST(sent - rcvd AS DOUBLE) / NULLIF(sent, 0) >= 0.1 END AS is_failure
 FROM {_ALL} a)"""

FAILURE_FLAGS_SQL = f"""
SELECT msm_id, prb_id, timestamp, type, "from" AS origin, packets_lost, loss_rate, is_failure
FROM {_FLAGGED} f
"""

FAILURE_KEYED_SQL = f"""
SELECT COALESCE(CAST(prb_id AS VARCHAR), 'NO_PROBE_ID') AS probe_key,
       COALESCE(CAST(timestamp AS VARCHAR), 'NO_TIMESTAMP') AS time_key, msm_id, type, is_failure
FROM {_FLAGGED} f
"""

RESULTS_PER_PROBE_SECOND_SQL = f"""
SELECT prb_id, timestamp, CAST(COUNT(*) AS BIGINT) AS results FROM {_ALL} a GROUP BY prb_id, timestamp
"""

PROBE_KEYED_SQL = """
SELECT COALESCE(CAST(prb_id AS VARCHAR), 'NO_PROBE_ID') AS probe_key, msm_id, timestamp, type, file_name
FROM (SELECT prb_id, msm_id, timestamp, type, file_name FROM ping_results
      UNION ALL SELECT prb_id, msm_id, timestamp, type, file_name FROM dns_results
      UNION ALL SELECT prb_id, msm_id, timestamp, type, file_name FROM traceroute_results)
"""

FAILURE_COUNTS_SQL = f"""
SELECT prb_id, CAST(COUNT(*) AS BIGINT) AS results, CAST(COUNT(is_failure) AS BIGINT) AS classified,
       CAST(COUNT(*) FILTER (WHERE is_failure) AS BIGINT) AS failures
FROM {_FLAGGED} f GROUP BY prb_id
"""

FAILURE_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT msm_id, prb_id, timestamp // 3600 AS hour, is_failure AS bad FROM {_FLAGGED} f
           WHERE prb_id IS NOT NULL AND timestamp IS NOT NULL AND is_failure IS NOT NULL),
j AS (SELECT p.*, COALESCE((SELECT 2 * COUNT(*) FILTER (o.bad) >= COUNT(*) AND COUNT(*) > 0 FROM p o
                            WHERE o.prb_id = p.prb_id AND o.hour = p.hour AND o.msm_id <> p.msm_id), FALSE) AS probe,
             COALESCE((SELECT 2 * COUNT(*) FILTER (o.bad) >= COUNT(*) AND COUNT(*) > 0 FROM p o
                       WHERE o.msm_id = p.msm_id AND o.hour = p.hour AND o.prb_id <> p.prb_id), FALSE) AS target FROM p)
SELECT msm_id, COUNT(*) AS pings, COUNT(*) FILTER (bad) AS failures, COUNT(*) FILTER (bad AND probe AND NOT target) AS probe_faults,
       COUNT(*) FILTER (bad AND target AND NOT probe) AS target_faults, COUNT(*) FILTER (bad AND probe AND target) AS shared_faults,
       COUNT(*) FILTER (bad AND NOT probe AND NOT target) AS unexplained
FROM j GROUP BY msm_id
"""
