"""Jobs over whole result rows: the canonical table, summary lookup, selections and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.operators import results as ops
from probestats.operators.joins import attach_summary
from probestats.sources.schemas import RESULT_TABLES
from probestats.sources.tables import read_results, read_table

# Parameters of the window selection job: the UTC day 2025-03-04.
WINDOW_START = 1741046400
WINDOW_STOP = 1741132799
WINDOW_TYPES = ["dns", "traceroute"]
PREVIEW_LIMIT = 20


def canonical_results(spark: SparkSession, root: str) -> DataFrame:
    """All ping, DNS and traceroute rows as one typed table with common column names."""
    return ops.canonical_results(read_results(spark, root, ops.RAW_FOR_CANONICAL))


def results_with_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every result with the type and target of its measurement summary."""
    rows = read_results(spark, root, ["file_name", "msm_id", "prb_id", "timestamp", "type"])
    joined = attach_summary(rows, read_table(spark, root, "measurements"))
    return joined.select(
        F.col("file_name").alias("filename"), "msm_id", "prb_id", "timestamp",
        F.when(F.col("has_summary"), F.col("summary_type")).otherwise(F.col("type")).alias("type"),
        F.col("summary_target").alias("target"), "has_summary")


def results_in_window(spark: SparkSession, root: str, start: int = WINDOW_START,
                      stop: int = WINDOW_STOP, types: list[str] | None = None) -> DataFrame:
    """Results of DNS and traceroute measurements within one UTC day, both ends inclusive."""
    rows = read_results(spark, root, ["file_name", "msm_id", "prb_id", "timestamp", "type"])
    ids = ops.measurements_of_types(read_table(spark, root, "measurements"), types or WINDOW_TYPES)
    return (ops.filter_window(rows, start, stop, ids)
            .select(F.col("file_name").alias("filename"), "msm_id", "prb_id", "timestamp", "type"))


def result_preview(spark: SparkSession, root: str, limit: int = PREVIEW_LIMIT) -> DataFrame:
    """The first results in time order with probe, firmware, origin and type."""
    rows = read_results(spark, root, ["timestamp", "prb_id", "msm_id", "fw", "from", "type"])
    return ops.preview(rows, limit).select(
        "timestamp", "prb_id", "msm_id", F.col("fw").alias("firmware"),
        F.col("from").alias("origin"), "type")


def duplicate_result_report(spark: SparkSession, root: str) -> DataFrame:
    """Results stored more than once under one measurement, probe and second.

    Repeated keys are found from the three key columns alone. To be compared,
    each row is cut down to its keys, file name and a 128-bit digest of all its
    columns where it is read, so that whole rows never travel.
    """
    keys = ["msm_id", "prb_id", "timestamp"]
    repeated = ops.repeated_keys(read_results(spark, root, keys))
    frames = []
    for name in RESULT_TABLES:
        t = read_table(spark, root, name)
        whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in t.columns]))
        frames.append(t.select(*keys, "file_name", F.unhex(F.md5(whole)).alias("row_digest")))
    rows = frames[0].unionByName(frames[1]).unionByName(frames[2])
    # Of each partition, only its repeated keys are held in memory, and no row is sorted.
    return ops.duplicate_results(rows.join(repeated.hint("shuffle_hash"), keys, "left_semi"))


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every archived result file with its measurement, type, row count and time span."""
    rows = read_results(spark, root, ["file_name", "msm_id", "type", "timestamp"])
    return ops.file_catalog(rows, read_table(spark, root, "measurements"))


def missing_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Measurement ids that results use but the summary cache lacks."""
    rows = read_results(spark, root, ["msm_id"])
    return ops.missing_summaries(rows, read_table(spark, root, "measurements"))


_ALL = """(SELECT file_name, msm_id, prb_id, timestamp, type, "from", fw FROM ping_results
  UNION ALL SELECT file_name, msm_id, prb_id, timestamp, type, "from", fw FROM dns_results
  UNION ALL SELECT file_name, msm_id, prb_id, timestamp, type, "from", fw FROM traceroute_results)"""


def _rtt(c: str) -> str:
    return f"CASE WHEN {c} >= 0 THEN CAST(round(CAST({c} AS DECIMAL(38,12)), 3) AS DOUBLE) END"


CANONICAL_RESULTS_SQL = f"""
SELECT file_name AS filename, msm_id AS measurement_id, prb_id AS probe_id, timestamp,
       to_timestamp(timestamp) AS ts, type, "from" AS origin, fw AS firmware, af,
       src_addr AS source_address, dst_addr AS destination_address, dst_name AS destination_name,
       proto AS protocol, sent AS packets_sent, rcvd AS packets_received,
       {_rtt('avg')} AS rtt_avg, {_rtt('min')} AS rtt_min, {_rtt('max')} AS rtt_max, step
FROM ping_results
UNION ALL
SELECT file_name, msm_id, prb_id, timestamp, to_timestamp(timestamp), type, "from", fw, af, src_addr,
       dst_addr, dst_name, proto, NULL, NULL, NULL, NULL, NULL, NULL
FROM dns_results
UNION ALL
SELECT file_name, msm_id, prb_id, timestamp, to_timestamp(timestamp), type, "from", fw, af, src_addr,
       dst_addr, dst_name, proto, NULL, NULL, NULL, NULL, NULL, NULL
FROM traceroute_results
"""

RESULTS_WITH_SUMMARY_SQL = f"""
SELECT r.file_name AS filename, r.msm_id, r.prb_id, r.timestamp,
       CASE WHEN m.msm_id IS NOT NULL THEN m.type.name ELSE r.type END AS type,
       m.dst_name AS target, m.msm_id IS NOT NULL AS has_summary
FROM {_ALL} r LEFT JOIN measurements m ON r.msm_id = m.msm_id
"""

RESULTS_IN_WINDOW_SQL = f"""
SELECT file_name AS filename, msm_id, prb_id, timestamp, type
FROM {_ALL} r
WHERE timestamp BETWEEN {WINDOW_START} AND {WINDOW_STOP}
  AND msm_id IN (SELECT msm_id FROM measurements WHERE type.name IN ('dns', 'traceroute'))
"""

RESULT_PREVIEW_SQL = f"""
SELECT timestamp, prb_id, msm_id, fw AS firmware, "from" AS origin, type
FROM {_ALL} r
ORDER BY timestamp ASC NULLS LAST, prb_id ASC NULLS LAST, msm_id ASC NULLS LAST
LIMIT {PREVIEW_LIMIT}
"""

DUPLICATE_RESULT_SQL = """
WITH rows AS (
  SELECT msm_id, prb_id, timestamp, file_name, CAST(p AS VARCHAR) AS row_text FROM ping_results p
  UNION ALL SELECT msm_id, prb_id, timestamp, file_name, CAST(d AS VARCHAR) FROM dns_results d
  UNION ALL SELECT msm_id, prb_id, timestamp, file_name, CAST(t AS VARCHAR) FROM traceroute_results t)
SELECT msm_id, prb_id, timestamp, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT file_name) AS BIGINT) AS files, COUNT(DISTINCT row_text) = 1 AS identical
FROM rows WHERE prb_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY msm_id, prb_id, timestamp HAVING COUNT(*) > 1
"""

FILE_CATALOG_SQL = f"""
WITH f AS (
  SELECT file_name, CAST(COUNT(*) AS BIGINT) AS rows, MIN(msm_id) AS msm_id,
         CAST(COUNT(DISTINCT msm_id) AS BIGINT) AS msm_ids, MIN(type) AS row_type,
         MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
  FROM {_ALL} r GROUP BY file_name)
SELECT f.file_name, f.rows, f.msm_id, f.msm_ids, COALESCE(m.type.name, f.row_type) AS type,
       f.first_timestamp, f.last_timestamp
FROM f LEFT JOIN measurements m ON f.msm_id = m.msm_id
"""

MISSING_SUMMARIES_SQL = f"""
SELECT msm_id, CAST(COUNT(*) AS BIGINT) AS results FROM {_ALL} r
WHERE msm_id IS NOT NULL AND msm_id NOT IN (SELECT msm_id FROM measurements)
GROUP BY msm_id
"""
