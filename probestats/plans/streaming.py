"""Streaming jobs run to completion over the tables, returning their final tables.

Each run uses fresh folders below the shared checkpoint root for its
progress checkpoint and output, consumes everything available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probestats.operators import archive as archive_ops
from probestats.session import unique_subdir
from probestats.sources.tables import read_results
from probestats.streaming import jobs
from probestats.streaming.versioned import table_glob


def streaming_origin_loss(spark: SparkSession, root: str) -> DataFrame:
    """The origin loss report maintained by a stream over the ping results."""
    base = unique_subdir(spark, "origin-loss")
    query = jobs.start_origin_loss(spark, table_glob(root, "ping_results"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return jobs.current_origin_loss(spark, f"{base}/table")


def streaming_hourly_failures(spark: SparkSession, root: str) -> DataFrame:
    """Ping failures per UTC hour maintained by a stream over the ping results."""
    base = unique_subdir(spark, "hourly-failures")
    query = jobs.start_hourly_failures(spark, table_glob(root, "ping_results"), f"{base}/table",
                                       f"{base}/checkpoint")
    query.awaitTermination()
    return jobs.current_hourly_failures(spark, f"{base}/table")


def streaming_probe_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each probe kept reporting, maintained by a stream over the ping results."""
    base = unique_subdir(spark, "probe-sessions")
    query = jobs.start_probe_sessions(spark, table_glob(root, "ping_results"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return jobs.current_probe_sessions(spark, f"{base}/table")


def streaming_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows added by a stream over the landing result lines."""
    base = unique_subdir(spark, "archive-ingest")
    stored = archive_ops.stored_days(read_results(spark, root, ["file_name"]))
    query = jobs.start_archive_ingest(spark, table_glob(root, "result_lines"), stored, f"{base}/archive",
                                      f"{base}/quarantine", f"{base}/checkpoint")
    query.awaitTermination()
    stored.unpersist()  # the stream kept it for its batches
    return archive_ops.read_archive(spark, f"{base}/archive").select(*archive_ops.ARCHIVE_COLUMNS)


# Reference SQL (DuckDB) for the final table of the hourly failure stream.
STREAMING_HOURLY_FAILURES_SQL = """
WITH p AS (SELECT *, CASE WHEN type = 'ping' THEN CAST(sent - rcvd AS DOUBLE) / NULLIF(sent, 0) >= 0.1 END AS flag
           FROM ping_results WHERE timestamp IS NOT NULL)
SELECT to_timestamp(timestamp - timestamp % 3600) AS hour,
       CAST(COUNT(*) FILTER (WHERE type = 'ping') AS BIGINT) AS pings,
       CAST(COUNT(flag) AS BIGINT) AS classified, CAST(COUNT(*) FILTER (WHERE flag) AS BIGINT) AS failures
FROM p GROUP BY 1
"""

# Reference SQL (DuckDB) for the final table of the probe session stream.
STREAMING_PROBE_SESSIONS_SQL = """
WITH p AS (SELECT prb_id, timestamp AS t, msm_id FROM ping_results WHERE prb_id IS NOT NULL AND timestamp IS NOT NULL),
b AS (SELECT *, COALESCE(t - lag(t) OVER (PARTITION BY prb_id ORDER BY t) > 3600, TRUE) AS begins FROM p),
n AS (SELECT *, SUM(CAST(begins AS INT)) OVER (PARTITION BY prb_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT prb_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS results, COUNT(DISTINCT msm_id) AS measurements
FROM n GROUP BY prb_id, session
"""
