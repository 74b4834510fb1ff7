"""Packet-loss jobs over ping results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.functions.timeutil import utc_date
from probestats.operators import loss
from probestats.operators.joins import attach_summary
from probestats.sources.sinks import write_json, write_tsv
from probestats.sources.tables import read_table

PING_COUNTER_COLUMNS = ["msm_id", "prb_id", "timestamp", "type", "from", "af", "sent", "rcvd"]


def _pings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ping_results").select(*[F.col(f"`{c}`") for c in PING_COUNTER_COLUMNS])


def origin_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Packet loss per origin address over all ping rows.

    The empty string and NULL are origins of their own; an origin whose rows
    all lack a counter is listed with NULL measures.
    """
    return loss.loss_by_origin(_pings(spark, root), keep_invalid=True)


def save_origin_loss_report(spark: SparkSession, root: str, out: str) -> None:
    """Run the origin loss job and save one JSON record per origin."""
    write_json(origin_loss_report(spark, root), out)


def origin_loss_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many origins the loss job sees and how many keep a usable figure."""
    return loss.loss_key_counts(origin_loss_report(spark, root))


def probe_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Loss per probe over valid pings (NULL probe is one group)."""
    return loss.loss_by_probe(_pings(spark, root))


def save_probe_loss_report(spark: SparkSession, root: str, out: str) -> None:
    """Tab-separated lines: probe, sent, received, lost, rate."""
    write_tsv(probe_loss_report(spark, root), out)


def prefix16_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Loss per IPv4 /16 origin prefix over valid IPv4 pings."""
    return loss.loss_by_prefix16(_pings(spark, root))


def save_prefix16_loss_report(spark: SparkSession, root: str, out: str) -> None:
    """Tab-separated lines: prefix, sent, received, lost, rate."""
    write_tsv(prefix16_loss_report(spark, root), out)


def loss_by_measurement_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily loss per ping measurement, labelled with the summary's target.

    Aggregation runs first and the target lookup joins the small per-day
    result, not the raw rows.
    """
    daily = loss.packet_totals(
        _pings(spark, root),
        ["msm_id", utc_date(F.col("timestamp")).alias("day")],
        extra=[F.count(F.lit(1)).alias("results")],
    )
    labelled = attach_summary(daily, read_table(spark, root, "measurements"))
    return labelled.select(
        "msm_id", "day", F.col("summary_target").alias("target"), "results",
        "packets_sent", "packets_received", "packets_lost", "loss_rate")


def _valid(sent: str = "sent", rcvd: str = "rcvd") -> str:
    return f"{sent} IS NOT NULL AND {rcvd} IS NOT NULL"


# Reference SQL (DuckDB dialect) for the jobs above, over the tables as views.
ORIGIN_LOSS_SQL = f"""
WITH g AS (
  SELECT "from" AS origin,
         CAST(SUM(CASE WHEN {_valid()} THEN sent END) AS BIGINT) AS packets_sent,
         CAST(SUM(CASE WHEN {_valid()} THEN rcvd END) AS BIGINT) AS packets_received
  FROM ping_results GROUP BY "from")
SELECT origin, packets_sent, packets_received, packets_sent - packets_received AS packets_lost,
       CAST(packets_sent - packets_received AS DOUBLE) / NULLIF(packets_sent, 0) AS loss_rate
FROM g
"""

ORIGIN_LOSS_KEY_COUNTS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS origins_total,
       CAST(COUNT(v) AS BIGINT) AS origins_valid
FROM (SELECT "from", MAX(CASE WHEN {_valid()} THEN 1 END) AS v FROM ping_results GROUP BY "from")
"""

PROBE_LOSS_SQL = f"""
WITH g AS (
  SELECT prb_id AS probe_id, CAST(SUM(sent) AS BIGINT) AS packets_sent,
         CAST(SUM(rcvd) AS BIGINT) AS packets_received
  FROM ping_results WHERE type = 'ping' AND {_valid()} GROUP BY prb_id)
SELECT probe_id, packets_sent, packets_received, packets_sent - packets_received AS packets_lost,
       CAST(packets_sent - packets_received AS DOUBLE) / NULLIF(packets_sent, 0) AS loss_rate
FROM g
"""

PREFIX16_LOSS_SQL = f"""
WITH g AS (
  SELECT split_part("from", '.', 1) || '.' || split_part("from", '.', 2) AS prefix,
         CAST(SUM(sent) AS BIGINT) AS packets_sent, CAST(SUM(rcvd) AS BIGINT) AS packets_received
  FROM ping_results
  WHERE type = 'ping' AND af = 4 AND {_valid()}
    AND regexp_full_match("from", '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
  GROUP BY 1)
SELECT prefix, packets_sent, packets_received, packets_sent - packets_received AS packets_lost,
       CAST(packets_sent - packets_received AS DOUBLE) / NULLIF(packets_sent, 0) AS loss_rate
FROM g
"""

LOSS_BY_MEASUREMENT_DAY_SQL = f"""
WITH g AS (
  SELECT msm_id, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(COUNT(*) AS BIGINT) AS results,
         CAST(SUM(sent) AS BIGINT) AS packets_sent, CAST(SUM(rcvd) AS BIGINT) AS packets_received
  FROM ping_results WHERE {_valid()} GROUP BY 1, 2)
SELECT g.msm_id, g.day, m.dst_name AS target, g.results, g.packets_sent, g.packets_received,
       g.packets_sent - g.packets_received AS packets_lost,
       CAST(g.packets_sent - g.packets_received AS DOUBLE) / NULLIF(g.packets_sent, 0) AS loss_rate
FROM g LEFT JOIN measurements m ON g.msm_id = m.msm_id
"""


def origin_loss_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The origin loss job straight from JSON-lines result files (a file, folder or glob).

    Lines are read as text, unwrapped and parsed against the declared result
    schema; lines without a result object are left out (see
    ``probestats.sources.files.unreadable_result_lines`` for the quarantine).
    """
    from probestats.sources.files import parse_result_records, read_result_lines

    records = parse_result_records(read_result_lines(spark, paths))
    return loss.loss_by_origin(records.select("from", "sent", "rcvd"), keep_invalid=True)
