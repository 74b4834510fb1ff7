"""Ping and traceroute jobs: details, packets, the ping export and RTT statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.functions.loss import loss_rate
from probestats.functions.rtt import clean_rtt
from probestats.functions.timeutil import utc_date
from probestats.operators import ping as ops
from probestats.operators import routes
from probestats.operators import traceroute as tr
from probestats.operators.joins import attach_summary
from probestats.sources.sinks import write_csv
from probestats.sources.tables import read_table

PING_TABLE_COLUMNS = ["Filename", "Measurement_ID", "Probe_ID", "Timestamp", "Target", "Loss_rate",
                      "Packets_sent", "Packets_received", "RTT_avg"]


def ping_details(spark: SparkSession, root: str) -> DataFrame:
    """Per ping result: family, duplicates, RTT statistics, counters, size, destination, interval."""
    return ops.ping_details(read_table(spark, root, "ping_results"))


def ping_packets(spark: SparkSession, root: str) -> DataFrame:
    """One row per ping packet with RTT, duplicate and loss marks, error, TTL and source."""
    return ops.ping_packets(read_table(spark, root, "ping_results"))


def as_ping_table(pings: DataFrame) -> DataFrame:
    """The columns of the ping export, of pings with their summary attached."""
    return pings.select(F.col("file_name").alias("Filename"), F.col("msm_id").alias("Measurement_ID"),
                        F.col("prb_id").alias("Probe_ID"), F.col("timestamp").alias("Timestamp"),
                        F.col("summary_target").alias("Target"),
                        loss_rate(F.col("sent"), F.col("rcvd")).alias("Loss_rate"),
                        F.col("sent").alias("Packets_sent"), F.col("rcvd").alias("Packets_received"),
                        clean_rtt(F.col("avg")).alias("RTT_avg"))


def ping_table_export(spark: SparkSession, root: str, probe_id: int | None = None) -> DataFrame:
    """The ping export: one row per ping with file, ids, time, target, loss rate, counters and RTT.

    A row is a ping when its summary says so (its own type when there is no
    summary). ``probe_id`` keeps a single probe; None keeps all.
    """
    pings = read_table(spark, root, "ping_results").select(
        "file_name", "msm_id", "prb_id", "timestamp", "type", "sent", "rcvd", "avg")
    if probe_id is not None:
        pings = pings.where(F.col("prb_id") == F.lit(probe_id))
    joined = attach_summary(pings, read_table(spark, root, "measurements"))
    return as_ping_table(joined.where(F.coalesce("summary_type", "type") == "ping"))


def save_ping_table(spark: SparkSession, root: str, out: str, probe_id: int | None = None) -> None:
    """Write the ping export as CSV with its header, NULL printed as ``None``."""
    write_csv(ping_table_export(spark, root, probe_id), out)


def rtt_stats_by_target_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily RTT statistics per ping target from answered, non-duplicate packets."""
    pings = read_table(spark, root, "ping_results").select("msm_id", "timestamp", "result")
    labelled = attach_summary(pings.where(F.col("timestamp").isNotNull()), read_table(spark, root, "measurements"))
    packets = labelled.select(F.col("summary_target").alias("target"),
                              utc_date(F.col("timestamp")).alias("day"), F.inline("result"))
    return ops.rtt_stats(packets, ["target", "day"]).select(
        "target", "day", "packets", "rtt_min", "rtt_max", "rtt_mean", "rtt_median")


def traceroute_details(spark: SparkSession, root: str) -> DataFrame:
    """Per traceroute: destination, timing, hop count, last-hop RTT and answer flags."""
    return tr.traceroute_details(read_table(spark, root, "traceroute_results"))


def route_stability(spark: SparkSession, root: str) -> DataFrame:
    """How often and how far the route from each probe to each traceroute target changes."""
    return routes.route_stability(read_table(spark, root, "traceroute_results").select("msm_id", "prb_id", "timestamp", "result"))


def traceroute_path_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily traceroute outcome per measurement."""
    return tr.path_summary(traceroute_details(spark, root))


_MEDIAN = "list_aggregate(list_transform(list_filter(result, lambda p: p.rtt IS NOT NULL AND COALESCE(p.dup, 0) <> 1), lambda p: p.rtt), 'median')"


def _nneg(c: str) -> str:
    return f"CASE WHEN {c} >= 0 THEN {c} END"


PING_DETAILS_SQL = f"""
SELECT msm_id, prb_id, timestamp, af, dup AS duplicates, {_nneg('avg')} AS rtt_average,
       CASE WHEN len(list_filter(result, lambda p: p.rtt IS NOT NULL AND COALESCE(p.dup, 0) <> 1)) > 0 THEN {_MEDIAN} END AS rtt_median,
       {_nneg('min')} AS rtt_min, {_nneg('max')} AS rtt_max, sent AS packets_sent, rcvd AS packets_received,
       size AS packet_size, dst_name AS destination_name, dst_addr AS destination_address, step
FROM ping_results
"""

PING_PACKETS_SQL = """
SELECT msm_id, prb_id, timestamp, CAST(i - 1 AS INT) AS packet_index, result[i].rtt AS rtt,
       COALESCE(result[i].dup, 0) AS dup, COALESCE(result[i].x = '*', FALSE) AS lost, result[i].error AS error,
       COALESCE(result[i].ttl, ttl) AS ttl, COALESCE(result[i].src_addr, src_addr) AS source_address
FROM (SELECT *, generate_subscripts(result, 1) AS i FROM ping_results WHERE len(result) > 0)
"""

PING_TABLE_EXPORT_SQL = """
SELECT p.file_name AS Filename, p.msm_id AS Measurement_ID, p.prb_id AS Probe_ID, p.timestamp AS Timestamp,
       m.dst_name AS Target, CAST(p.sent - p.rcvd AS DOUBLE) / NULLIF(p.sent, 0) AS Loss_rate,
       p.sent AS Packets_sent, p.rcvd AS Packets_received,
       CASE WHEN p.avg >= 0 THEN CAST(round(CAST(p.avg AS DECIMAL(38,12)), 3) AS DOUBLE) END AS RTT_avg
FROM ping_results p LEFT JOIN measurements m ON p.msm_id = m.msm_id
WHERE COALESCE(m.type.name, p.type) = 'ping'
"""

RTT_STATS_BY_TARGET_DAY_SQL = """
WITH k AS (
  SELECT m.dst_name AS target, CAST(to_timestamp(p.timestamp) AT TIME ZONE 'UTC' AS DATE) AS day,
         unnest(p.result) AS pk
  FROM ping_results p LEFT JOIN measurements m ON p.msm_id = m.msm_id WHERE p.timestamp IS NOT NULL)
SELECT target, day, CAST(COUNT(*) AS BIGINT) AS packets, MIN(pk.rtt) AS rtt_min, MAX(pk.rtt) AS rtt_max,
       AVG(pk.rtt) AS rtt_mean, quantile_cont(pk.rtt, 0.5) AS rtt_median
FROM k WHERE pk.rtt IS NOT NULL AND COALESCE(pk.dup, 0) <> 1 GROUP BY target, day
"""

_LAST = "result[len(result)].result"

TRACEROUTE_DETAILS_SQL = f"""
SELECT msm_id, prb_id, timestamp, af, dst_name AS destination_name, dst_addr AS destination_address,
       src_addr AS source_address, endtime AS end_time, to_timestamp(endtime) AS end_time_timestamp, paris_id, size,
       proto AS protocol, CAST(len(result) AS INT) AS total_hops,
       CASE WHEN len(result) > 0 AND len(list_filter({_LAST}, lambda r: r.rtt IS NOT NULL)) > 0
            THEN list_aggregate(list_filter(list_transform({_LAST}, lambda r: r.rtt), lambda x: x IS NOT NULL), 'median') END AS last_rtt,
       CASE WHEN len(result) > 0 THEN COALESCE(len(list_filter({_LAST}, lambda r: COALESCE(r."from" = dst_addr, FALSE))) > 0, FALSE) END
         AS destination_ip_responded,
       CASE WHEN len(result) > 0 THEN COALESCE(len(list_filter({_LAST}, lambda r: r.rtt IS NOT NULL)) > 0, FALSE) END
         AS last_hop_responded
FROM traceroute_results
"""

TRACEROUTE_PATH_SUMMARY_SQL = f"""
SELECT msm_id, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS traceroutes,
       CAST(COUNT(*) FILTER (WHERE destination_ip_responded) AS BIGINT) AS reached,
       CAST(COUNT(*) FILTER (WHERE last_hop_responded) AS BIGINT) AS last_hop_answered,
       AVG(total_hops) AS mean_hops
FROM ({TRACEROUTE_DETAILS_SQL}) d WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def traceroute_hop_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per traceroute measurement and hop number: how many replies came back and how many were lost."""
    return tr.hop_loss(read_table(spark, root, "traceroute_results").select("msm_id", "result"))


TRACEROUTE_HOP_LOSS_SQL = """
WITH h AS (SELECT msm_id, unnest(result) AS h FROM traceroute_results),
t AS (SELECT msm_id, h.hop AS hop, CAST(COUNT(*) AS BIGINT) AS traceroutes FROM h GROUP BY ALL),
r AS (SELECT msm_id, h.hop AS hop, unnest(h.result) AS r FROM h),
g AS (SELECT msm_id, hop, CAST(COUNT(*) AS BIGINT) AS replies,
             CAST(COUNT(*) FILTER (WHERE r.x = '*') AS BIGINT) AS lost,
             CAST(COUNT(*) FILTER (WHERE r.rtt IS NOT NULL) AS BIGINT) AS answered,
             quantile_cont(r.rtt, 0.5) AS rtt_median
      FROM r GROUP BY ALL)
SELECT t.msm_id, t.hop, t.traceroutes, COALESCE(g.replies, 0) AS replies, COALESCE(g.lost, 0) AS lost,
       COALESCE(g.answered, 0) AS answered, CAST(g.lost AS DOUBLE) / NULLIF(g.replies, 0) AS loss_share, g.rtt_median
FROM t LEFT JOIN g ON t.msm_id = g.msm_id AND t.hop IS NOT DISTINCT FROM g.hop
"""
