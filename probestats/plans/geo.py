"""Geolocation jobs: the newest snapshot, located results and per-country summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.functions.loss import both_counters, loss_measures
from probestats.operators import geo as ops
from probestats.session import ensure_checkpoint_dir
from probestats.operators.failures import flag_failures
from probestats.sources.sinks import write_parquet
from probestats.sources.tables import read_results, read_table


def geo_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All ranges of the newest dated geolocation snapshot."""
    return ops.latest_snapshot(read_table(spark, root, "geo_ranges"))


def _ranges(spark: SparkSession, root: str) -> DataFrame:
    return geo_latest_snapshot(spark, root)


def geo_tag_results(spark: SparkSession, root: str) -> DataFrame:
    """Every result with the location of its origin address (NULL fields when unknown)."""
    rows = read_results(spark, root, ["msm_id", "prb_id", "timestamp", "type", "from"])
    origins = rows.select(F.col("from").alias("origin"))
    located = ops.locate_origins(origins, _ranges(spark, root))
    # Store the small located table once in the shared checkpoint folder; the size check and the
    # join then read it instead of repeating the range join.
    ensure_checkpoint_dir(spark)
    tagged = ops.tag_rows(rows, located.checkpoint())
    return tagged.select("msm_id", "prb_id", "timestamp", "type", F.col("from").alias("origin"),
                         *ops.LOCATION_FIELDS)


def save_geo_tagged_results(spark: SparkSession, root: str, out: str) -> None:
    """Write the located records."""
    write_parquet(geo_tag_results(spark, root), out)


def failures_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts and rate per country of the probe origin.

    Counts are first reduced per origin, so only one row per distinct
    origin meets the range lookup.
    """
    flagged = flag_failures(read_results(spark, root, ["type", "from", "sent", "rcvd"]))
    per_origin = flagged.groupBy(F.col("from").alias("origin")).agg(
        F.count(F.lit(1)).alias("results"), F.count("is_failure").alias("classified"),
        F.count_if(F.col("is_failure")).alias("failures"))
    located = ops.locate_origins(per_origin.select("origin"), _ranges(spark, root))
    joined = per_origin.join(located.select("origin", "cc"), "origin", "left")
    grouped = joined.groupBy("cc").agg(
        F.sum("results").alias("results"), F.sum("classified").alias("classified"),
        F.sum("failures").alias("failures"))
    return grouped.select("cc", "results", "classified", "failures",
                          F.try_divide(F.col("failures").cast("double"),
                                       F.when(F.col("classified") > 0, F.col("classified"))).alias("failure_rate"))


def loss_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Packet loss per country of the probe origin, over pings with both counters."""
    pings = read_table(spark, root, "ping_results").select("from", "sent", "rcvd")
    per_origin = (pings.where(both_counters(F.col("sent"), F.col("rcvd")))
                  .groupBy(F.col("from").alias("origin"))
                  .agg(F.sum("sent").alias("s"), F.sum("rcvd").alias("r")))
    located = ops.locate_origins(per_origin.select("origin"), _ranges(spark, root))
    joined = per_origin.join(located.select("origin", "cc"), "origin", "left")
    grouped = joined.groupBy("cc").agg(F.count("origin").alias("origins"),
                                       F.sum("s").alias("_s"), F.sum("r").alias("_r"))
    return grouped.select("cc", "origins", *loss_measures(F.col("_s"), F.col("_r")))


_LATEST = "(SELECT * FROM geo_ranges WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM geo_ranges))"


def _num(c: str) -> str:
    parts = [f"CAST(string_split({c}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{p} <= 255" for p in parts)
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
            f"THEN CASE WHEN {ok} THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END END")


GEO_LATEST_SNAPSHOT_SQL = f"SELECT * FROM {_LATEST}"

_ALL = """(SELECT msm_id, prb_id, timestamp, type, "from", sent, rcvd FROM ping_results
  UNION ALL SELECT msm_id, prb_id, timestamp, type, "from", NULL, NULL FROM dns_results
  UNION ALL SELECT msm_id, prb_id, timestamp, type, "from", NULL, NULL FROM traceroute_results)"""

_LOC = f"""(SELECT o.origin, g.* FROM (SELECT DISTINCT "from" AS origin, {_num('"from"')} AS n FROM {_ALL} a) o
   JOIN {_LATEST} g ON o.n BETWEEN g.ip_start AND g.ip_end)"""

GEO_TAG_RESULTS_SQL = f"""
SELECT a.msm_id, a.prb_id, a.timestamp, a.type, a."from" AS origin, l.cc, l.country, l.st, l.state, l.city,
       l.postcode, l.lat, l.lng, l.areacode, l.tz, l.metrocode
FROM {_ALL} a LEFT JOIN {_LOC} l ON a."from" = l.origin
"""

FAILURES_BY_COUNTRY_SQL = f"""
WITH f AS (SELECT "from", CASE WHEN type = 'ping' THEN CAST(sent - rcvd AS DOUBLE) / NULLIF(sent, 0) >= 0.1 END AS is_failure
           FROM {_ALL} a),
g AS (SELECT l.cc, CAST(COUNT(*) AS BIGINT) AS results, CAST(COUNT(is_failure) AS BIGINT) AS classified,
             CAST(COUNT(*) FILTER (WHERE is_failure) AS BIGINT) AS failures
      FROM f LEFT JOIN {_LOC} l ON f."from" = l.origin GROUP BY l.cc)
SELECT cc, results, classified, failures, CAST(failures AS DOUBLE) / NULLIF(classified, 0) AS failure_rate FROM g
"""

LOSS_BY_COUNTRY_SQL = f"""
WITH p AS (SELECT "from", sent, rcvd FROM ping_results WHERE sent IS NOT NULL AND rcvd IS NOT NULL),
g AS (SELECT l.cc, CAST(COUNT(DISTINCT p."from") AS BIGINT) AS origins, CAST(SUM(sent) AS BIGINT) AS packets_sent,
             CAST(SUM(rcvd) AS BIGINT) AS packets_received
      FROM p LEFT JOIN {_LOC} l ON p."from" = l.origin GROUP BY l.cc)
SELECT cc, origins, packets_sent, packets_received, packets_sent - packets_received AS packets_lost,
       CAST(packets_sent - packets_received AS DOUBLE) / NULLIF(packets_sent, 0) AS loss_rate FROM g
"""
