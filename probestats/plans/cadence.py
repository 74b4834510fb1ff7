"""Time-between-results jobs: gap tables, distributions, outages and origin changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.functions.timeutil import utc_date
from probestats.operators import cadence as ops
from probestats.sources.tables import read_results, read_table

# Rank accuracy of the approximate percentile sketch (relative rank error 1/accuracy).
APPROX_ACCURACY = 10000
APPROX_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _probe_gaps(spark: SparkSession, root: str) -> DataFrame:
    rows = read_results(spark, root, ["prb_id", "timestamp"])
    return ops.series_gaps(rows, ["prb_id"])


def interarrival_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct gap between consecutive results of a probe, with how often it occurs."""
    return ops.compact_gaps(_probe_gaps(spark, root))


def gap_ecdf(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative share of probe gaps at or below each distinct gap."""
    return ops.gap_ecdf(interarrival_gaps(spark, root))


def gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """One-second histogram of probe gaps from the smallest to the largest."""
    return ops.gap_histogram(interarrival_gaps(spark, root))


def probe_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, percentiles, mode and the percentile rank of 30 s of all probe gaps."""
    return ops.gap_summary(interarrival_gaps(spark, root), score=30)


def approx_gap_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of probe gaps from a mergeable quantile sketch.

    Each task folds its gaps into a small sketch and only sketches are
    merged, so no gap value is shuffled or ranked globally.
    """
    gaps = ops.expand_gaps(_probe_gaps(spark, root))
    names = ["p10", "p25", "p50", "p75", "p90"]
    agg = gaps.agg(F.count(F.lit(1)).alias("num_gaps"),
                   F.percentile_approx("gap", list(APPROX_PERCENTILES), APPROX_ACCURACY).alias("_p"))
    return agg.select("num_gaps", *[F.get(F.col("_p"), i).alias(n) for i, n in enumerate(names)])


def gap_summary_by_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement: gaps within each probe's series, their median, mode and maximum."""
    rows = read_results(spark, root, ["msm_id", "prb_id", "timestamp"])
    gaps = ops.series_gaps(rows, ["msm_id", "prb_id"])
    return ops.per_key_gap_summary(ops.compact_gaps(gaps, ["msm_id"]), "msm_id")


def probe_outage_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Periods longer than three intervals in which a probe sent no ping result for a measurement."""
    pings = read_table(spark, root, "ping_results").select("prb_id", "msm_id", "timestamp", "step")
    present = pings.where(F.col("prb_id").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("step").isNotNull() & F.col("msm_id").isNotNull())
    seconds = present.groupBy("prb_id", "msm_id", "timestamp").agg(F.max("step").alias("step"))
    linked = ops.previous_row(seconds, ["prb_id", "msm_id"], ["timestamp"], [])
    gap = F.col("timestamp") - F.col("_prev.timestamp")
    return (linked.where(F.col("_prev").isNotNull() & (gap > F.col("step") * 3))
            .select("prb_id", "msm_id", F.col("_prev.timestamp").alias("gap_start"),
                    F.col("timestamp").alias("gap_end"), gap.alias("gap_seconds")))


def probe_origin_changes(spark: SparkSession, root: str) -> DataFrame:
    """When a probe's public IPv4 origin changed, from its ping results."""
    pings = read_table(spark, root, "ping_results").select("prb_id", "timestamp", "af", "from")
    rows = (pings.where((F.col("af") == 4) & F.col("prb_id").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("from").isNotNull() & (F.col("from") != ""))
            .select("prb_id", "timestamp", F.col("from").alias("origin")).distinct())
    linked = ops.previous_row(rows, ["prb_id"], ["timestamp", "origin"], [])
    return (linked.where(F.col("_prev").isNotNull() & (F.col("_prev.origin") != F.col("origin")))
            .select("prb_id", F.col("timestamp").alias("changed_at"),
                    F.col("_prev.origin").alias("old_origin"), F.col("origin").alias("new_origin")))


def _gap_rows(keys: str) -> str:
    return f"""
r AS (SELECT msm_id, prb_id, timestamp FROM ping_results UNION ALL SELECT msm_id, prb_id, timestamp FROM dns_results
      UNION ALL SELECT msm_id, prb_id, timestamp FROM traceroute_results),
c AS (SELECT {keys}, timestamp, COUNT(*) AS n FROM r WHERE prb_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
g AS (SELECT {keys}, 0 AS gap, n - 1 AS weight FROM c WHERE n > 1
      UNION ALL SELECT {keys}, timestamp - lag(timestamp) OVER (PARTITION BY {keys} ORDER BY timestamp), 1 FROM c),
e AS (SELECT {keys}, gap FROM g WHERE gap IS NOT NULL AND weight = 1
      UNION ALL SELECT {keys}, 0 FROM (SELECT {keys}, unnest(range(weight)) FROM g WHERE gap = 0 AND weight > 1 AND gap IS NOT NULL))"""


INTERARRIVAL_GAPS_SQL = f"""
WITH {_gap_rows('prb_id')}
SELECT CAST(gap AS BIGINT) AS gap, CAST(SUM(weight) AS BIGINT) AS weight FROM g WHERE gap IS NOT NULL GROUP BY gap
"""

GAP_ECDF_SQL = f"""
WITH {_gap_rows('prb_id')},
k AS (SELECT gap, SUM(weight) AS w FROM g WHERE gap IS NOT NULL GROUP BY gap)
SELECT CAST(gap AS BIGINT) AS gap, SUM(w) OVER (ORDER BY gap) / SUM(w) OVER () AS share FROM k
"""

GAP_HISTOGRAM_SQL = f"""
WITH {_gap_rows('prb_id')},
k AS (SELECT gap, SUM(weight) AS w FROM g WHERE gap IS NOT NULL GROUP BY gap),
b AS (SELECT MIN(gap) AS lo, MAX(gap) AS hi FROM k)
SELECT CAST(CASE WHEN hi > lo THEN GREATEST(lo, LEAST(gap, hi - 1)) ELSE lo END AS BIGINT) AS bin_start,
       CAST(SUM(w) AS BIGINT) AS frequency
FROM k, b GROUP BY 1
"""

PROBE_GAP_SUMMARY_SQL = f"""
WITH {_gap_rows('prb_id')},
k AS (SELECT gap, SUM(weight) AS w FROM g WHERE gap IS NOT NULL GROUP BY gap),
m AS (SELECT gap AS mode, CAST(w AS BIGINT) AS mode_count FROM k ORDER BY w DESC, gap ASC LIMIT 1),
q AS (SELECT CAST(COUNT(*) AS BIGINT) AS num_gaps,
             quantile_cont(gap, [0.1, 0.2, 0.25, 0.5, 0.75, 0.9]) AS p,
             COUNT(*) FILTER (WHERE gap < 30) AS l, COUNT(*) FILTER (WHERE gap <= 30) AS rr FROM e)
SELECT num_gaps, p[1] AS p10, p[2] AS p20, p[3] AS p25, p[4] AS p50, p[5] AS p75, p[6] AS p90,
       CAST(m.mode AS BIGINT) AS mode, m.mode_count,
       (l + rr + CASE WHEN rr > l THEN 1 ELSE 0 END) * 50.0 / NULLIF(num_gaps, 0) AS rank_30
FROM q LEFT JOIN m ON TRUE
"""

GAP_SUMMARY_BY_MEASUREMENT_SQL = f"""
WITH {_gap_rows('msm_id, prb_id')},
k AS (SELECT msm_id, gap, SUM(weight) AS w FROM g WHERE gap IS NOT NULL GROUP BY ALL),
md AS (SELECT msm_id, gap AS gap_mode FROM (
         SELECT msm_id, gap, row_number() OVER (PARTITION BY msm_id ORDER BY w DESC, gap ASC) AS rn FROM k) WHERE rn = 1),
s AS (SELECT msm_id, CAST(COUNT(*) AS BIGINT) AS num_gaps, quantile_cont(gap, 0.5) AS gap_median,
             CAST(MAX(gap) AS BIGINT) AS gap_max FROM e GROUP BY msm_id)
SELECT s.msm_id, s.num_gaps, s.gap_median, CAST(md.gap_mode AS BIGINT) AS gap_mode, s.gap_max
FROM s JOIN md ON s.msm_id = md.msm_id
"""

PROBE_OUTAGE_INTERVALS_SQL = """
WITH s AS (SELECT prb_id, msm_id, timestamp, MAX(step) AS step FROM ping_results
           WHERE prb_id IS NOT NULL AND timestamp IS NOT NULL AND step IS NOT NULL AND msm_id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(timestamp) OVER (PARTITION BY prb_id, msm_id ORDER BY timestamp) AS prev FROM s)
SELECT prb_id, msm_id, prev AS gap_start, timestamp AS gap_end, timestamp - prev AS gap_seconds
FROM l WHERE prev IS NOT NULL AND timestamp - prev > 3 * step
"""

PROBE_ORIGIN_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT prb_id, timestamp, "from" AS origin FROM ping_results
           WHERE af = 4 AND prb_id IS NOT NULL AND timestamp IS NOT NULL AND "from" IS NOT NULL AND "from" <> ''),
l AS (SELECT *, lag(origin) OVER (PARTITION BY prb_id ORDER BY timestamp, origin) AS prev FROM d)
SELECT prb_id, timestamp AS changed_at, prev AS old_origin, origin AS new_origin
FROM l WHERE prev IS NOT NULL AND prev <> origin
"""


def probe_firmware_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each probe's firmware version changed, from all its results in time order."""
    rows = (read_results(spark, root, ["prb_id", "timestamp", "fw"])
            .where(F.col("prb_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("fw").isNotNull())
            .select("prb_id", "timestamp", "fw").distinct())
    linked = ops.previous_row(rows, ["prb_id"], ["timestamp", "fw"], [])
    return (linked.where(F.col("_prev").isNotNull() & (F.col("_prev.fw") != F.col("fw")))
            .select("prb_id", F.col("timestamp").alias("changed_at"), F.col("_prev.fw").alias("old_fw"),
                    F.col("fw").alias("new_fw")))


PROBE_FIRMWARE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT prb_id, timestamp, fw FROM (
             SELECT prb_id, timestamp, fw FROM ping_results UNION ALL SELECT prb_id, timestamp, fw FROM dns_results
             UNION ALL SELECT prb_id, timestamp, fw FROM traceroute_results)
           WHERE prb_id IS NOT NULL AND timestamp IS NOT NULL AND fw IS NOT NULL),
l AS (SELECT *, lag(fw) OVER (PARTITION BY prb_id ORDER BY timestamp, fw) AS prev FROM d)
SELECT prb_id, timestamp AS changed_at, prev AS old_fw, fw AS new_fw FROM l WHERE prev IS NOT NULL AND prev <> fw
"""


def probe_daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per probe, ping measurement and UTC day: results received against results expected from the interval.

    Distinct seconds count once (repeated rows collapse); the expected number
    is whole intervals per day (86,400 div step, the largest step seen that
    day); availability is capped at 1, and NULL for an interval longer than a day.
    """
    pings = read_table(spark, root, "ping_results").select("prb_id", "msm_id", "timestamp", "step")
    rows = pings.where(F.col("prb_id").isNotNull() & F.col("timestamp").isNotNull() & (F.col("step") > 0))
    per_second = rows.groupBy("prb_id", "msm_id", "timestamp").agg(F.max("step").alias("step"))
    daily = per_second.groupBy("prb_id", "msm_id", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("results"), F.max("step").alias("step"))
    expected = F.floor(F.lit(86400) / F.col("step")).cast("bigint")
    return daily.select("prb_id", "msm_id", "day", "results", "step", expected.alias("expected"),
                        F.when(expected > 0, F.least(F.lit(1.0), F.try_divide("results", expected))).alias("availability"))


PROBE_DAILY_AVAILABILITY_SQL = """
WITH s AS (SELECT prb_id, msm_id, timestamp, MAX(step) AS step FROM ping_results
           WHERE prb_id IS NOT NULL AND timestamp IS NOT NULL AND step > 0 GROUP BY ALL),
d AS (SELECT prb_id, msm_id, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day,
             CAST(COUNT(*) AS BIGINT) AS results, MAX(step) AS step FROM s GROUP BY ALL)
SELECT prb_id, msm_id, day, results, step, CAST(86400 // step AS BIGINT) AS expected,
       CASE WHEN step <= 86400 THEN LEAST(1.0, results / CAST(86400 // step AS DOUBLE)) END AS availability
FROM d
"""
