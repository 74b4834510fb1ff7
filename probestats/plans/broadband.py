"""Broadband reliability jobs over hourly UDP latency records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probestats.operators import broadband as ops
from probestats.operators.shifts import loss_shifts
from probestats.sources.sinks import write_parquet
from probestats.sources.tables import read_table


def hourly_loss(spark: SparkSession, root: str) -> DataFrame:
    """Packet loss per broadband unit and UTC hour."""
    return ops.hourly_loss(read_table(spark, root, "udp_latency"))


def hourly_loss_with_unit_info(spark: SparkSession, root: str) -> DataFrame:
    """Hourly unit loss with the unit's ISP, technology and region."""
    return ops.attach_unit_info(hourly_loss(spark, root), read_table(spark, root, "unit_info"))


def hourly_loss_by_isp(spark: SparkSession, root: str) -> DataFrame:
    """Per ISP: unit-hours, lossy unit-hours and pooled loss."""
    return ops.loss_by_isp(hourly_loss_with_unit_info(spark, root))


def hourly_loss_by_isp_peak(spark: SparkSession, root: str) -> DataFrame:
    """The per-ISP loss summary over the evening peak hours 19-22 UTC."""
    return ops.loss_by_isp(hourly_loss_with_unit_info(spark, root), ops.PEAK_HOURS)


def broadband_loss_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Loss from all units down through region and provider to the single unit, with each group's share of the lost packets."""
    return ops.loss_drilldown(hourly_loss_with_unit_info(spark, root))


def broadband_loss_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When the daily loss of a broadband unit shifted, as periods of steady loss."""
    return loss_shifts(hourly_loss(spark, root))


def isp_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Availability, outages and the time between them per broadband provider."""
    return ops.isp_reliability(hourly_loss_with_unit_info(spark, root))


def multihoming_experiment(spark: SparkSession, root: str) -> DataFrame:
    """Per region: lossy share of single-homed unit-hours versus simulated two-provider pairs."""
    return ops.multihoming_estimate(hourly_loss_with_unit_info(spark, root))


def run_loss_pipeline(spark: SparkSession, root: str, out: str) -> None:
    """Write the staged data sets of the broadband loss study below ``out``.

    The hourly table and its join with unit information are stored once and
    the per-ISP summaries read the stored join, as later jobs would.
    """
    write_parquet(hourly_loss(spark, root), f"{out}/hourly")
    hourly = spark.read.parquet(f"{out}/hourly")
    write_parquet(ops.attach_unit_info(hourly, read_table(spark, root, "unit_info")), f"{out}/hourly_with_unit_info")
    joined = spark.read.parquet(f"{out}/hourly_with_unit_info")
    write_parquet(ops.loss_by_isp(joined), f"{out}/loss_by_isp")
    write_parquet(ops.loss_by_isp(joined, ops.PEAK_HOURS), f"{out}/loss_by_isp_peak")
    write_parquet(ops.multihoming_estimate(joined), f"{out}/multihoming")


_HOURLY = """
SELECT unit_id, date_trunc('hour', dtime) AS hour, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(SUM(successes + failures) AS BIGINT) AS packets_sent, CAST(SUM(successes) AS BIGINT) AS packets_received
FROM udp_latency WHERE successes IS NOT NULL AND failures IS NOT NULL GROUP BY 1, 2"""

HOURLY_LOSS_SQL = f"""
SELECT unit_id, hour, records, packets_sent, packets_received, packets_sent - packets_received AS packets_lost,
       CAST(packets_sent - packets_received AS DOUBLE) / NULLIF(packets_sent, 0) AS loss_rate
FROM ({_HOURLY})
"""

HOURLY_LOSS_WITH_UNIT_INFO_SQL = f"""
SELECT h.unit_id, h.hour, u.isp, u.technology, u.region, h.packets_sent, h.packets_received,
       h.packets_sent - h.packets_received AS packets_lost,
       CAST(h.packets_sent - h.packets_received AS DOUBLE) / NULLIF(h.packets_sent, 0) AS loss_rate
FROM ({_HOURLY}) h JOIN unit_info u ON h.unit_id = u.unit_id
"""


def _by_isp(where: str) -> str:
    return f"""
WITH j AS ({HOURLY_LOSS_WITH_UNIT_INFO_SQL}),
g AS (SELECT lower(regexp_replace(isp, '^\\s+|\\s+$', '', 'g')) AS isp, CAST(COUNT(*) AS BIGINT) AS unit_hours,
             CAST(COUNT(*) FILTER (WHERE packets_lost > 0) AS BIGINT) AS lossy_unit_hours,
             CAST(SUM(packets_sent) AS BIGINT) AS packets_sent, CAST(SUM(packets_received) AS BIGINT) AS packets_received
      FROM j {where} GROUP BY 1)
SELECT isp, unit_hours, lossy_unit_hours, packets_sent, packets_received, packets_sent - packets_received AS packets_lost,
       CAST(packets_sent - packets_received AS DOUBLE) / NULLIF(packets_sent, 0) AS loss_rate FROM g
"""


BROADBAND_LOSS_DRILLDOWN_SQL = f"""
WITH j AS (SELECT unit_id, region, lower(regexp_replace(isp, '^\\s+|\\s+$', '', 'g')) AS isp, packets_sent AS s, packets_lost AS l
           FROM ({HOURLY_LOSS_WITH_UNIT_INFO_SQL})),
a AS (SELECT COUNT(*) AS h, COUNT(*) FILTER (l > 0) AS x, SUM(s) AS s, SUM(l) AS l FROM j HAVING COUNT(*) > 0),
r AS (SELECT region, COUNT(*) AS h, COUNT(*) FILTER (l > 0) AS x, SUM(s) AS s, SUM(l) AS l FROM j GROUP BY ALL),
i AS (SELECT region, isp, COUNT(*) AS h, COUNT(*) FILTER (l > 0) AS x, SUM(s) AS s, SUM(l) AS l FROM j GROUP BY ALL),
u AS (SELECT region, isp, unit_id, COUNT(*) AS h, COUNT(*) FILTER (l > 0) AS x, SUM(s) AS s, SUM(l) AS l FROM j GROUP BY ALL),
t AS (SELECT 'all' AS level, NULL AS region, NULL AS isp, NULL AS unit_id, h, x, s, l, NULL AS above FROM a
      UNION ALL SELECT 'region', region, NULL, NULL, r.h, r.x, r.s, r.l, a.l FROM r, a
      UNION ALL SELECT 'isp', i.region, isp, NULL, i.h, i.x, i.s, i.l, r.l FROM i JOIN r ON i.region IS NOT DISTINCT FROM r.region
      UNION ALL SELECT 'unit', u.region, u.isp, unit_id, u.h, u.x, u.s, u.l, i.l FROM u JOIN i
      ON u.region IS NOT DISTINCT FROM i.region AND u.isp IS NOT DISTINCT FROM i.isp)
SELECT level, region, isp, unit_id, h AS unit_hours, x AS lossy_unit_hours, CAST(s AS BIGINT) AS packets_sent, CAST(l AS BIGINT) AS packets_lost,
       CAST(l AS DOUBLE) / NULLIF(s, 0) AS loss_rate, CAST(l AS DOUBLE) / NULLIF(above, 0) AS share_of_lost FROM t
"""

ISP_RELIABILITY_SQL = f"""
WITH j AS ({HOURLY_LOSS_WITH_UNIT_INFO_SQL}),
h AS (SELECT unit_id, hour, loss_rate >= 0.1 AS failed, lower(regexp_replace(isp, '^\\s+|\\s+$', '', 'g')) AS isp
      FROM j WHERE loss_rate IS NOT NULL),
s AS (SELECT *, failed AND NOT EXISTS (SELECT 1 FROM h b WHERE b.unit_id = h.unit_id AND b.failed
                                       AND b.hour = h.hour - INTERVAL 1 HOUR) AS starts FROM h),
n AS (SELECT *, SUM(CAST(starts AS INT)) OVER (PARTITION BY unit_id ORDER BY hour) AS outage FROM s),
o AS (SELECT isp, MAX(hours) AS longest FROM (SELECT isp, unit_id, outage, COUNT(*) AS hours FROM n WHERE failed GROUP BY ALL)
      GROUP BY isp),
g AS (SELECT isp, COUNT(DISTINCT unit_id) AS units, COUNT(*) AS observed_hours, COUNT(*) FILTER (WHERE failed) AS failed_hours,
             COUNT(*) FILTER (WHERE starts) AS outages FROM s GROUP BY isp)
SELECT g.isp, units, observed_hours, failed_hours, outages, 1 - failed_hours / observed_hours AS availability,
       failed_hours / NULLIF(outages, 0) AS mean_outage_hours,
       (observed_hours - failed_hours) / NULLIF(outages, 0) AS mean_hours_between_outages, longest AS longest_outage_hours
FROM g LEFT JOIN o ON g.isp IS NOT DISTINCT FROM o.isp
"""

HOURLY_LOSS_BY_ISP_SQL = _by_isp("")
HOURLY_LOSS_BY_ISP_PEAK_SQL = _by_isp("WHERE hour(hour) IN (19, 20, 21, 22)")
