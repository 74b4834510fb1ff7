"""Jobs on the networks that measurements come from and pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probestats.operators import networks as ops
from probestats.operators import similarity, traceroute
from probestats.session import ensure_checkpoint_dir
from probestats.sources.tables import read_table


def origin_loss_by_asn(spark: SparkSession, root: str) -> DataFrame:
    """Packet loss per network that announces the probes' origin addresses."""
    pings = read_table(spark, root, "ping_results").select("from", "sent", "rcvd")
    return ops.loss_by_network(pings, read_table(spark, root, "network_prefixes"))


def transit_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Share of each measurement's traceroutes that cross each network."""
    traces = read_table(spark, root, "traceroute_results").select("msm_id", "prb_id", "result")
    return ops.crossed_networks(traces, read_table(spark, root, "network_prefixes"))


def traceroute_link_delays(spark: SparkSession, root: str) -> DataFrame:
    """Daily RTT difference over every link between consecutive routers."""
    traces = read_table(spark, root, "traceroute_results").select("prb_id", "timestamp", "result")
    return traceroute.link_delays(traces)


TRACEROUTE_LINK_DELAYS_SQL = """
WITH t AS (SELECT row_number() OVER () AS run, prb_id, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, result
           FROM traceroute_results WHERE timestamp IS NOT NULL),
h AS (SELECT run, prb_id, day, unnest(result) AS h FROM t),
r AS (SELECT run, prb_id, day, h.hop AS hop, unnest(h.result) AS r FROM h),
k AS (SELECT run, prb_id, day, hop, r."from" AS address, r.rtt AS rtt FROM r WHERE r."from" IS NOT NULL AND r.rtt IS NOT NULL)
SELECT a.address AS near_address, b.address AS far_address, a.day, COUNT(DISTINCT a.run) AS traceroutes,
       COUNT(DISTINCT a.prb_id) AS probes, COUNT(*) AS differences, median(b.rtt - a.rtt) AS median_delay
FROM k a JOIN k b ON a.run = b.run AND b.hop = a.hop + 1 GROUP BY ALL
"""


def similar_path_probes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of probes whose traceroutes cross mostly the same routers: redundant vantage points."""
    ensure_checkpoint_dir(spark)
    traces = read_table(spark, root, "traceroute_results").select("prb_id", "dst_addr", "result")
    return similarity.similar_probes(similarity.probe_routers(traces).checkpoint())
