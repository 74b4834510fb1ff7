"""Activity profiles, IP-version census and origin cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.functions.keys import key_list, pair_key
from probestats.operators import activity as ops
from probestats.operators import graph
from probestats.operators.results import filter_probe
from probestats.sources.sinks import write_csv, write_json
from probestats.sources.tables import read_results, read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    results = read_results(spark, root, ["prb_id", "timestamp", "msm_id", "type", "from"])
    return ops.profile_rows(results, read_table(spark, root, "measurements"))


def activity_profile_by_probe(spark: SparkSession, root: str) -> DataFrame:
    """Per probe: result counts by type and how often it used each origin and target."""
    prof = ops.activity_profile(_rows(spark, root), ["probe_id"], with_targets=True)
    return prof.select("probe_id", "ping", "dns", "traceroute", F.size("targets").alias("num_targets"),
                       key_list(F.col("targets")).alias("targets_list"), "num_origins", "origins_list",
                       "origins", "targets")


def activity_profile_by_probe_target(spark: SparkSession, root: str) -> DataFrame:
    """Per probe and target: counts by type and origins, keyed ``probe ; target``."""
    prof = ops.activity_profile(_rows(spark, root), ["probe_id", "target"], with_targets=False)
    return prof.select(pair_key(F.col("probe_id"), F.col("target")).alias("key"), "probe_id", "target",
                       "ping", "dns", "traceroute", "num_origins", "origins_list", "origins")


def activity_profile_by_pair(spark: SparkSession, root: str) -> DataFrame:
    """Per probe and second: counts by type and origins, keyed ``probe ; timestamp``."""
    prof = ops.activity_profile(_rows(spark, root), ["probe_id", "timestamp"], with_targets=False)
    return prof.select(pair_key(F.col("probe_id"), F.col("timestamp")).alias("key"), "probe_id", "timestamp",
                       "ping", "dns", "traceroute", "num_origins", "origins_list", "origins")


def activity_profile_by_attributes(spark: SparkSession, root: str, first: str = "filename", second: str = "probe_id",
                                   only_probe: int | None = None) -> DataFrame:
    """Counts by type and origins per value of any two result attributes, for all probes or a single one."""
    keys = [first.lower(), second.lower()]
    if keys[0] == keys[1]:
        raise ValueError("a profile needs two different attributes")
    results = filter_probe(read_results(spark, root, ["file_name", "msm_id", "prb_id", "timestamp", "type", "from",
                                                      "sent", "rcvd", "avg"]), only_probe)
    prof = ops.activity_profile(ops.attribute_rows(results, read_table(spark, root, "measurements"), keys), keys, with_targets=False)
    return prof.select(pair_key(F.col(keys[0]), F.col(keys[1])).alias("key"), *keys, "ping", "dns", "traceroute",
                       "num_origins", "origins_list", "origins")


def save_probe_profile(spark: SparkSession, root: str, json_out: str, csv_out: str) -> None:
    """Save the per-probe profile as JSON (one object per probe) and as a flat CSV report."""
    prof = activity_profile_by_probe(spark, root).persist()
    try:
        write_json(prof, json_out)
        write_csv(prof.drop("origins", "targets"), csv_out)
    finally:
        prof.unpersist()


def save_pair_profile(profile: DataFrame, json_out: str, csv_out: str | None = None) -> None:
    """Save a two-key profile as JSON and, optionally, its flat CSV form."""
    write_json(profile, json_out)
    if csv_out:
        write_csv(profile.drop("origins"), csv_out)


def activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, total and average per-probe count of each result type."""
    return ops.activity_stats(ops.type_counts(_rows(spark, root), ["probe_id"]))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.origin_pairs(read_results(spark, root, ["prb_id", "from"]))


def probe_ip_stack(spark: SparkSession, root: str) -> DataFrame:
    """Each probe's IP stack (IPv4 only, IPv6 only, both, neither) from its origins."""
    return ops.probe_ip_stack(_pairs(spark, root)).select("prb_id", "stack", "ipv4_origins", "ipv6_origins")


def ip_stack_census(spark: SparkSession, root: str) -> DataFrame:
    """Probes per stack class and origins that were too short or too long."""
    return ops.ip_stack_census(ops.probe_ip_stack(_pairs(spark, root)))


def malformed_origins(spark: SparkSession, root: str) -> DataFrame:
    """(probe, origin) pairs whose origin is too short to be an address."""
    return ops.malformed_origins(read_results(spark, root, ["prb_id", "from"]))


def loss_by_ip_stack(spark: SparkSession, root: str) -> DataFrame:
    """Pooled ping loss of probes grouped by IP stack class."""
    stacks = ops.probe_ip_stack(_pairs(spark, root))
    pings = read_table(spark, root, "ping_results").select("prb_id", "sent", "rcvd")
    return ops.loss_by_stack(pings, stacks)


def _cohorts(spark: SparkSession, root: str) -> DataFrame:
    return ops.origin_cohorts(ops.type_counts(_rows(spark, root), ["probe_id", "target"]))


def origin_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Probe-target pairs with one or two origins, as six series of counts."""
    return _cohorts(spark, root)


def origin_cohort_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether probe-target pairs seen from two origins have other result counts than those seen from one, per type."""
    return ops.cohort_test(_cohorts(spark, root))


def cohort_histograms(spark: SparkSession, root: str) -> DataFrame:
    """50-bin equal-width histograms of each cohort series."""
    return ops.cohort_histograms(_cohorts(spark, root))


def cohort_top_counts(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent counts in each cohort series."""
    return ops.cohort_top_counts(_cohorts(spark, root))


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
APPROX_RSD = 0.01


def approx_distinct_origins_by_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement: exact result count and a sketch estimate of distinct origins."""
    rows = read_results(spark, root, ["msm_id", "from"]).where(F.col("from").isNotNull())
    return rows.groupBy("msm_id").agg(F.count(F.lit(1)).alias("results"),
                                      F.approx_count_distinct("from", APPROX_RSD).alias("origins_approx"))


def shared_origin_probe_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of probes linked, directly or through others, by a shared origin address."""
    results = read_results(spark, root, ["prb_id", "from"])
    probes = results.where(F.col("prb_id").isNotNull()).select("prb_id")
    groups = graph.connected_groups(spark, probes, graph.probe_origin_edges(results))
    return graph.group_sizes(groups)


_PROFILE_ROWS = """
r AS (SELECT prb_id, timestamp, msm_id, type, "from" FROM ping_results
      UNION ALL SELECT prb_id, timestamp, msm_id, type, "from" FROM dns_results
      UNION ALL SELECT prb_id, timestamp, msm_id, type, "from" FROM traceroute_results),
p AS (SELECT r.prb_id AS probe_id, r.timestamp, COALESCE(m.type.name, r.type) AS ptype,
             COALESCE(m.dst_name, '') AS target, COALESCE(r."from", '') AS origin
      FROM r LEFT JOIN measurements m ON r.msm_id = m.msm_id
      WHERE COALESCE(m.type.name, r.type) IN ('ping', 'dns', 'traceroute'))"""

_COUNTS = """CAST(COUNT(*) FILTER (WHERE ptype = 'ping') AS BIGINT) AS ping,
       CAST(COUNT(*) FILTER (WHERE ptype = 'dns') AS BIGINT) AS dns,
       CAST(COUNT(*) FILTER (WHERE ptype = 'traceroute') AS BIGINT) AS traceroute"""


def _map_cte(name: str, keys: str, col: str) -> str:
    return f"""{name} AS (
  SELECT {keys}, CAST(COUNT(*) AS INT) AS n_{col}, string_agg({col} || ';', '' ORDER BY {col}) AS list_{col},
         MAP(list({col} ORDER BY {col}), list(n ORDER BY {col})) AS map_{col}
  FROM (SELECT {keys}, {col}, CAST(COUNT(*) AS BIGINT) AS n FROM p GROUP BY ALL) GROUP BY ALL)"""


def _on(a: str, b: str, keys: list[str]) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


ACTIVITY_BY_PROBE_SQL = f"""
WITH {_PROFILE_ROWS},
c AS (SELECT probe_id, {_COUNTS} FROM p GROUP BY probe_id),
{_map_cte('o', 'probe_id', 'origin')},
{_map_cte('t', 'probe_id', 'target')}
SELECT c.probe_id, c.ping, c.dns, c.traceroute, t.n_target AS num_targets, t.list_target AS targets_list,
       o.n_origin AS num_origins, o.list_origin AS origins_list, o.map_origin AS origins, t.map_target AS targets
FROM c JOIN o ON {_on('c', 'o', ['probe_id'])} JOIN t ON {_on('c', 't', ['probe_id'])}
"""


ACTIVITY_BY_ATTRIBUTES_SQL = f"""
WITH r AS (SELECT file_name, prb_id, msm_id, type, "from" FROM ping_results
      UNION ALL SELECT file_name, prb_id, msm_id, type, "from" FROM dns_results
      UNION ALL SELECT file_name, prb_id, msm_id, type, "from" FROM traceroute_results),
p AS (SELECT r.file_name AS filename, r.prb_id AS probe_id, COALESCE(m.type.name, r.type) AS ptype, COALESCE(r."from", '') AS origin
      FROM r LEFT JOIN measurements m ON r.msm_id = m.msm_id
      WHERE COALESCE(m.type.name, r.type) IN ('ping', 'dns', 'traceroute')),
c AS (SELECT filename, probe_id, {_COUNTS} FROM p GROUP BY ALL),
{_map_cte('o', 'filename, probe_id', 'origin')}
SELECT COALESCE(c.filename, 'None') || ' ; ' || COALESCE(CAST(c.probe_id AS VARCHAR), 'None') AS key, c.filename, c.probe_id,
       c.ping, c.dns, c.traceroute, o.n_origin AS num_origins, o.list_origin AS origins_list, o.map_origin AS origins
FROM c JOIN o ON {_on('c', 'o', ['filename', 'probe_id'])}
"""


def _pair_sql(second: str) -> str:
    keys = f"probe_id, {second}"
    return f"""
WITH {_PROFILE_ROWS},
c AS (SELECT {keys}, {_COUNTS} FROM p GROUP BY ALL),
{_map_cte('o', keys, 'origin')}
SELECT COALESCE(CAST(c.probe_id AS VARCHAR), 'None') || ' ; ' || COALESCE(CAST(c.{second} AS VARCHAR), 'None') AS key,
       c.probe_id, c.{second}, c.ping, c.dns, c.traceroute, o.n_origin AS num_origins,
       o.list_origin AS origins_list, o.map_origin AS origins
FROM c JOIN o ON {_on('c', 'o', ['probe_id', second])}
"""


ACTIVITY_BY_PROBE_TARGET_SQL = _pair_sql("target")
ACTIVITY_BY_PAIR_SQL = _pair_sql("timestamp")

ACTIVITY_STATS_SQL = f"""
WITH {_PROFILE_ROWS},
c AS (SELECT probe_id, {_COUNTS} FROM p GROUP BY probe_id),
u AS (SELECT 'ping' AS type, ping AS n FROM c UNION ALL SELECT 'dns', dns FROM c
      UNION ALL SELECT 'traceroute', traceroute FROM c),
k AS (SELECT * FROM (VALUES ('ping'), ('dns'), ('traceroute')) v(type))
SELECT k.type, CAST(COUNT(u.n) AS BIGINT) AS num_keys, MIN(u.n) AS min_count, MAX(u.n) AS max_count,
       CAST(COALESCE(SUM(u.n), 0) AS BIGINT) AS total, AVG(u.n) AS average
FROM k LEFT JOIN u ON k.type = u.type GROUP BY k.type
"""

_PAIRS = """(SELECT DISTINCT prb_id, COALESCE("from", '') AS origin FROM (
   SELECT prb_id, "from" FROM ping_results UNION ALL SELECT prb_id, "from" FROM dns_results
   UNION ALL SELECT prb_id, "from" FROM traceroute_results) WHERE prb_id IS NOT NULL)"""

_STACKS = f"""(SELECT prb_id,
   CAST(COUNT(*) FILTER (WHERE length(origin) BETWEEN 7 AND 15) AS BIGINT) AS ipv4_origins,
   CAST(COUNT(*) FILTER (WHERE length(origin) BETWEEN 16 AND 39) AS BIGINT) AS ipv6_origins,
   CAST(COUNT(*) FILTER (WHERE length(origin) BETWEEN 1 AND 6) AS BIGINT) AS shorter,
   CAST(COUNT(*) FILTER (WHERE length(origin) > 39) AS BIGINT) AS longer
 FROM {_PAIRS} GROUP BY prb_id)"""

_STACK_CASE = """CASE WHEN ipv4_origins > 0 AND ipv6_origins > 0 THEN 'both'
  WHEN ipv4_origins > 0 THEN 'ipv4_only' WHEN ipv6_origins > 0 THEN 'ipv6_only' ELSE 'neither' END"""

PROBE_IP_STACK_SQL = f"""
SELECT prb_id, {_STACK_CASE} AS stack, ipv4_origins, ipv6_origins FROM {_STACKS} s
"""

IP_STACK_CENSUS_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE stack = 'ipv4_only') AS BIGINT) AS ipv4_only,
       CAST(COUNT(*) FILTER (WHERE stack = 'ipv6_only') AS BIGINT) AS ipv6_only,
       CAST(COUNT(*) FILTER (WHERE stack = 'both') AS BIGINT) AS both,
       CAST(COUNT(*) FILTER (WHERE stack = 'neither') AS BIGINT) AS neither,
       CAST(COALESCE(SUM(shorter), 0) AS BIGINT) AS total_shorter,
       CAST(COALESCE(SUM(longer), 0) AS BIGINT) AS total_longer
FROM (SELECT *, {_STACK_CASE} AS stack FROM {_STACKS} s)
"""

MALFORMED_ORIGINS_SQL = """
SELECT prb_id, "from" AS origin, CAST(COUNT(*) AS BIGINT) AS results FROM (
  SELECT prb_id, "from" FROM ping_results UNION ALL SELECT prb_id, "from" FROM dns_results
  UNION ALL SELECT prb_id, "from" FROM traceroute_results)
WHERE "from" IS NOT NULL AND length("from") BETWEEN 1 AND 6 GROUP BY ALL
"""

LOSS_BY_IP_STACK_SQL = f"""
WITH s AS (SELECT prb_id, {_STACK_CASE} AS stack FROM {_STACKS} x),
l AS (SELECT prb_id, SUM(sent) AS s, SUM(rcvd) AS r FROM ping_results
      WHERE prb_id IS NOT NULL AND sent IS NOT NULL AND rcvd IS NOT NULL GROUP BY prb_id),
g AS (SELECT s.stack, CAST(COUNT(*) AS BIGINT) AS probes, CAST(SUM(l.s) AS BIGINT) AS packets_sent,
             CAST(SUM(l.r) AS BIGINT) AS packets_received
      FROM l JOIN s ON l.prb_id = s.prb_id GROUP BY s.stack)
SELECT stack, probes, packets_sent, packets_received, packets_sent - packets_received AS packets_lost,
       CAST(packets_sent - packets_received AS DOUBLE) / NULLIF(packets_sent, 0) AS loss_rate FROM g
"""

_COHORTS = f"""
WITH {_PROFILE_ROWS},
c AS (SELECT probe_id, target, {_COUNTS}, COUNT(DISTINCT origin) AS n_origins FROM p GROUP BY ALL),
k AS (SELECT probe_id, target, CAST(n_origins AS INT) AS cohort, 'ping' AS type, ping AS count FROM c WHERE n_origins IN (1, 2)
      UNION ALL SELECT probe_id, target, CAST(n_origins AS INT), 'dns', dns FROM c WHERE n_origins IN (1, 2)
      UNION ALL SELECT probe_id, target, CAST(n_origins AS INT), 'traceroute', traceroute FROM c WHERE n_origins IN (1, 2))"""

ORIGIN_COHORTS_SQL = _COHORTS + "\nSELECT * FROM k\n"

ORIGIN_COHORT_TEST_SQL = _COHORTS + """,
t AS (SELECT type, COUNT(*) FILTER (cohort = 1) AS pairs_1, COUNT(*) FILTER (cohort = 2) AS pairs_2,
             median(count) FILTER (cohort = 1) AS median_1, median(count) FILTER (cohort = 2) AS median_2 FROM k GROUP BY type),
d AS (SELECT x.type, x.count, abs(COUNT(*) FILTER (k.cohort = 1) * any_value(pairs_2) - COUNT(*) FILTER (k.cohort = 2) * any_value(pairs_1)) AS apart
      FROM (SELECT DISTINCT type, count FROM k) x JOIN k ON k.type = x.type AND k.count <= x.count JOIN t ON t.type = x.type GROUP BY ALL),
w AS (SELECT type, MAX(apart) AS apart, arg_min(count, (-apart, count)) AS at_count FROM d GROUP BY type)
SELECT t.type, pairs_1, pairs_2, median_1, median_2, CAST(apart AS DOUBLE) / (pairs_1 * pairs_2) AS statistic, at_count,
       CAST(apart AS DOUBLE) / (pairs_1 * pairs_2) > 1.358 * sqrt((pairs_1 + pairs_2) / (pairs_1 * pairs_2)) AS differs
FROM t JOIN w ON t.type = w.type WHERE pairs_1 > 0 AND pairs_2 > 0
"""

COHORT_HISTOGRAMS_SQL = _COHORTS + """,
rg AS (SELECT cohort, type, MIN(count) AS lo, MAX(count) AS hi FROM k GROUP BY ALL),
b AS (SELECT k.cohort, k.type, rg.lo, rg.hi,
             CASE WHEN rg.hi > rg.lo THEN LEAST(49, CAST(floor((k.count - rg.lo) * 50.0 / (rg.hi - rg.lo)) AS INT))
                  ELSE 25 END AS bin
      FROM k JOIN rg ON k.cohort = rg.cohort AND k.type = rg.type)
SELECT cohort, type, bin,
       CASE WHEN hi > lo THEN lo + bin * (hi - lo) / 50.0 ELSE lo - 0.5 + 25 / 50.0 END AS bin_low,
       CASE WHEN hi > lo THEN lo + (bin + 1) * (hi - lo) / 50.0 ELSE lo - 0.5 + 25 / 50.0 + 1 / 50.0 END AS bin_high,
       CAST(COUNT(*) AS BIGINT) AS frequency
FROM b GROUP BY cohort, type, bin, lo, hi
"""

COHORT_TOP_COUNTS_SQL = _COHORTS + """,
f AS (SELECT cohort, type, count AS value, CAST(COUNT(*) AS BIGINT) AS frequency FROM k GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY cohort, type ORDER BY frequency DESC, value ASC) AS INT) AS rank FROM f)
SELECT cohort, type, rank, value, frequency FROM rk WHERE rank <= 3
"""
