from pyspark.sql import functions as F

from probestats.operators import graph
from probestats.plans import activity
from tests.oracle import duckdb_rows


def _union_find(probes, edges):
    parent = {p: p for p in probes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_origin = {}
    for p, o in edges:
        by_origin.setdefault(o, []).append(p)
    for members in by_origin.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {p: find(p) for p in probes}
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {p: (g, sizes[g]) for p, g in groups.items()}


def test_groups_match_union_find(spark, odd_dir, sf_small):
    for root in (odd_dir, sf_small):
        got = {r.prb_id: (r.group_id, r.group_size) for r in activity.shared_origin_probe_groups(spark, root).collect()}
        _, probes = duckdb_rows(root, "SELECT DISTINCT prb_id FROM (SELECT prb_id FROM ping_results UNION ALL "
                                      "SELECT prb_id FROM dns_results UNION ALL SELECT prb_id FROM traceroute_results) "
                                      "WHERE prb_id IS NOT NULL")
        _, edges = duckdb_rows(root, 'SELECT DISTINCT prb_id, "from" FROM (SELECT prb_id, "from" FROM ping_results '
                                     'UNION ALL SELECT prb_id, "from" FROM dns_results UNION ALL SELECT prb_id, "from" '
                                     "FROM traceroute_results) WHERE prb_id IS NOT NULL AND \"from\" <> ''")
        assert got == _union_find([p for (p,) in probes], edges)


def test_long_chain_converges(spark):
    # Made-up chain of probes linked pairwise through consecutive origins.
    n = 40
    edges = [(i, f"o{i}") for i in range(n)] + [(i + 1, f"o{i}") for i in range(n - 1)] + [(100, "solo")]
    e = spark.createDataFrame(edges, "prb_id bigint, origin string")
    probes = e.select("prb_id").union(spark.createDataFrame([(200,)], "prb_id bigint"))
    groups = graph.group_sizes(graph.connected_groups(spark, probes, e))
    got = {r.prb_id: (r.group_id, r.group_size) for r in groups.collect()}
    assert all(got[i] == (0, n) for i in range(n))
    assert got[100] == (100, 1) and got[200] == (200, 1)


def test_approx_distinct_within_five_percent(spark, sf_small):
    got = {r.msm_id: r for r in activity.approx_distinct_origins_by_measurement(spark, sf_small).collect()}
    _, exact = duckdb_rows(sf_small, 'SELECT msm_id, COUNT(*), COUNT(DISTINCT "from") FROM (SELECT msm_id, "from" FROM '
                                     'ping_results UNION ALL SELECT msm_id, "from" FROM dns_results UNION ALL SELECT '
                                     'msm_id, "from" FROM traceroute_results) WHERE "from" IS NOT NULL GROUP BY msm_id')
    assert set(got) == {m for m, _, _ in exact}
    for m, n, d in exact:
        assert got[m].results == n
        assert abs(got[m].origins_approx - d) <= 0.05 * d
