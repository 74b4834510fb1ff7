"""Longest-prefix lookup against Python's address library, and the jobs built on it."""

import ipaddress

import pytest

from probestats.operators.networks import crossed_networks, loss_by_network, with_network
from probestats.plans import activity, broadband, networks
from tests.oracle import assert_matches, duckdb_rows

# Made-up networks and addresses, some malformed on purpose.
PREFIXES = [("10.0.0.0/8", 1), ("10.1.0.0/16", 2), ("10.1.2.3/32", 3), ("2001:db8::/32", 4), ("2001:db8:0:1::/64", 5), ("::/0", 6)]
ADDRESSES = ["10.9.9.9", "10.1.9.9", "10.1.2.3", "11.0.0.1", "2001:DB8::1", "2001:0db8:0000:0001::9", "2001:db8:0:1:0:0:0:9",
             "::ffff:10.1.2.3", "::", "fe80::1:2", "1::2::3", "10.1.2", "10.1.2.300", "2001:db8", "::12345", "", "host", "1:2:3:4:5:6:7::",
             "1:2:3:4:5:6:7:8::", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:1.2.3.4", ":::", None]


def _announced(address):
    try:
        value = ipaddress.ip_address(address)
    except ValueError:
        return None
    nets = [(ipaddress.ip_network(p, strict=False), asn) for p, asn in PREFIXES]
    return max(((n.prefixlen, asn) for n, asn in nets if n.version == value.version and value in n), default=(0, None))[1]


def test_longest_prefix_wins(spark):
    rows = spark.createDataFrame([(a, i) for i, a in enumerate(ADDRESSES)], "address string, n int")
    found = with_network(rows, "address", spark.createDataFrame(PREFIXES, "prefix string, asn long")).collect()
    assert {r.address: (r.asn, r.n) for r in found} == {a: (_announced(a), i) for i, a in enumerate(ADDRESSES)}


def test_loss_sums_are_kept(spark):
    pings = spark.createDataFrame([(a, 3, 2) for a in ADDRESSES] + [("10.9.9.9", 5, None), ("10.9.9.9", 1, 3)],
                                  "from string, sent long, rcvd long")
    found = {r.asn: r for r in loss_by_network(pings, spark.createDataFrame(PREFIXES, "prefix string, asn long")).collect()}
    assert found[1].packets_sent == 4 and found[1].packets_lost == -1 and found[1].origins == 1
    assert sum(r.packets_sent for r in found.values()) == 3 * len(ADDRESSES) + 1


def test_a_traceroute_counts_once_per_network(spark):
    hop = "array<struct<hop:int,result:array<struct<`from`:string>>>>"
    rows = [(7, 1, [(1, [("10.0.0.1",), ("10.0.0.2",)]), (2, [("10.1.0.1",)]), (3, None)]), (7, 1, [(1, [("10.0.0.1",)])]),
            (7, None, [(1, [("10.0.0.9",), (None,)])]), (7, 2, None)]
    found = crossed_networks(spark.createDataFrame(rows, f"msm_id long, prb_id long, result {hop}"),
                             spark.createDataFrame(PREFIXES, "prefix string, asn long")).collect()
    assert {tuple(r) for r in found} == {(7, 1, 3, 1, 0.75), (7, 2, 1, 1, 0.25)}


@pytest.mark.parametrize("job,sql", [(networks.traceroute_link_delays, networks.TRACEROUTE_LINK_DELAYS_SQL),
                                     (broadband.isp_reliability, broadband.ISP_RELIABILITY_SQL),
                                     (activity.activity_profile_by_attributes, activity.ACTIVITY_BY_ATTRIBUTES_SQL)])
def test_jobs_match_sql(spark, sf_small, odd_dir, job, sql):
    for root in (sf_small, odd_dir):
        assert_matches(job(spark, root), root, sql)


def test_profile_of_chosen_attributes(spark, odd_dir):
    _, [(probe, results)] = duckdb_rows(odd_dir, "SELECT prb_id, COUNT(*) FROM ping_results WHERE prb_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1")
    found = activity.activity_profile_by_attributes(spark, odd_dir, "Measurement_ID", "target", only_probe=probe).collect()
    assert sum(r.ping or 0 for r in found) > 0 and results > 0
    assert found[0].asDict().keys() >= {"measurement_id", "target"}
    with pytest.raises(ValueError, match="unknown attribute"):
        activity.activity_profile_by_attributes(spark, odd_dir, "colour", "target")
