"""Merged daily summaries and similar probes against exact plain versions."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from probestats.operators import similarity
from probestats.plans import archive, networks


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_range_statistics_stay_within_their_error(spark, request, scratch, which):
    root = request.getfixturevalue(which)
    pings = defaultdict(list)
    for r in spark.read.parquet(f"{root}/ping_results.parquet").select("msm_id", "timestamp", "prb_id", "from", "avg").collect():
        if r.timestamp is not None:
            pings[r.msm_id, r.timestamp // 86400].append(r)
    days = defaultdict(set)
    for r in archive.clamp_to_lifetime(spark, root).collect():
        days[r.request_id] |= {(r.msm_id, d) for d in range(r.clamped_start // 86400, r.clamped_stop // 86400 + 1)}
    want = {request: rows for request, held in days.items() if (rows := [r for key in held for r in pings.get(key, [])])}
    got = {r.request_id: r for r in archive.requested_range_statistics(spark, root, f"{scratch}/daily").collect()}
    assert got.keys() == want.keys()
    for request, rows in want.items():
        assert got[request].results == len(rows)
        assert got[request].probes_approx == pytest.approx(len({r.prb_id for r in rows} - {None}), rel=0.05)
        assert got[request].origins_approx == pytest.approx(len({r["from"] for r in rows} - {None}), rel=0.05)
        rtts = [r.avg for r in rows if r.avg is not None and r.avg >= 0]
        for q, value in ((0.5, got[request].rtt_p50), (0.95, got[request].rtt_p95)):
            assert (value is None) == (not rtts)
            assert not rtts or sum(x < value for x in rtts) / len(rtts) <= q + 0.02 and sum(x <= value for x in rtts) / len(rtts) >= q - 0.02


def plain_pairs(sets):
    for (a, x), (b, y) in combinations(sorted(sets.items()), 2):
        if x and y and 2 * len(x & y) >= len(x | y):
            yield a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y)


def test_similar_probes_of_many_made_up_sets(spark):
    sets = {p: {f"r{(p // 4 * 7 + i * (1 + p % 2 * (i > 5))) % 90}" for i in range(8 + p % 3)} for p in range(160)}
    rows = spark.createDataFrame([(p, r) for p, held in sets.items() for r in held], "prb_id long, router string")
    got, want = set(map(tuple, similarity.similar_probes(rows).collect())), set(plain_pairs(sets))
    assert got <= want and len(got) >= 0.95 * len(want) > 100
    assert {w for w in want if w[5] == 1} <= got
    assert similarity.similar_probes(rows.limit(0)).collect() == []


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_similar_probes_of_traceroutes(spark, request, which):
    root, sets = request.getfixturevalue(which), defaultdict(set)
    for r in spark.read.parquet(f"{root}/traceroute_results.parquet").collect():
        if r.prb_id is not None:
            sets[r.prb_id] |= {p["from"] for hop in r.result or [] for p in hop.result or []} - {None, r.dst_addr}
    got, want = list(map(tuple, networks.similar_path_probes(spark, root).collect())), set(plain_pairs(sets))
    assert len(set(got)) == len(got) and set(got) <= want and len(got) >= 0.9 * len(want)
