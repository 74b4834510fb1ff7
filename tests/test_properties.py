"""Property tests: window-based logic against brute force, on skewed and repartitioned input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from probestats.operators import cadence as ops

BASE = 1741046400
# Made-up series: a few probes, one of which holds most rows, with timestamps spread over several days.
rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(min_value=0, max_value=4 * 86400)),
    min_size=1, max_size=60)


def brute_gaps(rows):
    out = {}
    for p in {p for p, _ in rows}:
        ts = sorted(t for q, t in rows if q == p)
        for a, b in zip(ts, ts[1:]):
            out[b - a] = out.get(b - a, 0) + 1
    return sorted(out.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=7))
def test_gaps_match_brute_force(spark, rows, parts):
    data = [(p, BASE + t) for p, t in rows]
    df = spark.createDataFrame(data, "prb_id bigint, timestamp bigint").repartition(parts)
    got = sorted(tuple(r) for r in ops.compact_gaps(ops.series_gaps(df, ["prb_id"])).collect())
    assert got == brute_gaps(data)


changes_strategy = st.lists(
    st.tuples(st.sampled_from([7, 7, 8]), st.integers(min_value=0, max_value=3 * 86400),
              st.sampled_from(["10.0.0.1", "10.0.0.2", "10.0.0.3"])),
    min_size=1, max_size=50)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=changes_strategy, parts=st.integers(min_value=1, max_value=5))
def test_previous_row_matches_sorted_order(spark, rows, parts):
    data = sorted(set((p, BASE + t, o) for p, t, o in rows))
    df = spark.createDataFrame(data, "prb_id bigint, timestamp bigint, origin string").repartition(parts)
    linked = ops.previous_row(df, ["prb_id"], ["timestamp", "origin"], [])
    got = sorted((r.prb_id, r.timestamp, r.origin, None if r._prev is None else (r._prev.timestamp, r._prev.origin))
                 for r in linked.collect())
    want = []
    for p in {p for p, _, _ in data}:
        series = [(t, o) for q, t, o in data if q == p]
        for i, (t, o) in enumerate(series):
            want.append((p, t, o, series[i - 1] if i else None))
    assert got == sorted(want)


def test_global_series_gaps(spark):
    # Made-up timestamps of several probes pooled into one series (no key).
    data = [(1, BASE), (2, BASE + 5), (1, BASE + 5), (3, BASE + 86400 + 1), (2, BASE + 2 * 86400)]
    df = spark.createDataFrame(data, "prb_id bigint, timestamp bigint")
    got = sorted(tuple(r) for r in ops.compact_gaps(ops.series_gaps(df, [])).collect())
    ts = sorted(t for _, t in data)
    want = {}
    for a, b in zip(ts, ts[1:]):
        want[b - a] = want.get(b - a, 0) + 1
    assert got == sorted(want.items())


def test_stack_by_syntax(spark):
    from probestats.operators.activity import probe_ip_stack
    # Made-up probe/origin pairs with documentation addresses.
    pairs = spark.createDataFrame([(1, "2001:db8::1"), (1, "10.0.0.1"), (2, "2001:db8::1")], "prb_id bigint, origin string")
    by_len = {r.prb_id: r.stack for r in probe_ip_stack(pairs).collect()}
    by_syntax = {r.prb_id: r.stack for r in probe_ip_stack(pairs, "syntax").collect()}
    assert by_len == {1: "ipv4_only", 2: "ipv4_only"}
    assert by_syntax == {1: "both", 2: "ipv6_only"}
