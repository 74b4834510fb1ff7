import numpy as np
import pytest
from pyspark.sql import functions as F

from probestats.operators import cadence as ops
from probestats.plans import cadence
from tests.oracle import assert_matches, duckdb_rows

CASES = [
    (cadence.interarrival_gaps, cadence.INTERARRIVAL_GAPS_SQL),
    (cadence.gap_ecdf, cadence.GAP_ECDF_SQL),
    (cadence.gap_histogram, cadence.GAP_HISTOGRAM_SQL),
    (cadence.probe_gap_summary, cadence.PROBE_GAP_SUMMARY_SQL),
    (cadence.gap_summary_by_measurement, cadence.GAP_SUMMARY_BY_MEASUREMENT_SQL),
    (cadence.probe_outage_intervals, cadence.PROBE_OUTAGE_INTERVALS_SQL),
    (cadence.probe_origin_changes, cadence.PROBE_ORIGIN_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_gaps_split_across_days_match_brute_force(spark):
    # Hand-made series crossing several UTC days, with repeated seconds and a lone probe.
    base = 1741046400
    rows = [(1, base - 5), (1, base - 5), (1, base + 10), (1, base + 86400 * 2 + 7), (1, base + 86400 * 2 + 9),
            (2, base), (3, base + 1), (3, base + 1), (3, base + 1), (None, base), (4, None)]
    df = spark.createDataFrame(rows, "prb_id bigint, timestamp bigint")
    got = sorted(tuple(r) for r in ops.compact_gaps(ops.series_gaps(df, ["prb_id"])).collect())
    want = {}
    for p in (1, 2, 3):
        ts = sorted(t for q, t in rows if q == p and t is not None)
        for a, b in zip(ts, ts[1:]):
            want[b - a] = want.get(b - a, 0) + 1
    assert got == sorted(want.items())
    assert sum(w for _, w in got) == 9 - 3


def test_approx_percentiles_within_rank_bounds(spark, sf_small):
    row = cadence.approx_gap_percentiles(spark, sf_small).first()
    _, exact = duckdb_rows(sf_small, cadence.INTERARRIVAL_GAPS_SQL)
    gaps = np.repeat([g for g, _ in exact], [w for _, w in exact])
    assert row.num_gaps == len(gaps)
    for q, name in zip(cadence.APPROX_PERCENTILES, ["p10", "p25", "p50", "p75", "p90"]):
        v = getattr(row, name)
        assert v in set(gaps.tolist())
        assert (gaps < v).mean() <= q + 0.01
        assert (gaps <= v).mean() >= q - 0.01


def test_ecdf_ends_at_one(spark, sf_small):
    last = cadence.gap_ecdf(spark, sf_small).orderBy(F.desc("gap")).first()
    assert abs(last.share - 1.0) < 1e-12
