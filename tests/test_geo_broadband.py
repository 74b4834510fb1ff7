import itertools
import random

import pytest
from pyspark.sql import functions as F

from probestats.operators import broadband as bb
from probestats.operators import geo as geo_ops
from probestats.plans import broadband, geo
from probestats.sources.schemas import GEO_RANGES
from tests.oracle import assert_matches

CASES = [
    (broadband.hourly_loss, broadband.HOURLY_LOSS_SQL),
    (broadband.hourly_loss_with_unit_info, broadband.HOURLY_LOSS_WITH_UNIT_INFO_SQL),
    (broadband.hourly_loss_by_isp, broadband.HOURLY_LOSS_BY_ISP_SQL),
    (broadband.hourly_loss_by_isp_peak, broadband.HOURLY_LOSS_BY_ISP_PEAK_SQL),
    (broadband.broadband_loss_drilldown, broadband.BROADBAND_LOSS_DRILLDOWN_SQL),
    (geo.geo_latest_snapshot, geo.GEO_LATEST_SNAPSHOT_SQL),
    (geo.geo_tag_results, geo.GEO_TAG_RESULTS_SQL),
    (geo.failures_by_country, geo.FAILURES_BY_COUNTRY_SQL),
    (geo.loss_by_country, geo.LOSS_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_geo_lookup_boundaries(spark):
    # Hand-made ranges: one spanning several /16 buckets, inclusive bounds, and a hole.
    ranges = spark.createDataFrame(
        [(167772160, 167903231, "AA"), (167903232, 167903232, "BB"), (3221225984, 3221226239, "CC")],
        "ip_start bigint, ip_end bigint, cc string")
    for f in geo_ops.LOCATION_FIELDS:
        if f != "cc":
            ranges = ranges.withColumn(f, F.lit(None).cast("string"))
    origins = spark.createDataFrame(
        [("10.0.0.0",), ("10.1.255.255",), ("10.2.0.0",), ("10.2.0.1",), ("192.0.2.255",), ("192.0.3.0",),
         ("10.0.0.256",), ("2001:db8::1",), ("",), (None,), ("10.3.1",)], "origin string")
    got = {r.origin: r.cc for r in geo_ops.locate_origins(origins, ranges).collect()}
    assert got == {"10.0.0.0": "AA", "10.1.255.255": "AA", "10.2.0.0": "BB", "192.0.2.255": "CC"}


def test_empty_geo_table_is_an_error(spark):
    empty = spark.createDataFrame([], "snapshot_date date, ip_start bigint")
    with pytest.raises(Exception):
        geo_ops.latest_snapshot(empty).collect()


def test_geo_tag_keeps_row_count(spark, sf_small):
    n = sum(spark.read.parquet(f"{sf_small}/{t}.parquet").count()
            for t in ("ping_results", "dns_results", "traceroute_results"))
    assert geo.geo_tag_results(spark, sf_small).count() == n


def test_multihoming_matches_pair_enumeration(spark, odd_dir):
    joined = broadband.hourly_loss_with_unit_info(spark, odd_dir)
    got = {r.region: r for r in bb.multihoming_estimate(joined).collect()}
    rows = joined.where("region IS NOT NULL AND isp IS NOT NULL").collect()
    norm = lambda s: s.strip().lower()
    want = {}
    for a, b in itertools.combinations(rows, 2):
        if a.region == b.region and a.hour == b.hour and norm(a.isp) != norm(b.isp):
            p, both = want.get(a.region, (0, 0))
            want[a.region] = (p + 1, both + int(a.packets_lost > 0 and b.packets_lost > 0))
    for region, (pairs, both) in want.items():
        assert (got[region].pair_hours, got[region].pair_hours_both_lossy) == (pairs, both)
    assert all(got[r].pair_hours == 0 for r in got if r not in want)


def test_broadband_hours_are_utc_in_any_session_zone(spark, odd_dir):
    def rows():
        hourly = broadband.hourly_loss(spark, odd_dir).selectExpr("unit_id", "unix_seconds(hour)", "records", "packets_lost")
        return sorted(map(tuple, hourly.collect()), key=str), sorted(map(tuple, broadband.hourly_loss_by_isp_peak(spark, odd_dir).collect()), key=str)

    utc = rows()
    try:
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lookup_equals_comparing_all_with_overlapping_ranges(spark):
    """Made-up ranges that overlap, nest, repeat a start and cross /16 bounds, against every range for every address."""
    rng = random.Random(3)
    top = 4 * 65536
    ranges = [(a := rng.randrange(top), min(top, a + rng.choice([0, 5, 300, 20_000, 90_000])), f"c{i}") for i in range(60)]
    ranges += [(ranges[0][0], ranges[0][1] + 7, "same start"), (9, 3, "inverted")]
    numbers = [rng.randrange(top + 100) for _ in range(400)] + [b for a, b, _ in ranges] + [a for a, _, _ in ranges]
    fields = [F.lit(None).cast(GEO_RANGES[f].dataType).alias(f) for f in geo_ops.LOCATION_FIELDS if f != "cc"]
    table = spark.createDataFrame(ranges, "ip_start bigint, ip_end bigint, cc string").select("*", *fields)
    dotted = {".".join(str(n >> s & 255) for s in (24, 16, 8, 0)): n for n in numbers}
    origins = spark.createDataFrame([(o,) for o in [*dotted, *dotted, "x", "1.2.3", None]], "origin string")
    want = {}
    for origin, n in dotted.items():
        open_ranges = [(a, -b, c) for a, b, c in ranges if a <= n <= b]
        if open_ranges:
            want[origin] = max(open_ranges)[2]
    got = geo_ops.locate_origins(origins, table).collect()
    assert len(got) == len(want) and {r.origin: r.cc for r in got} == want
    assert geo_ops.locate_origins(origins, table.limit(0)).collect() == []
