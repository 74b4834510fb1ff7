import pytest

from probestats.plans import ping
from tests.oracle import assert_matches

CASES = [
    (ping.ping_details, ping.PING_DETAILS_SQL),
    (ping.ping_packets, ping.PING_PACKETS_SQL),
    (ping.ping_table_export, ping.PING_TABLE_EXPORT_SQL),
    (ping.rtt_stats_by_target_day, ping.RTT_STATS_BY_TARGET_DAY_SQL),
    (ping.traceroute_details, ping.TRACEROUTE_DETAILS_SQL),
    (ping.traceroute_path_summary, ping.TRACEROUTE_PATH_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_ping_table_csv_round_trip(spark, sf_tiny, scratch):
    out = f"{scratch}/pings"
    ping.save_ping_table(spark, sf_tiny, out)
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ping.PING_TABLE_COLUMNS
    assert back.count() == ping.ping_table_export(spark, sf_tiny).count()
    # NULL values are printed as the text None.
    nulls = ping.ping_table_export(spark, sf_tiny).where("Target IS NULL").count()
    assert back.where("Target = 'None'").count() == nulls


def test_median_ignores_duplicates_and_losses(spark):
    # Hand-made packets: a duplicate reply, a lost packet and an error.
    from probestats.operators.ping import answered_rtts
    from probestats.functions.rtt import array_median
    from pyspark.sql import functions as F
    df = spark.createDataFrame(
        [([(10.0, None, None), (30.0, 1, None), (None, None, "*"), (20.0, 0, None)],),
         ([(5.0, None, None), (7.0, None, None)],), ([],)],
        "result array<struct<rtt double, dup int, x string>>")
    got = [r[0] for r in df.select(array_median(answered_rtts(F.col("result")))).collect()]
    assert got == [15.0, 6.0, None]
