import pytest
from pyspark.sql import functions as F

from probestats.plans import loss as plans
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (plans.origin_loss_report, plans.ORIGIN_LOSS_SQL),
    (plans.origin_loss_key_counts, plans.ORIGIN_LOSS_KEY_COUNTS_SQL),
    (plans.probe_loss_report, plans.PROBE_LOSS_SQL),
    (plans.prefix16_loss_report, plans.PREFIX16_LOSS_SQL),
    (plans.loss_by_measurement_day, plans.LOSS_BY_MEASUREMENT_DAY_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_loss_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_origin_loss_edge_rows(spark):
    # Hand-made rows: a missing counter, zero sent, duplicates, NULL and '' origins.
    rows = [
        ("10.0.0.1", 3, 3), ("10.0.0.1", None, 3), ("10.0.0.2", 0, 0),
        ("10.0.0.3", 2, 3), (None, 3, 1), ("", None, None), ("10.0.0.4", 10, 9),
    ]
    df = spark.createDataFrame(rows, "`from` string, sent bigint, rcvd bigint")
    from probestats.operators.loss import loss_by_origin
    out = {r.origin: r for r in loss_by_origin(df).collect()}
    assert (out["10.0.0.1"].packets_sent, out["10.0.0.1"].packets_received) == (3, 3)
    assert out["10.0.0.2"].loss_rate is None and out["10.0.0.2"].packets_sent == 0
    assert out["10.0.0.3"].packets_lost == -1
    assert out[None].packets_lost == 2
    assert out[""].packets_sent is None and out[""].loss_rate is None
    assert abs(out["10.0.0.4"].loss_rate - 0.1) < 1e-12


def test_origin_loss_sums_equal_valid_input(spark, sf_small):
    report = plans.origin_loss_report(spark, sf_small)
    total = report.agg(F.sum("packets_sent"), F.sum("packets_received")).first()
    pings = spark.read.parquet(f"{sf_small}/ping_results.parquet").where("sent is not null and rcvd is not null")
    want = pings.agg(F.sum("sent"), F.sum("rcvd")).first()
    assert tuple(total) == tuple(want)
