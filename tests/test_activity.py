import pytest
from pyspark.sql import functions as F

from probestats.plans import activity
from tests.oracle import assert_matches

CASES = [
    (activity.activity_profile_by_probe, activity.ACTIVITY_BY_PROBE_SQL),
    (activity.activity_profile_by_probe_target, activity.ACTIVITY_BY_PROBE_TARGET_SQL),
    (activity.activity_profile_by_pair, activity.ACTIVITY_BY_PAIR_SQL),
    (activity.activity_stats, activity.ACTIVITY_STATS_SQL),
    (activity.probe_ip_stack, activity.PROBE_IP_STACK_SQL),
    (activity.ip_stack_census, activity.IP_STACK_CENSUS_SQL),
    (activity.malformed_origins, activity.MALFORMED_ORIGINS_SQL),
    (activity.loss_by_ip_stack, activity.LOSS_BY_IP_STACK_SQL),
    (activity.origin_cohorts, activity.ORIGIN_COHORTS_SQL),
    (activity.origin_cohort_test, activity.ORIGIN_COHORT_TEST_SQL),
    (activity.cohort_histograms, activity.COHORT_HISTOGRAMS_SQL),
    (activity.cohort_top_counts, activity.COHORT_TOP_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_census_classes_sum_to_probes(spark, sf_small):
    census = activity.ip_stack_census(spark, sf_small).first()
    probes = activity.probe_ip_stack(spark, sf_small).count()
    assert census.ipv4_only + census.ipv6_only + census.both + census.neither == probes


def test_profile_counts_sum_to_rows(spark, sf_small):
    prof = activity.activity_profile_by_probe(spark, sf_small)
    tot = prof.agg(F.sum(F.col("ping") + F.col("dns") + F.col("traceroute"))).first()[0]
    origin_tot = prof.select(F.explode("origins")).agg(F.sum("value")).first()[0]
    assert tot == origin_tot


def test_profile_save_round_trip(spark, sf_tiny, scratch):
    from probestats.sources.files import read_profiles
    from tests.oracle import normalized

    activity.save_probe_profile(spark, sf_tiny, f"{scratch}/json", f"{scratch}/csv")
    back = read_profiles(spark, f"{scratch}/json")
    assert normalized(back.collect()) == normalized(activity.activity_profile_by_probe(spark, sf_tiny).collect())
    header = spark.read.option("header", "true").csv(f"{scratch}/csv").columns
    assert header == ["probe_id", "ping", "dns", "traceroute", "num_targets", "targets_list",
                      "num_origins", "origins_list"]


def test_profiles_keyed_by_probe_are_read_back(spark, scratch):
    """One object per file, as made up here, and a key that is no probe id."""
    from probestats.sources.files import read_profiles

    text = '{"7": {"ping": 3, "origins": {"10.0.0.1": 3}}, "8": {"dns": 1, "num_origins": 2},\n "none": {"ping": 4}}'
    spark.createDataFrame([(text,)], "value string").write.text(f"{scratch}/keyed")
    back = {r.probe_id: r for r in read_profiles(spark, f"{scratch}/keyed", keyed=True).collect()}
    assert (back[7].ping, back[7].origins, back[8].dns, back[8].num_origins, back[None].ping) == (3, {"10.0.0.1": 3}, 1, 2, 4)
