import pytest
from pyspark.sql import functions as F

from probestats.plans import failures, results
from tests.oracle import assert_matches

CASES = [
    (results.canonical_results, results.CANONICAL_RESULTS_SQL),
    (results.results_with_summary, results.RESULTS_WITH_SUMMARY_SQL),
    (results.results_in_window, results.RESULTS_IN_WINDOW_SQL),
    (results.result_preview, results.RESULT_PREVIEW_SQL),
    (results.duplicate_result_report, results.DUPLICATE_RESULT_SQL),
    (results.file_catalog, results.FILE_CATALOG_SQL),
    (results.missing_summaries, results.MISSING_SUMMARIES_SQL),
    (failures.failure_flags, failures.FAILURE_FLAGS_SQL),
    (failures.failure_keyed_by_probe_time, failures.FAILURE_KEYED_SQL),
    (failures.results_per_probe_second, failures.RESULTS_PER_PROBE_SECOND_SQL),
    (failures.probe_keyed_results, failures.PROBE_KEYED_SQL),
    (failures.failure_attribution, failures.FAILURE_ATTRIBUTION_SQL),
    (failures.failure_counts, failures.FAILURE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_failure_threshold_is_inclusive(spark):
    # Hand-made pings around the 10 percent threshold and odd counters.
    rows = [("ping", 10, 9), ("ping", 10, 10), ("ping", 0, 0), ("ping", None, 3),
            ("dns", None, None), (None, 10, 0), ("ping", 2, 3)]
    df = spark.createDataFrame(rows, "type string, sent bigint, rcvd bigint")
    from probestats.operators.failures import flag_failures
    flags = [r.is_failure for r in flag_failures(df).collect()]
    assert flags == [True, False, None, None, None, None, False]


def test_two_stage_failure_analysis_round_trip(spark, sf_small, scratch):
    out = f"{scratch}/keyed"
    failures.write_keyed_failures(spark, sf_small, out)
    staged = failures.count_keyed_failures(spark, out)
    direct = failures.results_per_probe_second(spark, sf_small)
    assert sorted(staged.collect(), key=str) == sorted(direct.collect(), key=str)
    failures.write_probe_second_counts(spark, out, f"{scratch}/counts")
    assert sorted(spark.read.parquet(f"{scratch}/counts").collect(), key=str) == sorted(staged.collect(), key=str)
    total = staged.agg(F.sum("results")).first()[0]
    rows = sum(spark.read.parquet(f"{sf_small}/{t}.parquet").count()
               for t in ("ping_results", "dns_results", "traceroute_results"))
    assert total == rows


def test_keyed_data_set_keeps_whole_records(spark, sf_small, scratch):
    import json
    out = f"{scratch}/keyed-records"
    failures.write_keyed_failures(spark, sf_small, out)
    back = spark.read.parquet(out)
    assert set(back.columns) >= {"probe_key", "time_key", "is_failure", "record"}
    sample = json.loads(back.where("type = 'dns'").first().record)
    assert "file_name" in sample and "msm_id" in sample
