"""Physical-plan checks: the plans keep their intended shape."""

import contextlib
import io
import re

import pytest

from probestats.plans import activity, cadence, geo, loss, ping, results


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [loss.origin_loss_report, activity.activity_profile_by_probe,
                                 cadence.interarrival_gaps, geo.geo_tag_results, geo.loss_by_country,
                                 ping.ping_details, results.duplicate_result_report])
def test_no_python_and_no_nested_loops(spark, sf_tiny, job):
    text = plan_text(job(spark, sf_tiny))
    for bad in ("ArrowEvalPython", "BatchEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text, bad


def test_flagship_is_one_shuffle_with_pruned_scan(spark, sf_tiny):
    text = plan_text(loss.origin_loss_report(spark, sf_tiny))
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
    assert "ReadSchema: struct<from:string,sent:bigint,rcvd:bigint>" in text
    assert "partial_sum" in text


def test_time_window_reaches_the_scan(spark, sf_tiny):
    text = plan_text(results.results_in_window(spark, sf_tiny))
    assert "GreaterThanOrEqual(timestamp,1741046400)" in text
    assert "LessThanOrEqual(timestamp,1741132799)" in text


def test_summary_lookup_is_broadcast(spark, sf_tiny):
    text = plan_text(results.results_with_summary(spark, sf_tiny))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_duplicate_report_never_shuffles_whole_rows(spark, sf_tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        text = plan_text(results.duplicate_result_report(spark, sf_tiny))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", text, flags=re.M)
    assert shuffled and not any("src_addr" in columns for columns in shuffled)


@pytest.mark.parametrize("name", ["dns_messages", "dns_questions", "dns_records", "dns_qtype_export",
                                  "dns_rcode_by_measurement"])
def test_dns_decoder_runs_once(spark, sf_tiny, name):
    from probestats.plans import dns
    text = plan_text(getattr(dns, name)(spark, sf_tiny))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", text, flags=re.M)) == 1
