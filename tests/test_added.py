import pytest
from pyspark.sql import functions as F

from probestats.plans import cadence, dns, ping
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [(ping.traceroute_hop_loss, ping.TRACEROUTE_HOP_LOSS_SQL),
                                     (cadence.probe_firmware_changes, cadence.PROBE_FIRMWARE_CHANGES_SQL),
                                     (cadence.probe_daily_availability, cadence.PROBE_DAILY_AVAILABILITY_SQL),
                                     (dns.dns_resolver_outcomes, dns.DNS_RESOLVER_OUTCOMES_SQL)])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_added_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_answer_summary_check_counts(spark, sf_small):
    rows = dns.dns_answer_summary_check(spark, sf_small).collect()
    total = sum(r.answer_buffers for r in rows)
    assert total == dns.dns_responses(spark, sf_small).where("abuf IS NOT NULL").count()
    assert all(r.disagreeing <= r.with_summary <= r.answer_buffers for r in rows)
    undecodable = dns.dns_messages(spark, sf_small).where("kind = 'answer' AND decode_error IS NOT NULL").count()
    assert sum(r.undecodable for r in rows) == undecodable
