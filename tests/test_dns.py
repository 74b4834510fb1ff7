import base64
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from probestats.operators import dns as ops
from probestats.plans import dns
from tests.oracle import assert_matches, duckdb_rows


@pytest.mark.parametrize("job,sql", [(dns.dns_responses, dns.DNS_RESPONSES_SQL),
                                     (dns.dns_error_counts_by_probe, dns.DNS_ERROR_COUNTS_SQL)])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


# A tiny encoder for made-up test messages.
def name(n):
    if n == "":
        return b"\x00"
    return b"".join(bytes([len(p)]) + p.encode() for p in n.split(".")) + b"\x00"


def rr(owner, rtype, rclass, ttl, rdata):
    return owner + struct.pack(">HHIH", rtype, rclass, ttl, len(rdata)) + rdata


def message(qd, an=(), ns=(), ar=(), flags=0x8180, msg_id=4660):
    head = struct.pack(">HHHHHH", msg_id, flags, len(qd), len(an), len(ns), len(ar))
    body = b"".join(name(q) + struct.pack(">HH", t, c) for q, t, c in qd)
    return head + body + b"".join(an) + b"".join(ns) + b"".join(ar)


def test_decoding_udf_on_made_up_buffers(spark):
    buffers = [base64.b64encode(message([("version.server", 16, 3)], flags=0x8185)).decode(), "%%%", None,
               base64.b64encode(b"\x01\x02").decode()]
    df = spark.createDataFrame([(b,) for b in buffers], "buf string")
    rows = df.select(ops.decode_buffers("buf").alias("m")).select("m.rcode", "m.decode_error", "m.questions").collect()
    assert [tuple(r) for r in rows] == [(5, None, 1), (None, "base64", None), (None, None, None), (None, "short", None)]


def test_header_matches_native_decoding(spark, sf_small):
    # Cross-check the Python decoder with a JVM-only reading of the header bytes.
    msgs = dns.dns_messages(spark, sf_small).where("decode_error IS NULL OR decode_error IN ('truncated', 'pointer_loop')")
    raw = ops.messages(dns._responses(spark, sf_small))
    raw = raw.where(F.col("m.decode_error").isNull())
    check = raw.select(F.col("m.msg_id").alias("a"), F.col("m.rcode").alias("b"), F.col("m.qdcount").alias("c"))
    assert check.count() > 0
    resp = dns._responses(spark, sf_small)
    native = (resp.select(F.unbase64("abuf").alias("b")).where(F.length("b") >= 12)
              .select((F.conv(F.hex(F.substring("b", 1, 2)), 16, 10).cast("int")).alias("msg_id"),
                      (F.conv(F.hex(F.substring("b", 4, 1)), 16, 10).cast("int") % 16).alias("rcode")))
    decoded = (dns.dns_messages(spark, sf_small).where("kind = 'answer' AND msg_id IS NOT NULL")
               .select("msg_id", "rcode"))
    assert sorted(map(tuple, native.collect())) == sorted(map(tuple, decoded.collect()))
    assert msgs.count() >= 0


def test_qtype_export_and_csv(spark, sf_small, scratch):
    export = dns.dns_qtype_export(spark, sf_small)
    qs = dns.dns_questions(spark, sf_small).where("kind = 'answer'")
    assert export.count() == qs.count() > 0
    dns.save_qtype_export(spark, sf_small, f"{scratch}/qtypes")
    back = spark.read.option("header", "true").csv(f"{scratch}/qtypes")
    assert back.columns == ["Filename", "Measurement_ID", "Qtype"] and back.count() == export.count()


def test_rcode_counts_cover_answer_buffers(spark, sf_small):
    counts = dns.dns_rcode_by_measurement(spark, sf_small).agg(F.sum("messages")).first()[0]
    answers = dns.dns_responses(spark, sf_small).where("abuf IS NOT NULL").count()
    assert counts == answers


def test_approx_response_time_within_rank_bounds(spark, sf_small):
    got = {r.msm_id: r for r in dns.approx_dns_response_time_quantiles(spark, sf_small).collect()}
    _, rows = duckdb_rows(sf_small, f"SELECT msm_id, response_time FROM ({dns.DNS_RESPONSES_SQL}) WHERE response_time IS NOT NULL")
    by = {}
    for m, v in rows:
        by.setdefault(m, []).append(v)
    assert set(got) == set(by)
    for m, vals in by.items():
        a = np.array(vals)
        assert got[m].responses == len(a)
        for q, v in zip((0.5, 0.9, 0.99), (got[m].rt_p50, got[m].rt_p90, got[m].rt_p99)):
            assert v in set(vals)
            assert (a < v).mean() <= q + 0.01 and (a <= v).mean() >= q - 0.01


def test_catchment_of_made_up_instances(spark):
    """Responses of three probes; "b" alone is seen by probe 3, one response names an instance twice, one names two."""
    def answer(*names, section="an", rtype=16):
        records = [rr(b"\xc0\x0c", rtype, 3, 0, bytes([len(n)]) + n.encode()) for n in names]
        return base64.b64encode(message([("id.server", 16, 3)], **{section: records})).decode()

    rows = [(1, 1, 5.0, answer("a", "a")), (1, 1, 6.0, answer("b")), (1, 2, 8.0, answer("a")), (1, 2, 8.0, answer("a")), (1, None, None, answer("a")),
            (1, 3, 2.0, answer("b")), (2, 3, None, answer("a", "b")), (1, 4, 1.0, answer("x", section="ns")), (1, 4, 1.0, answer("abcd", rtype=1)),
            (1, 5, 1.0, "no base64!"), (1, 5, 1.0, None)]
    responses = spark.createDataFrame([(m, p, 0, "f", 0, 0, t, None, a) for m, p, t, a in rows], (
        "msm_id long, prb_id long, timestamp long, file_name string, response_index int, summary_answers int, response_time double, qbuf string, abuf string"))
    got = ops.instance_catchment(ops.named_instances(responses)).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 4, 2, 1, 8.0), (1, "b", 2, 2, 1, 4.0), (2, "a", 1, 1, 0, None), (2, "b", 1, 1, 0, None)]
