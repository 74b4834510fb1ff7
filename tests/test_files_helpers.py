import json

import pytest
from pyspark.sql import functions as F

from probestats.functions.addresses import ip_class
from probestats.functions.loss import format_rate, valid_packet_counts
from probestats.functions.timeutil import archive_name, day_bounds
from probestats.operators.joins import attach_summary
from probestats.operators.results import filter_probe, filter_type, select_attributes, union_results
from probestats.plans import loss
from probestats.sources import files
from probestats.sources.sinks import write_loss_report


def _write(path, lines):
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_result_files_round_trip(spark, scratch):
    # Made-up result lines: pings, a DNS result, a double-encoded ping, junk and an empty line.
    ping = {"msm_id": 7, "prb_id": 1, "timestamp": 100, "type": "ping", "from": "10.0.0.1", "sent": 3, "rcvd": 2,
            "avg": 5.5, "result": [{"rtt": 5.0}, {"rtt": 6.0}, {"x": "*"}]}
    ping2 = dict(ping, prb_id=2, **{"from": "10.0.0.2"}, sent=None)
    dns_row = {"msm_id": 8, "prb_id": 1, "timestamp": 101, "type": "dns", "from": "10.0.0.1",
               "result": {"ID": 5, "rt": 12.5, "abuf": "AAAA"}}
    _write(f"{scratch}/a.jsonl", [json.dumps(ping), json.dumps(json.dumps(ping)), "", "{broken"])
    _write(f"{scratch}/b.jsonl", [json.dumps(ping2), json.dumps(dns_row)])
    _write(f"{scratch}/empty.jsonl", [])
    lines = files.read_result_lines(spark, scratch)
    records = files.parse_result_records(lines)
    assert records.count() == 4
    assert [r.line for r in files.unreadable_result_lines(lines).collect()] == ["{broken"]
    pings = files.typed_results(records, "ping")
    assert pings.count() == 3
    sizes = sorted(r[0] for r in pings.select(F.size("result")).collect())
    assert sizes == [3, 3, 3]
    dns = files.typed_results(records, "dns").first()
    assert (dns.result.ID, dns.result.rt) == (5, 12.5)
    got = {r.origin: (r.packets_sent, r.packets_received) for r in loss.origin_loss_from_files(spark, scratch).collect()}
    assert got == {"10.0.0.1": (6, 4), "10.0.0.2": (None, None)}


def test_summary_and_work_list_files(spark, scratch):
    cache = {"1001": {"msm_id": 1001, "type": {"name": "ping"}, "dst_name": "k.example.net", "start_time": 5},
             "10116": {"type": {"name": "dns"}, "start_time": 6, "stop_time": 9}}
    with open(f"{scratch}/cache.json", "w") as fh:
        json.dump(cache, fh)
    rows = {r.msm_id: r for r in files.read_summaries(spark, f"{scratch}/cache.json").collect()}
    assert rows[1001].dst_name == "k.example.net" and rows[10116].type.name == "dns" and rows[10116].stop_time == 9
    assert files.read_summaries(spark, f"{scratch}/missing.json").count() == 0
    _write(f"{scratch}/ids.txt", ["1001", " 5004 ", "x", ""])
    assert sorted(r.msm_id for r in files.read_measurement_ids(spark, f"{scratch}/ids.txt").collect()) == [1001, 5004]
    _write(f"{scratch}/ids.json", [json.dumps({"measurements": [1, 2]}), json.dumps({"measurements": [3, None]})])
    assert sorted(r.msm_id for r in files.read_measurement_ids(spark, f"{scratch}/ids.json", "json").collect()) == [1, 2, 3]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(0.0625, 1741046400 + 3723), (None, 0), (1 / 80, 86399)], "r double, ts bigint")
    out = df.select(format_rate(F.col("r")).alias("f"), day_bounds(F.col("ts")).alias("b"),
                    archive_name(F.col("ts"), F.lit("ping"), F.lit(1001), "minute").alias("n")).collect()
    assert [r.f for r in out] == ["0.062", "None", "0.012"]
    assert (out[0].b.start, out[0].b.end) == (1741046400, 1741046400 + 86399)
    assert out[0].n == "/archive/results/2025/03/2025-03-04-01-02_daily.ping.1001"
    addrs = spark.createDataFrame([("10.0.0.1",), ("2001:db8::1",), ("10.3.1",), ("",), ("x" * 50,)], "a string")
    assert [r[0] for r in addrs.select(ip_class(F.col("a"), "syntax")).collect()] == \
        ["ipv4", "ipv6", "shorter", "ignored", "longer"]
    assert [r[0] for r in addrs.select(ip_class(F.col("a"))).collect()] == \
        ["ipv4", "ipv4", "shorter", "ignored", "longer"]
    counts = spark.createDataFrame([("3", "2"), ("x", "1"), (None, "1"), ("2", "2")], "sent string, rcvd string")
    assert valid_packet_counts(counts).count() == 2


def test_attribute_selection_and_filters(spark, sf_tiny, scratch):
    pings = spark.read.parquet(f"{sf_tiny}/ping_results.parquet")
    joined = attach_summary(pings, spark.read.parquet(f"{sf_tiny}/measurements.parquet"))
    sel = select_attributes(joined, "Filename", "PROBE_ID", "loss_rate", "rtt_avg")
    assert sel.columns == ["filename", "probe_id", "loss_rate", "rtt_avg"]
    with pytest.raises(ValueError):
        select_attributes(joined, "nonsense")
    probe = pings.where("prb_id IS NOT NULL").first().prb_id
    assert filter_probe(pings, probe).where(F.col("prb_id") != probe).count() == 0
    assert filter_probe(pings).count() == pings.count()
    dns = spark.read.parquet(f"{sf_tiny}/dns_results.parquet")
    both = union_results(pings, dns)
    assert both.count() == pings.count() + dns.count()
    assert filter_type(both, "dns").count() == dns.where("type = 'dns'").count()
    report = loss.probe_loss_report(spark, sf_tiny)
    write_loss_report(report, f"{scratch}/tsv", "tsv", decimals=True)
    back = spark.read.option("sep", "\t").csv(f"{scratch}/tsv")
    assert back.count() == report.count() and len(back.columns) == 5


def test_key_list_sorts_by_code_point(spark):
    from probestats.functions.keys import key_list, pair_key
    # Made-up keys mixing case, accents and a character outside the basic plane.
    df = spark.createDataFrame([({"é": 1, "Z": 2, "a": 3, "\U0001F600": 4, "": 5},)], "m map<string,bigint>")
    got = df.select(key_list(F.col("m"))).first()[0]
    assert got == "".join(k + ";" for k in sorted(["é", "Z", "a", "\U0001F600", ""]))
    keys = spark.createDataFrame([(None, "t"), (5, None)], "a bigint, b string")
    assert [r[0] for r in keys.select(pair_key(F.col("a"), F.col("b"))).collect()] == ["None ; t", "5 ; None"]
