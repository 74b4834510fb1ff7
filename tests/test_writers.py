"""Round trips through the writers: what is written reads back as the job's result."""

from pyspark.sql import functions as F

from probestats.plans import activity, broadband, failures, geo, loss
from tests.oracle import normalized


def test_probe_keyed_records_round_trip(spark, sf_tiny, scratch):
    out = f"{scratch}/by-probe"
    failures.write_probe_keyed_results(spark, sf_tiny, out)
    back = spark.read.parquet(out)
    assert normalized(back.collect()) == normalized(failures.probe_keyed_results(spark, sf_tiny).collect())


def test_broadband_pipeline_stages(spark, sf_tiny, scratch):
    out = f"{scratch}/broadband"
    broadband.run_loss_pipeline(spark, sf_tiny, out)
    assert normalized(spark.read.parquet(f"{out}/hourly").collect()) == \
        normalized(broadband.hourly_loss(spark, sf_tiny).collect())
    assert normalized(spark.read.parquet(f"{out}/loss_by_isp").collect()) == \
        normalized(broadband.hourly_loss_by_isp(spark, sf_tiny).collect())
    assert normalized(spark.read.parquet(f"{out}/loss_by_isp_peak").collect()) == \
        normalized(broadband.hourly_loss_by_isp_peak(spark, sf_tiny).collect())


def test_located_records_round_trip(spark, sf_tiny, scratch):
    out = f"{scratch}/located"
    geo.save_geo_tagged_results(spark, sf_tiny, out)
    assert spark.read.parquet(out).count() == geo.geo_tag_results(spark, sf_tiny).count()


def test_pair_profile_json_and_csv(spark, sf_tiny, scratch):
    prof = activity.activity_profile_by_probe_target(spark, sf_tiny)
    activity.save_pair_profile(prof, f"{scratch}/json", f"{scratch}/csv")
    back = spark.read.schema(prof.schema).json(f"{scratch}/json")
    assert normalized(back.collect()) == normalized(prof.collect())
    header = spark.read.option("header", "true").csv(f"{scratch}/csv").columns
    assert header == ["key", "probe_id", "target", "ping", "dns", "traceroute", "num_origins", "origins_list"]


def test_loss_reports_as_text(spark, sf_tiny, scratch):
    loss.save_origin_loss_report(spark, sf_tiny, f"{scratch}/origins")
    back = spark.read.schema("origin string, packets_sent bigint, packets_received bigint, packets_lost bigint, "
                             "loss_rate double").json(f"{scratch}/origins")
    assert normalized(back.collect()) == normalized(loss.origin_loss_report(spark, sf_tiny).collect())
    loss.save_prefix16_loss_report(spark, sf_tiny, f"{scratch}/prefixes")
    lines = spark.read.text(f"{scratch}/prefixes").collect()
    assert len(lines) == loss.prefix16_loss_report(spark, sf_tiny).count()
    assert all(len(r.value.split("\t")) == 5 for r in lines)
    loss.save_probe_loss_report(spark, sf_tiny, f"{scratch}/probes")
    assert spark.read.text(f"{scratch}/probes").count() == loss.probe_loss_report(spark, sf_tiny).count()
    nulls = loss.probe_loss_report(spark, sf_tiny).where(F.col("probe_id").isNull()).count()
    assert spark.read.text(f"{scratch}/probes").where(F.col("value").startswith("None\t")).count() == nulls
