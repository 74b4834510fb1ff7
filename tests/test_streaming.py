"""Streaming jobs: the final table equals the batch job, also across a stop and restart."""

import os

import pytest

from pyspark.sql import functions as F

from probestats.plans import archive, failures, loss, streaming
from probestats.sources.schemas import PING_RESULT, RESULT_LINES
from probestats.streaming import jobs
from probestats.operators import archive as archive_ops
from probestats.sources.tables import read_results
from tests.oracle import assert_matches, normalized


def _land(spark, root, name, landing, parts, schema, order):
    """Split a table into ``parts`` files in a landing folder (in a made-up arrival order)."""
    df = spark.read.schema(schema).parquet(f"{root}/{name}.parquet")
    chunks = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/part{i}")
    return [f"{landing}/part{i}" for i in range(parts)]


def _move_in(spark, src, dst, schema, i):
    spark.read.schema(schema).parquet(src).coalesce(1).write.parquet(f"{dst}/batch{i}")


def test_registered_streaming_jobs_equal_batch(spark, sf_tiny):
    assert normalized(streaming.streaming_origin_loss(spark, sf_tiny).collect()) == \
        normalized(loss.origin_loss_report(spark, sf_tiny).collect())
    arch = streaming.streaming_archive_ingest(spark, sf_tiny)
    assert normalized(arch.collect()) == normalized(archive.archive_daily_ingest(spark, sf_tiny).collect())


def test_origin_loss_survives_restart(spark, sf_small, scratch):
    parts = _land(spark, sf_small, "ping_results", f"{scratch}/parts", 4, PING_RESULT, ["prb_id", "timestamp"])
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    for i in range(2):
        _move_in(spark, parts[i], landing, PING_RESULT, i)
    jobs.start_origin_loss(spark, f"{landing}/*", table, ckpt, max_files=1).awaitTermination()
    for i in range(2, 4):
        _move_in(spark, parts[i], landing, PING_RESULT, i)
    jobs.start_origin_loss(spark, f"{landing}/*", table, ckpt, max_files=1).awaitTermination()
    assert normalized(jobs.current_origin_loss(spark, table).collect()) == \
        normalized(loss.origin_loss_report(spark, sf_small).collect())


def test_hourly_failures_survive_restart_with_late_rows(spark, sf_small, scratch):
    # Later files hold older hours too: arrival order is by probe, not by time.
    parts = _land(spark, sf_small, "ping_results", f"{scratch}/parts", 3, PING_RESULT, ["prb_id"])
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    _move_in(spark, parts[0], landing, PING_RESULT, 0)
    jobs.start_hourly_failures(spark, f"{landing}/*", table, ckpt, max_files=1).awaitTermination()
    for i in (1, 2):
        _move_in(spark, parts[i], landing, PING_RESULT, i)
    jobs.start_hourly_failures(spark, f"{landing}/*", table, ckpt, max_files=1).awaitTermination()
    got = normalized(jobs.current_hourly_failures(spark, table).collect())
    flagged = failures.failure_flags(spark, sf_small)
    pings = spark.read.parquet(f"{sf_small}/ping_results.parquet").where("timestamp IS NOT NULL")
    want = (pings.withColumn("flag", F.when(F.col("type") == "ping",
                                            F.try_divide((F.col("sent") - F.col("rcvd")).cast("double"),
                                                         F.when(F.col("sent") != 0, F.col("sent"))) >= 0.1))
            .groupBy(F.timestamp_seconds(F.col("timestamp") - F.pmod("timestamp", F.lit(3600))).alias("hour"))
            .agg(F.count_if(F.col("type") == "ping"), F.count_if(F.col("flag").isNotNull()), F.count_if("flag")))
    assert got == normalized(want.collect())
    assert flagged.count() > 0


def test_archive_stream_survives_restart_and_relanding(spark, sf_small, scratch):
    parts = _land(spark, sf_small, "result_lines", f"{scratch}/parts", 3, RESULT_LINES, ["landed_at"])
    landing = f"{scratch}/landing"
    out, quarantine, ckpt = f"{scratch}/archive", f"{scratch}/quarantine", f"{scratch}/ckpt"
    stored = archive_ops.stored_days(read_results(spark, sf_small, ["file_name"]))
    _move_in(spark, parts[0], landing, RESULT_LINES, 0)
    jobs.start_archive_ingest(spark, f"{landing}/*", stored, out, quarantine, ckpt, max_files=1).awaitTermination()
    for i in (1, 2):
        _move_in(spark, parts[i], landing, RESULT_LINES, i)
    # The first file lands once more, later.
    _move_in(spark, parts[0], landing, RESULT_LINES, 3)
    jobs.start_archive_ingest(spark, f"{landing}/*", stored, out, quarantine, ckpt, max_files=1).awaitTermination()
    got = archive_ops.read_archive(spark, out).select(*archive_ops.ARCHIVE_COLUMNS)
    assert normalized(got.collect()) == normalized(archive.archive_daily_ingest(spark, sf_small).collect())


def test_hourly_failures_match_sql(spark, sf_tiny):
    assert_matches(streaming.streaming_hourly_failures(spark, sf_tiny), sf_tiny, streaming.STREAMING_HOURLY_FAILURES_SQL)


def test_probe_sessions_survive_restart_with_late_rows(spark, sf_tiny, scratch):
    # Arrival order is by a hash of the time, so later files split, lengthen and join earlier sessions.
    parts = _land(spark, sf_tiny, "ping_results", f"{scratch}/parts", 3, PING_RESULT, ["timestamp"])
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    for batch in ((0,), (1, 2)):
        for i in batch:
            _move_in(spark, parts[i], landing, PING_RESULT, i)
        jobs.start_probe_sessions(spark, f"{landing}/*", table, ckpt, max_files=1).awaitTermination()
    assert_matches(jobs.current_probe_sessions(spark, table), sf_tiny, streaming.STREAMING_PROBE_SESSIONS_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_probe_sessions_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches(streaming.streaming_probe_sessions(spark, root), root, streaming.STREAMING_PROBE_SESSIONS_SQL)
