"""Streaming versions of the origin loss report, hourly failures, probe sessions and the archive ingest.

Each job reads its input with a declared schema as a file stream, keeps
source progress (and aggregation state) in a checkpoint folder and writes
through an idempotent sink, so a stop and restart gives the same final
result as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probestats.functions.loss import both_counters, failure_flag, loss_measures
from probestats.functions.timeutil import hour_start_ts
from probestats.operators import archive as archive_ops
from probestats.sources.schemas import PING_RESULT, RESULT_LINES
from probestats.streaming.versioned import read_current, start_versioned


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def origin_loss_state(pings: DataFrame) -> DataFrame:
    """Running sums per origin; NULL sums mean the origin has no valid row yet."""
    valid = both_counters(F.col("sent"), F.col("rcvd"))
    return pings.groupBy(F.col("from").alias("origin")).agg(
        F.sum(F.when(valid, F.col("sent"))).alias("sent_total"),
        F.sum(F.when(valid, F.col("rcvd"))).alias("received_total"))


def start_origin_loss(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                      max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-origin packet totals current while ping result files arrive."""
    pings = read_stream(spark, source, PING_RESULT, max_files)
    return start_versioned(origin_loss_state(pings), table_path, checkpoint_path, available_now)


def current_origin_loss(spark: SparkSession, table_path: str) -> DataFrame:
    """The origin loss report as of the last completed micro-batch."""
    cur = read_current(spark, table_path, ["origin"], ["sent_total", "received_total"],
                       "origin string, sent_total bigint, received_total bigint")
    return cur.select("origin", *loss_measures(F.col("sent_total"), F.col("received_total")))


def hourly_failure_state(pings: DataFrame) -> DataFrame:
    """Running ping, classified and failure counts per UTC hour; late rows still count."""
    flag = failure_flag(F.col("type"), F.col("sent"), F.col("rcvd"))
    rows = pings.where(F.col("timestamp").isNotNull())
    return rows.groupBy(hour_start_ts(F.col("timestamp")).alias("hour")).agg(
        F.count_if(F.col("type") == "ping").alias("pings"),
        F.count_if(flag.isNotNull()).alias("classified"),
        F.count_if(flag).alias("failures"))


def start_hourly_failures(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep hourly ping failure counts current while ping result files arrive.

    No watermark is set, because every late row must still be counted; the
    state holds one small row per hour seen.
    """
    pings = read_stream(spark, source, PING_RESULT, max_files)
    return start_versioned(hourly_failure_state(pings), table_path, checkpoint_path, available_now)


def current_hourly_failures(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path, ["hour"], ["pings", "classified", "failures"],
                        "hour timestamp, pings bigint, classified bigint, failures bigint")


SESSION_GAP = 3600


def session_pieces(pings: DataFrame) -> DataFrame:
    """Running first and last result, count and measurements per probe and UTC hour.

    Results of one hour are never further apart than the gap that ends a
    session, so an hour is always part of a single session. Its piece only
    grows, whatever order results arrive in.
    """
    rows = pings.where(F.col("prb_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy("prb_id", F.floor(F.col("timestamp") / SESSION_GAP).alias("hour")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("results"),
        F.collect_set("msm_id").alias("measurements"))


def joined_sessions(pieces: DataFrame) -> DataFrame:
    """Sessions of each probe: pieces follow each other as long as no gap between results exceeds an hour."""
    series = Window.partitionBy("prb_id").orderBy("hour")
    begins = F.coalesce(F.col("first") - F.lag("last").over(series) > SESSION_GAP, F.lit(True))
    numbered = pieces.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(series))
    return numbered.groupBy("prb_id", "_session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("results").alias("results"),
        F.size(F.array_distinct(F.flatten(F.collect_list("measurements")))).cast("bigint").alias("measurements")).drop("_session")


def start_probe_sessions(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                         max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the periods in which each probe reports current while ping result files arrive.

    No watermark is set, because a late result can still lengthen or join
    sessions; the state holds one row per probe and hour seen.
    """
    pings = read_stream(spark, source, PING_RESULT, max_files)
    return start_versioned(session_pieces(pings), table_path, checkpoint_path, available_now)


def current_probe_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The sessions as of the last completed micro-batch."""
    return joined_sessions(read_current(spark, table_path, ["prb_id", "hour"], ["first", "last", "results", "measurements"],
                                        "prb_id bigint, hour bigint, first bigint, last bigint, results bigint, measurements array<bigint>"))


def start_archive_ingest(spark: SparkSession, source: str, stored: DataFrame, archive_path: str,
                         quarantine_path: str, checkpoint_path: str, max_files: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Load landing result lines into the archive continuously.

    Each micro-batch runs the daily ingest: lines of stored measurement-days
    are skipped and rows already in the archive (from an earlier landing of
    the same file, or from a batch replayed after a restart) are not added
    again. Nothing is dropped for arriving late.
    """
    lines = read_stream(spark, source, RESULT_LINES, max_files)
    stored = stored.persist()

    def load(batch: DataFrame, batch_id: int) -> None:
        archive_ops.ingest(batch.sparkSession, batch, stored, archive_path, quarantine_path)

    writer = (lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(load))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
