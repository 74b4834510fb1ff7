"""Exports made straight from landed result files: the ping table, DNS query types and a manifest of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from probestats.operators import dns
from probestats.operators.joins import attach_summary
from probestats.plans.dns import as_qtype_table
from probestats.plans.ping import as_ping_table
from probestats.session import unique_subdir
from probestats.sources.lines import judged_lines, parse_lines
from probestats.sources.schemas import DNS_RESPONSE, DNS_RESULTSET_ITEM, EXPORT_FIELDS
from probestats.sources.sinks import write_csv, write_parquet
from probestats.sources.tables import read_table


def _responses(results: DataFrame) -> DataFrame:
    nowhere = F.lit(None).cast("string")
    return dns.responses(results.select(
        "file_name", "msm_id", "prb_id", "timestamp", nowhere.alias("dst_addr"), nowhere.alias("src_addr"),
        F.from_json("result", DNS_RESPONSE).alias("result"),
        F.from_json("resultset", f"array<{DNS_RESULTSET_ITEM.simpleString()}>").alias("resultset")))


def file_manifest(judged: DataFrame, questions: DataFrame) -> DataFrame:
    """What each landed file gave: results, unreadable lines, pings with their packets, and DNS questions by type."""
    counted = F.when((F.col("kind") == "ping") & F.col("result.sent").isNotNull() & F.col("result.rcvd").isNotNull(), F.col("result"))
    files = judged.groupBy("file_name").agg(
        F.count("result").alias("results"), F.count("unreadable").alias("unreadable_lines"), F.count_if(F.col("kind") == "ping").alias("pings"),
        F.sum(counted["sent"]).alias("packets_sent"), F.sum(counted["rcvd"]).alias("packets_received"))
    types = questions.groupBy("Filename", "Qtype").agg(F.count(F.lit(1)).alias("n")).groupBy("Filename").agg(
        F.sum("n").alias("questions"), F.map_from_entries(F.collect_list(F.struct("Qtype", "n"))).alias("qtypes"))
    return files.join(types, F.col("file_name") == F.col("Filename"), "left").select(
        *files.columns, F.coalesce("questions", F.lit(0)).alias("questions"),
        F.coalesce("qtypes", F.create_map().cast("map<string,bigint>")).alias("qtypes"))


def export_result_files(lines: DataFrame, measurements: DataFrame, out: str) -> DataFrame:
    """Write ``ping_table`` and ``dns_query_types`` as CSV, ``unreadable_lines`` and ``manifest`` below ``out``; gives the manifest.

    Earlier exports in these four folders are replaced. Lines are parsed
    once and stored; all outputs come from the stored results. The rows
    written are counted on the way, and the job fails if the manifest does
    not account for each of them.
    """
    spark = lines.sparkSession
    parsed = unique_subdir(spark, "parsed-lines")
    write_parquet(judged_lines(parse_lines(lines, EXPORT_FIELDS), EXPORT_FIELDS), parsed)
    judged = attach_summary(spark.read.parquet(parsed).withColumn("msm_id", F.col("result.msm_id")), measurements).withColumn(
        "kind", F.coalesce("summary_type", "result.type"))
    write_parquet(judged.where("unreadable is not null").select("file_name", "line_no", F.col("unreadable").alias("line")), f"{out}/unreadable_lines")

    def results(kind: str) -> DataFrame:
        return judged.where(F.col("kind") == kind).select("file_name", "summary_target", "result.*")

    pings, asked = Observation(), Observation()
    write_csv(as_ping_table(results("ping")).observe(pings, F.count(F.lit(1)).alias("rows")), f"{out}/ping_table")
    decoded = unique_subdir(spark, "query-types")
    write_parquet(as_qtype_table(dns.messages(_responses(results("dns")))), decoded)
    questions = spark.read.parquet(decoded)
    write_csv(questions.observe(asked, F.count(F.lit(1)).alias("rows")), f"{out}/dns_query_types")

    write_parquet(file_manifest(judged, questions), f"{out}/manifest")
    manifest = spark.read.parquet(f"{out}/manifest")
    listed = manifest.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("pings", "questions")]).first()
    written = (pings.get["rows"], asked.get["rows"])
    if tuple(listed) != written:
        raise RuntimeError(f"the manifest lists {tuple(listed)} pings and questions, but {written} were exported")
    return manifest


def result_file_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export all landed result files to ``out``, by default a new folder below the shared intermediate one; gives the manifest."""
    return export_result_files(read_table(spark, root, "result_lines"), read_table(spark, root, "measurements"),
                               out or unique_subdir(spark, "result-exports"))
