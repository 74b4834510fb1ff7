"""DNS jobs: responses, decoded messages, questions, records, query-type export and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.operators import dns as ops
from probestats.session import ensure_checkpoint_dir
from probestats.sources.sinks import write_csv
from probestats.sources.tables import read_table


def _dns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dns_results")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return ops.responses(_dns(spark, root).select(
        "msm_id", "prb_id", "timestamp", "file_name", "dst_addr", "src_addr", "result", "resultset"))


def dns_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per DNS response with addresses, response time and both raw buffers."""
    return _responses(spark, root).drop("file_name", "summary_answers")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.messages(_responses(spark, root))


def dns_messages(spark: SparkSession, root: str) -> DataFrame:
    """Header, EDNS0 fields and section sizes of every query and answer buffer."""
    return ops.message_header(_messages(spark, root))


def dns_questions(spark: SparkSession, root: str) -> DataFrame:
    """One row per question of each decoded DNS message."""
    return ops.questions(_messages(spark, root)).drop("file_name")


def dns_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per answer, authority and additional record, with its data as text."""
    return ops.records(_messages(spark, root))


def as_qtype_table(messages: DataFrame) -> DataFrame:
    """The columns of the query-type export: one row per question in an answer message."""
    qs = ops.questions(messages).where(F.col("kind") == "answer")
    return qs.select(F.col("file_name").alias("Filename"), F.col("msm_id").alias("Measurement_ID"),
                     F.col("qtype").alias("Qtype"))


def dns_qtype_export(spark: SparkSession, root: str) -> DataFrame:
    """File, measurement and query type of every question in every answer message."""
    return as_qtype_table(_messages(spark, root))


def save_qtype_export(spark: SparkSession, root: str, out: str) -> None:
    """Write the query-type export as CSV with header Filename, Measurement_ID, Qtype."""
    write_csv(dns_qtype_export(spark, root), out)


def dns_instance_catchment(spark: SparkSession, root: str) -> DataFrame:
    """Which server instance answers which probes, from the instance names that servers give in TXT answers."""
    ensure_checkpoint_dir(spark)
    # Decoding is the costly part, and the catchments read its result several times.
    return ops.instance_catchment(ops.named_instances(_responses(spark, root)).checkpoint())


def dns_rcode_by_measurement(spark: SparkSession, root: str) -> DataFrame:
    """Answer messages per measurement and response code."""
    return ops.rcode_counts(_messages(spark, root))


def dns_error_counts_by_probe(spark: SparkSession, root: str) -> DataFrame:
    """Per probe: DNS results, socket errors, timeouts and answered results."""
    return ops.error_counts(_dns(spark, root).select("prb_id", "error", "result", "resultset", "from"))


def approx_dns_response_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate response-time median, 90th and 99th percentile per measurement."""
    return ops.response_time_quantiles(_responses(spark, root))


DNS_RESPONSES_SQL = """
SELECT msm_id, prb_id, timestamp, 0 AS response_index, 1 AS response_count, result.ID AS response_id,
       dst_addr AS destination_address, src_addr AS source_address, result.rt AS response_time,
       result.abuf AS abuf, result.qbuf AS qbuf, FALSE AS timed_out
FROM dns_results WHERE result IS NOT NULL
UNION ALL
SELECT msm_id, prb_id, timestamp, CAST(i - 1 AS INT), CAST(len(resultset) AS INT), resultset[i].result.ID,
       resultset[i].dst_addr, resultset[i].src_addr, resultset[i].result.rt, resultset[i].result.abuf,
       resultset[i].result.qbuf, resultset[i].error.timeout IS NOT NULL
FROM (SELECT *, generate_subscripts(resultset, 1) AS i FROM dns_results WHERE result IS NULL AND len(resultset) > 0)
"""

DNS_ERROR_COUNTS_SQL = """
SELECT prb_id, CAST(COUNT(*) AS BIGINT) AS results,
       CAST(COUNT(*) FILTER (WHERE error.socket IS NOT NULL) AS BIGINT) AS socket_errors,
       CAST(COUNT(*) FILTER (WHERE error.timeout IS NOT NULL) AS BIGINT) AS timeouts,
       CAST(COUNT(*) FILTER (WHERE result IS NOT NULL OR COALESCE(len(resultset) > 0, FALSE)) AS BIGINT) AS answered,
       CAST(COUNT(*) FILTER (WHERE "from" = '') AS BIGINT) AS empty_origin
FROM dns_results GROUP BY prb_id
"""


def dns_answer_summary_check(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement: answer buffers whose decoded answers disagree with the stored answer summary."""
    return ops.answer_summary_check(_messages(spark, root))


def dns_resolver_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """DNS attempts, answers, timeouts and socket errors per resolver and UTC hour."""
    return ops.resolver_outcomes(_dns(spark, root).select(
        "timestamp", "dst_addr", "dst_name", "error", "result", "resultset"))


DNS_RESOLVER_OUTCOMES_SQL = """
WITH a AS (
  SELECT timestamp, dst_addr AS resolver, TRUE AS answered, FALSE AS timeout, FALSE AS socket
  FROM dns_results WHERE result IS NOT NULL
  UNION ALL
  SELECT timestamp, e.dst_addr, e.result IS NOT NULL, e.error.timeout IS NOT NULL, e.error.socket IS NOT NULL
  FROM (SELECT timestamp, unnest(resultset) AS e FROM dns_results WHERE result IS NULL AND len(resultset) > 0)
  UNION ALL
  SELECT timestamp, COALESCE(dst_addr, dst_name), FALSE, error.timeout IS NOT NULL, error.socket IS NOT NULL
  FROM dns_results WHERE result IS NULL AND COALESCE(len(resultset), 0) = 0)
SELECT resolver, to_timestamp(timestamp - timestamp % 3600) AS hour, CAST(COUNT(*) AS BIGINT) AS attempts,
       CAST(COUNT(*) FILTER (WHERE answered) AS BIGINT) AS answered,
       CAST(COUNT(*) FILTER (WHERE timeout) AS BIGINT) AS timeouts,
       CAST(COUNT(*) FILTER (WHERE socket) AS BIGINT) AS socket_errors
FROM a GROUP BY 1, 2
"""
