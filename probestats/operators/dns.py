"""DNS results: responses, decoded messages, questions, records and summaries.

Only the wire-format decoding runs in Python, as one Arrow-batched pandas
UDF over the base64 buffer column; everything around it (unpivoting the
buffers, exploding sections, naming codes, aggregating) stays in the JVM.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probestats.functions.dns_names import class_name, type_name
from probestats.functions.timeutil import hour_start_ts
from probestats.functions import dns_wire
from probestats.functions.dns_wire import decode_base64_message
from probestats.operators.medians import value_stats
from probestats.operators.partitioning import spread_for_python

# Ship the decoder to Python workers by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(dns_wire)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

I, L, S, B = T.IntegerType(), T.LongType(), T.StringType(), T.BooleanType()

HEADER_FIELDS = [("msg_id", I), ("qr", B), ("opcode", I), ("aa", B), ("tc", B), ("rd", B), ("ra", B),
                 ("rcode", I), ("qdcount", I), ("ancount", I), ("nscount", I), ("arcount", I),
                 ("questions", I), ("answers", I), ("authorities", I), ("additionals", I),
                 ("edns_udp_size", I), ("edns_version", I), ("edns_do", B), ("decode_error", S)]
QUESTION = T.StructType([T.StructField(n, t) for n, t in
                         [("position", I), ("qname", S), ("qtype_code", I), ("qclass_code", I)]])
RECORD = T.StructType([T.StructField(n, t) for n, t in
                       [("section", S), ("position", I), ("name", S), ("type_code", I), ("class_code", I),
                        ("ttl", L), ("data", S)]])
DECODED = T.StructType([T.StructField(n, t) for n, t in HEADER_FIELDS]
                       + [T.StructField("questions_list", T.ArrayType(QUESTION)),
                          T.StructField("records", T.ArrayType(RECORD))])
_COLUMNS = [f.name for f in DECODED.fields]


@F.pandas_udf(DECODED)
def decode_buffers(buffers: pd.Series) -> pd.DataFrame:
    """Decode a batch of base64 DNS messages; a bad buffer yields an error value, never an exception."""
    rows = []
    for text in buffers:
        decoded = decode_base64_message(text)
        rows.append({} if decoded is None else decoded)
    return pd.DataFrame(rows, columns=_COLUMNS).astype(object).where(lambda d: d.notna(), None)


def responses(dns: DataFrame) -> DataFrame:
    """One row per response: the single ``result``, else each ``resultset`` element in order."""
    single = F.array(F.struct(F.col("dst_addr").alias("dst_addr"), F.col("src_addr").alias("src_addr"),
                              F.col("result").alias("result"), F.lit(False).alias("timed_out")))
    many = F.transform(F.col("resultset"), lambda e: F.struct(
        e["dst_addr"].alias("dst_addr"), e["src_addr"].alias("src_addr"), e["result"].alias("result"),
        e["error"]["timeout"].isNotNull().alias("timed_out")))
    chosen = F.when(F.col("result").isNotNull(), single).otherwise(many)
    x = dns.select("msm_id", "prb_id", "timestamp", "file_name", chosen.alias("_r"))
    x = x.select("msm_id", "prb_id", "timestamp", "file_name", F.size("_r").alias("response_count"),
                 F.posexplode("_r").alias("response_index", "r"))
    return x.select(
        "msm_id", "prb_id", "timestamp", "file_name", F.col("response_index").cast("int"),
        F.col("response_count").cast("int"), F.col("r.result.ID").alias("response_id"),
        F.col("r.dst_addr").alias("destination_address"), F.col("r.src_addr").alias("source_address"),
        F.col("r.result.rt").alias("response_time"), F.col("r.result.abuf").alias("abuf"),
        F.col("r.result.qbuf").alias("qbuf"), F.col("r.timed_out").alias("timed_out"),
        F.size(F.col("r.result.answers")).alias("summary_answers"))


def messages(resp: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One decoded row per non-NULL buffer: kind 'query' for qbuf, 'answer' for abuf; ``carry`` names further columns to keep."""
    buffers = F.array(F.struct(F.lit("query").alias("kind"), F.col("qbuf").alias("buf")),
                      F.struct(F.lit("answer").alias("kind"), F.col("abuf").alias("buf")))
    x = (resp.select("msm_id", "prb_id", "timestamp", "file_name", "response_index", "summary_answers", *carry,
                     F.inline(buffers))
         .where(F.col("buf").isNotNull()))
    x = spread_for_python(x)
    return x.select("msm_id", "prb_id", "timestamp", "file_name", "response_index", "kind", "summary_answers", *carry,
                    decode_buffers(F.col("buf")).alias("m"))


def message_header(msgs: DataFrame) -> DataFrame:
    return msgs.select("msm_id", "prb_id", "timestamp", "response_index", "kind",
                       *[F.col(f"m.{n}").alias(n) for n, _ in HEADER_FIELDS])


def questions(msgs: DataFrame) -> DataFrame:
    """One row per question of messages whose question section decoded fully."""
    # The outer generator plus a filter on its output keeps the optimizer from inferring a
    # filter on the decoded column and evaluating the decoder a second time below the shuffle.
    x = (msgs.select("msm_id", "prb_id", "timestamp", "file_name", "response_index", "kind",
                     F.inline_outer("m.questions_list"))
         .where(F.col("position").isNotNull()))
    return x.select("msm_id", "prb_id", "timestamp", "file_name", "response_index", "kind", "position", "qname",
                    type_name(F.col("qtype_code")).alias("qtype"), class_name(F.col("qclass_code")).alias("qclass"))


def records(msgs: DataFrame) -> DataFrame:
    """One row per resource record decoded (records before a decode failure are kept)."""
    x = (msgs.select("msm_id", "prb_id", "timestamp", "response_index", "kind", F.inline_outer("m.records"))
         .where(F.col("position").isNotNull()))
    return x.select("msm_id", "prb_id", "timestamp", "response_index", "kind", "section", "position", "name",
                    type_name(F.col("type_code")).alias("type"), "class_code", "ttl", "data")


TXT = 16  # record type code


def named_instances(resp: DataFrame) -> DataFrame:
    """``msm_id, prb_id, response_time, instance`` of each response for each instance named in its TXT answers."""
    txt = F.filter("m.records", lambda r: (r["section"] == "answer") & (r["type_code"] == TXT))
    # As in questions(), only the outer generator's output is filtered, so messages are decoded once.
    return (messages(resp.withColumn("qbuf", F.lit(None).cast("string")), ("response_time",))
            .select("msm_id", "prb_id", "response_time",
                    F.explode_outer(F.array_distinct(F.transform(txt, lambda r: r["data"]))).alias("instance"))
            .where(F.col("instance").isNotNull()))


def instance_catchment(named: DataFrame) -> DataFrame:
    """Per measurement and instance: responses, probes, probes that saw no other instance, and median response time.

    A probe is exclusive to an instance if the pair is the only one of its
    measurement and probe. That is seen from the counted pairs, so neither a
    probe's instances nor an instance's probes are ever collected.
    """
    per_probe = named.groupBy("msm_id", "prb_id", "instance").agg(F.count(F.lit(1)).alias("_n"))
    only = F.count(F.lit(1)).over(Window.partitionBy("msm_id", "prb_id")) == 1
    seen = per_probe.withColumn("_only", only & F.col("prb_id").isNotNull()).groupBy("msm_id", "instance").agg(
        F.sum("_n").alias("responses"), F.count("prb_id").alias("probes"), F.count_if("_only").alias("sole_probes"))
    times = value_stats(named, ["msm_id", "instance"], "response_time").select(
        F.col("msm_id").alias("_msm"), F.col("instance").alias("_instance"), F.col("median").alias("median_response_ms"))
    same = F.col("msm_id").eqNullSafe(F.col("_msm")) & (F.col("instance") == F.col("_instance"))
    return seen.join(times, same, "left").drop("_msm", "_instance")


def rcode_counts(msgs: DataFrame) -> DataFrame:
    """Answer messages per measurement and response code, and those carrying answers."""
    answers = msgs.where(F.col("kind") == "answer")
    return answers.groupBy("msm_id", F.col("m.rcode").alias("rcode")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("m.answers") > 0).alias("with_answers"))


def error_counts(dns: DataFrame) -> DataFrame:
    """Per probe: results, socket errors, timeouts, answered results and empty origins."""
    answered = F.col("result").isNotNull() | F.coalesce(F.size("resultset") > 0, F.lit(False))
    return dns.groupBy("prb_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("error.socket").isNotNull()).alias("socket_errors"),
        F.count_if(F.col("error.timeout").isNotNull()).alias("timeouts"),
        F.count_if(answered).alias("answered"),
        F.count_if(F.col("from") == "").alias("empty_origin"))


def response_time_quantiles(resp: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response time per measurement."""
    timed = resp.where(F.col("response_time").isNotNull())
    agg = timed.groupBy("msm_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx("response_time", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("msm_id", "responses", F.get(F.col("_q"), 0).alias("rt_p50"),
                      F.get(F.col("_q"), 1).alias("rt_p90"), F.get(F.col("_q"), 2).alias("rt_p99"))


def answer_summary_check(msgs: DataFrame) -> DataFrame:
    """Per measurement: answer buffers, and those whose decoded answers disagree with the stored summary.

    Results carry a pre-parsed list of answers beside the raw answer buffer;
    a damaged buffer can decode to a different number of answer records, or
    not at all.
    """
    answers = msgs.where(F.col("kind") == "answer")
    decoded = F.col("m.answers")
    summary = F.col("summary_answers")
    has_summary = summary.isNotNull() & (summary >= 0)
    return answers.groupBy("msm_id").agg(
        F.count(F.lit(1)).alias("answer_buffers"),
        F.count_if(F.col("m.decode_error").isNotNull()).alias("undecodable"),
        F.count_if(has_summary).alias("with_summary"),
        F.count_if(has_summary & (decoded.isNull() | (decoded != summary))).alias("disagreeing"))


def resolver_outcomes(dns: DataFrame) -> DataFrame:
    """Per resolver and UTC hour: query attempts, answered ones, timeouts and socket errors.

    Each response of a result is one attempt at its own destination; a result
    with only an error is one attempt at the row's address, or at its target
    name when the socket error left no address.
    """
    single = F.array(F.struct(F.col("dst_addr").alias("resolver"), F.lit(True).alias("answered"),
                              F.lit(False).alias("timeout"), F.lit(False).alias("socket")))
    many = F.transform(F.col("resultset"), lambda e: F.struct(
        e["dst_addr"].alias("resolver"), e["result"].isNotNull().alias("answered"),
        e["error"]["timeout"].isNotNull().alias("timeout"), e["error"]["socket"].isNotNull().alias("socket")))
    error_only = F.array(F.struct(F.coalesce(F.col("dst_addr"), F.col("dst_name")).alias("resolver"),
                                  F.lit(False).alias("answered"), F.col("error.timeout").isNotNull().alias("timeout"),
                                  F.col("error.socket").isNotNull().alias("socket")))
    attempts = (F.when(F.col("result").isNotNull(), single)
                .when(F.coalesce(F.size("resultset") > 0, F.lit(False)), many)
                .otherwise(error_only))
    x = dns.select(hour_start_ts(F.col("timestamp")).alias("hour"), F.inline(attempts))
    return x.groupBy("resolver", "hour").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("answered").alias("answered"),
        F.count_if("timeout").alias("timeouts"), F.count_if("socket").alias("socket_errors"))
