"""Ping result details, per-packet rows and RTT statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probestats.functions.rtt import array_median, clean_rtt
from probestats.operators.medians import value_stats


def answered_rtts(packets: Column) -> Column:
    """RTTs of answered packets that are not duplicate replies."""
    kept = F.filter(packets, lambda p: p["rtt"].isNotNull() & (F.coalesce(p["dup"], F.lit(0)) != 1))
    return F.transform(kept, lambda p: p["rtt"])


def ping_details(pings: DataFrame) -> DataFrame:
    """Per ping: address family, duplicates, RTT average/median/min/max, counters, size, target, interval."""
    return pings.select(
        "msm_id", "prb_id", "timestamp", "af", F.col("dup").alias("duplicates"),
        clean_rtt(F.col("avg"), None).alias("rtt_average"),
        array_median(answered_rtts(F.col("result"))).alias("rtt_median"),
        clean_rtt(F.col("min"), None).alias("rtt_min"),
        clean_rtt(F.col("max"), None).alias("rtt_max"),
        F.col("sent").alias("packets_sent"), F.col("rcvd").alias("packets_received"),
        F.col("size").alias("packet_size"), F.col("dst_name").alias("destination_name"),
        F.col("dst_addr").alias("destination_address"), "step")


def ping_packets(pings: DataFrame) -> DataFrame:
    """One row per packet, zero-based index; TTL and source fall back to the result's own."""
    exploded = pings.select("msm_id", "prb_id", "timestamp", F.col("ttl").alias("_row_ttl"),
                            F.col("src_addr").alias("_row_src"), F.posexplode("result").alias("packet_index", "p"))
    return exploded.select(
        "msm_id", "prb_id", "timestamp", F.col("packet_index").cast("int"),
        F.col("p.rtt").alias("rtt"), F.coalesce("p.dup", F.lit(0)).alias("dup"),
        F.coalesce(F.col("p.x") == "*", F.lit(False)).alias("lost"), F.col("p.error").alias("error"),
        F.coalesce("p.ttl", "_row_ttl").alias("ttl"), F.coalesce("p.src_addr", "_row_src").alias("source_address"))


def rtt_stats(packets: DataFrame, keys: list[str]) -> DataFrame:
    """Count, min, max, mean and exact median RTT per key over answered, non-duplicate packets."""
    kept = packets.where(F.col("rtt").isNotNull() & (F.coalesce(F.col("dup"), F.lit(0)) != 1))
    return value_stats(kept, keys, "rtt").select(
        *keys, F.col("n").alias("packets"), F.col("least").alias("rtt_min"), F.col("greatest").alias("rtt_max"),
        F.col("mean").alias("rtt_mean"), F.col("median").alias("rtt_median"))
