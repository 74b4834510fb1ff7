"""Traceroute summaries from the hop array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probestats.functions.rtt import array_median
from probestats.functions.timeutil import utc_date
from probestats.operators.medians import value_stats


def traceroute_details(traces: DataFrame) -> DataFrame:
    """Per traceroute: hop count, median RTT of the last hop and whether it and the target answered."""
    hops = F.col("result")
    has_hop = F.coalesce(F.size(hops) > 0, F.lit(False))
    replies = F.try_element_at(hops, F.lit(-1))["result"]
    rtts = F.filter(F.transform(replies, lambda r: r["rtt"]), lambda x: x.isNotNull())
    answered = F.coalesce(F.exists(replies, lambda r: r["rtt"].isNotNull()), F.lit(False))
    reached = F.coalesce(
        F.exists(replies, lambda r: F.coalesce(r["from"] == F.col("dst_addr"), F.lit(False))), F.lit(False))
    return traces.select(
        "msm_id", "prb_id", "timestamp", "af", F.col("dst_name").alias("destination_name"),
        F.col("dst_addr").alias("destination_address"), F.col("src_addr").alias("source_address"),
        F.col("endtime").alias("end_time"), F.timestamp_seconds("endtime").alias("end_time_timestamp"),
        "paris_id", "size", F.col("proto").alias("protocol"),
        F.when(hops.isNotNull(), F.size(hops)).alias("total_hops"),
        F.when(has_hop, array_median(rtts)).alias("last_rtt"),
        F.when(has_hop, reached).alias("destination_ip_responded"),
        F.when(has_hop, answered).alias("last_hop_responded"))


def path_summary(details: DataFrame) -> DataFrame:
    """Per measurement and UTC day: runs, runs reaching the target, answering last hops, mean hops."""
    return (details.where(F.col("timestamp").isNotNull())
            .groupBy("msm_id", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("traceroutes"),
                 F.count_if(F.col("destination_ip_responded")).alias("reached"),
                 F.count_if(F.col("last_hop_responded")).alias("last_hop_answered"),
                 F.avg("total_hops").alias("mean_hops")))


def hop_loss(traces: DataFrame) -> DataFrame:
    """Per measurement and hop number: traceroutes reaching the hop, replies, lost and answered replies.

    Hops and their replies are exploded in place (a hop without replies
    keeps one row) and counted in one combinable aggregation; a hop is
    counted once, at its first reply.
    """
    hops = traces.select("msm_id", F.inline("result"))
    replies = hops.select("msm_id", "hop", F.posexplode_outer("result").alias("pos", "r"))
    grouped = replies.groupBy("msm_id", "hop").agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("traceroutes"),
        F.count("r").alias("replies"),
        F.count_if(F.col("r.x") == "*").alias("lost"),
        F.count_if(F.col("r.rtt").isNotNull()).alias("answered"))
    rtts = value_stats(replies.select("msm_id", "hop", F.col("r.rtt").alias("rtt")), ["msm_id", "hop"], "rtt").select(
        F.col("msm_id").alias("_msm"), F.col("hop").alias("_hop"), F.col("median").alias("rtt_median"))
    same = F.col("msm_id").eqNullSafe(F.col("_msm")) & F.col("hop").eqNullSafe(F.col("_hop"))
    return grouped.join(rtts, same, "left").select("msm_id", "hop", "traceroutes", "replies", "lost", "answered",
                          F.try_divide(F.col("lost").cast("double"), F.when(F.col("replies") > 0, F.col("replies")))
                          .alias("loss_share"), "rtt_median")


def link_delays(traces: DataFrame) -> DataFrame:
    """Per link between routers at consecutive hops and UTC day: traceroutes, probes and the differences of their RTTs.

    Every reply at one hop is paired with every reply at the next one of the
    same traceroute; a hop has a handful of replies.
    """
    def replies(number: Column, address: str, rtt: str) -> Column:
        hops = F.filter("result", lambda hop: hop["hop"] == number)
        found = F.filter(F.flatten(F.transform(hops, lambda hop: F.coalesce(hop["result"], F.array()))),
                         lambda r: r["from"].isNotNull() & r["rtt"].isNotNull())
        return F.transform(found, lambda r: F.struct(r["from"].alias(address), r["rtt"].alias(rtt)))

    numbers = F.explode(F.array_distinct(F.transform("result", lambda hop: hop["hop"])))
    numbered = traces.where(F.col("timestamp").isNotNull()).withColumn("_run", F.monotonically_increasing_id())
    runs = numbered.select("prb_id", utc_date(F.col("timestamp")).alias("day"), "_run", "result", numbers.alias("_hop"))
    near = runs.select("prb_id", "day", "_run", "result", "_hop", F.inline(replies(F.col("_hop"), "near_address", "_near_rtt")))
    pairs = near.select("prb_id", "day", "_run", "near_address", "_near_rtt",
                        F.inline(replies(F.col("_hop") + 1, "far_address", "_far_rtt")))
    keys = ["near_address", "far_address", "day"]
    found = pairs.select(*keys, "prb_id", "_run", (F.col("_far_rtt") - F.col("_near_rtt")).alias("delay"))
    per_probe = found.groupBy(*keys, "prb_id", "_run").agg(F.lit(1).alias("_one")).groupBy(*keys, "prb_id").agg(
        F.count(F.lit(1)).alias("_runs"))
    seen = per_probe.groupBy(*keys).agg(F.sum("_runs").alias("traceroutes"), F.count("prb_id").alias("probes"))
    return seen.join(value_stats(found, keys, "delay"), keys).select(
        *keys, "traceroutes", "probes", F.col("n").alias("differences"), F.col("median").alias("median_delay"))
