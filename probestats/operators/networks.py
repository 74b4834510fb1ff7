"""Which network announces an address: the longest matching prefix, for IPv4 and IPv6."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probestats.functions.addresses import address_bits
from probestats.functions.loss import both_counters, loss_measures


def with_network(rows: DataFrame, address: str, prefixes: DataFrame) -> DataFrame:
    """Add ``asn`` to ``rows``, which hold each value of ``address`` once; NULL where no prefix contains it.

    An address is looked up by its first bits, once for each prefix length in
    use. There are at most 162 lengths, so their table is broadcast.
    """
    length = F.element_at(F.split("prefix", "/"), -1).try_cast("int")
    nets = (prefixes.select(address_bits(F.substring_index("prefix", "/", 1)).alias("_all"), length.alias("_size"), "asn")
            .where("_all is not null and _size between 0 and length(_all) - 1")
            .select(F.expr("substring(_all, 1, _size + 1)").alias("_prefix"), "asn"))
    sizes = nets.select(F.substring("_prefix", 1, 1).alias("_family"), F.length("_prefix").alias("_size")).distinct()
    tried = (rows.withColumn("_bits", address_bits(F.col(address)))
             .join(F.broadcast(sizes), F.substring("_bits", 1, 1) == F.col("_family"), "left")
             .withColumn("_start", F.expr("substring(_bits, 1, _size)")))
    found = tried.join(nets, F.col("_start") == F.col("_prefix"), "left")
    longest = F.max(F.when(F.col("asn").isNotNull(), F.struct("_size", "asn"))).getField("asn")
    return found.groupBy(address).agg(*[F.first(c).alias(c) for c in rows.columns if c != address], longest.alias("asn"))


def loss_by_network(pings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pooled packet loss per origin network; origins that no prefix contains form one group."""
    per_origin = (pings.where(both_counters(F.col("sent"), F.col("rcvd"))).groupBy(F.col("from").alias("origin"))
                  .agg(F.sum("sent").alias("_s"), F.sum("rcvd").alias("_r")))
    grouped = with_network(per_origin, "origin", prefixes).groupBy("asn").agg(
        F.count("origin").alias("origins"), F.sum("_s").alias("_s"), F.sum("_r").alias("_r"))
    return grouped.select("asn", "origins", *loss_measures(F.col("_s"), F.col("_r")))


def crossed_networks(traces: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per measurement and network: traceroutes with a reply from it, their probes and their share of all."""
    replies: Column = F.flatten(F.transform("result", lambda hop: F.coalesce(hop["result"], F.array())))
    seen = F.array_distinct(F.transform(replies, lambda reply: reply["from"]))
    numbered = traces.withColumn("_run", F.monotonically_increasing_id())  # before the rows multiply
    runs = numbered.select("msm_id", "prb_id", "_run", F.explode(seen).alias("address"))
    located = with_network(runs.select("address").distinct(), "address", prefixes).where("asn is not null")
    crossings = runs.join(located, "address").select("msm_id", "prb_id", "_run", "asn").distinct()
    # Counted per probe first, so a measurement with very many traceroutes is reduced before it comes together.
    per_probe = crossings.groupBy("msm_id", "asn", "prb_id").agg(F.count(F.lit(1)).alias("_n"))
    crossed = per_probe.groupBy("msm_id", "asn").agg(F.sum("_n").alias("traceroutes"), F.count("prb_id").alias("probes"))
    totals = traces.groupBy("msm_id").agg(F.count(F.lit(1)).alias("_all"))
    return crossed.join(totals, "msm_id").select("msm_id", "asn", "traceroutes", "probes",
                                                 (F.col("traceroutes") / F.col("_all")).alias("share"))
