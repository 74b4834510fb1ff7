"""Probes whose traceroutes cross mostly the same routers, without comparing all probes.

Each probe's router set gets a MinHash signature, cut into bands. Two sets with
similarity s agree in a band of 3 values with probability s^3, so of pairs at 0.5
some 99 percent meet in one of 32 bands, and equal sets always do. Pairs that
meet are then compared exactly. Probes with equal sets are compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS, BAND_SIZE = 32, 3


def probe_routers(traces: DataFrame) -> DataFrame:
    """Distinct ``prb_id, router``: every address that replied on a probe's routes, other than a traceroute's own target."""
    replies = F.flatten(F.transform("result", lambda hop: F.coalesce(hop["result"], F.array())))
    heard = F.array_distinct(F.transform(replies, lambda reply: reply["from"]))
    return (traces.where(F.col("prb_id").isNotNull()).select("prb_id", "dst_addr", F.explode(heard).alias("router"))
            .where(F.col("router").isNotNull() & ~F.col("router").eqNullSafe(F.col("dst_addr"))).select("prb_id", "router").distinct())


def similar_probes(routers: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of probes whose router sets have a Jaccard similarity of ``threshold`` or more, with exact numbers.

    ``routers`` holds distinct ``prb_id, router`` and is read several times, so it should be stored.
    """
    sets = routers.groupBy("prb_id").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("router")).alias("_x"),
                                         F.bit_xor(F.xxhash64("router", F.lit(1))).alias("_y"))
    alike = ["size", "_x", "_y"]  # equal for equal sets, and for no others but by a 128-bit coincidence
    members = sets.join(sets.groupBy(*alike).agg(F.min("prb_id").alias("model")), alike).select("prb_id", "model", "size")
    models = members.where("prb_id = model").select("model", "size")
    model_routers = routers.join(models.select(F.col("model").alias("prb_id")), "prb_id", "left_semi")

    smallest = [F.min(F.xxhash64("router", F.lit(seed + 2))).alias(f"_{seed}") for seed in range(BANDS * BAND_SIZE)]
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"_{b * BAND_SIZE + i}" for i in range(BAND_SIZE)]) for b in range(BANDS)])
    met = model_routers.groupBy("prb_id").agg(*smallest).select("prb_id", F.explode(bands).alias("band"))
    pairs = (met.select("band", F.col("prb_id").alias("a")).join(met.select("band", F.col("prb_id").alias("b")), "band")
             .where("a < b").select("a", "b").distinct())

    common = (pairs.join(model_routers.select(F.col("prb_id").alias("a"), "router"), "a")
              .join(model_routers.select(F.col("prb_id").alias("b"), "router"), ["b", "router"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    sized = (common.join(models.select(F.col("model").alias("a"), F.col("size").alias("size_a")), "a")
             .join(models.select(F.col("model").alias("b"), F.col("size").alias("size_b")), "b"))
    itself = models.select(F.col("model").alias("a"), F.col("model").alias("b"), F.col("size").alias("shared"), F.col("size").alias("size_a"), F.col("size").alias("size_b"))
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    close = sized.select(itself.columns).unionByName(itself).withColumn("similarity", similarity).where(F.col("similarity") >= threshold)

    found = (close.join(members.select(F.col("model").alias("a"), F.col("prb_id").alias("one")), "a")
             .join(members.select(F.col("model").alias("b"), F.col("prb_id").alias("other")), "b").where("a != b or one < other"))
    first = F.col("one") < F.col("other")
    return found.select(F.least("one", "other").alias("prb_a"), F.greatest("one", "other").alias("prb_b"),
                        F.when(first, F.col("size_a")).otherwise(F.col("size_b")).alias("routers_a"),
                        F.when(first, F.col("size_b")).otherwise(F.col("size_a")).alias("routers_b"),
                        F.col("shared").alias("shared_routers"), "similarity")
