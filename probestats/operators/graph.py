"""Connected groups of probes that share an origin address.

Probes and origins form a bipartite graph. Each probe starts with its own
id as label; every round sends the smallest label of an origin's probes to
all of them and then jumps each label to its own label's label (pointer
jumping), which shortens long chains quickly. Rounds repeat until no label
changes. Each round's labels are checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor recomputes one round,
not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.session import ensure_checkpoint_dir


def probe_origin_edges(results: DataFrame) -> DataFrame:
    """Distinct (probe, origin) pairs with a known probe and a non-empty origin."""
    return (results.where(F.col("prb_id").isNotNull() & F.col("from").isNotNull() & (F.col("from") != ""))
            .select("prb_id", F.col("from").alias("origin")).distinct())


def connected_groups(spark: SparkSession, probes: DataFrame, edges: DataFrame) -> DataFrame:
    """``prb_id, group_id`` where ``group_id`` is the smallest probe id of the component."""
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = probes.select("prb_id", F.col("prb_id").alias("label")).distinct().checkpoint()
    while True:
        origin_min = (edges.join(labels, "prb_id")
                      .groupBy("origin").agg(F.min("label").alias("olabel")))
        offered = (edges.join(origin_min, "origin")
                   .groupBy("prb_id").agg(F.min("olabel").alias("offer")))
        step = (labels.join(offered, "prb_id", "left")
                .select("prb_id", F.least("label", "offer").alias("label")))
        parent = step.select(F.col("prb_id").alias("label"), F.col("label").alias("grand"))
        jumped = (step.join(parent, "label", "left")
                  .select("prb_id", F.least("label", "grand").alias("label"))).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "prb_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")


def group_sizes(groups: DataFrame) -> DataFrame:
    """Add the number of probes in each group."""
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("prb_id", "group_id", "group_size")
