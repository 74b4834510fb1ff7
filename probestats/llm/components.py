"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probestats.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest one."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    return (both.join(least, "u").where("v > u and v != least")
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``u, v`` where ``v`` is the smallest vertex of ``u``'s component, for every other vertex ``u`` of an edge.

    ``edges`` holds pairs of long ids, in any order, repeated or not. Rounds
    repeat until the edges are stars and stay as they are; each round is
    stored, so neither lineage nor a hub's neighbour list grows.
    """
    def mark(stored: DataFrame):
        return stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()

    found = staged(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = mark(found)
    while True:
        found = staged(_small_star(_large_star(found)), "edges")
        before, state = state, mark(found)
        if before == state:
            return found
