"""Deal documents into shards of near-equal size, keeping groups of equal texts together.

Groups are indivisible. They are placed by falling size, each into the shard
with the least free space that still takes it; a balanced search tree over the
shards' free spaces finds that shard. Groups of the same size and row count
are interchangeable, so the plan needs only how many there are of each: at
most about the square root of twice the corpus size in different sizes.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.llm.best_fit import Run, plan_best_fit
from probestats.llm.ranks import ranked_within
from probestats.llm.staging import staged


class BalancedTree:
    """Ordered set of integers: a treap, whose random priorities keep its depth logarithmic."""

    def __init__(self, seed: int = 1):
        self._root: list | None = None  # [key, priority, left, right]
        self._random = random.Random(seed)

    def _split(self, node, key):
        """The parts of the tree below ``key``, and from ``key`` on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _join(self, left, right):
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._join(left[3], right)
            return left
        right[2] = self._join(left, right[2])
        return right

    def add(self, key: int) -> None:
        left, rest = self._split(self._root, key)
        _, right = self._split(rest, key + 1)
        self._root = self._join(self._join(left, [key, self._random.random(), None, None]), right)

    def discard(self, key: int) -> None:
        left, rest = self._split(self._root, key)
        _, right = self._split(rest, key + 1)
        self._root = self._join(left, right)

    def tightest(self, size: int) -> int | None:
        found, node = None, self._root
        while node is not None:
            if node[0] >= size:
                found, node = node[0], node[2]
            else:
                node = node[3]
        return found


def plan_shards(classes: Sequence[tuple[int, int, int]], capacity: int) -> tuple[list[Run], int]:
    """Fewest shards of ``capacity`` for ``(size, rows, groups)`` classes by falling size.

    A group larger than the capacity cannot be divided and gets a shard of its own.
    """
    runs: list[Run] = []
    shards = alone = 0
    while alone < len(classes) and classes[alone][0] > capacity:
        runs.append(Run(alone, 0, classes[alone][2], shards, 1, 0, 0))
        shards += classes[alone][2]
        alone += 1
    packed, more = plan_best_fit(classes[alone:], capacity, BalancedTree())
    runs += [r._replace(item_class=r.item_class + alone, first_bin=r.first_bin + shards) for r in packed]
    return runs, shards + more


def plan_even_shards(classes: Sequence[tuple[int, int, int]], shards: int) -> list[Run]:
    """At most ``shards`` shards whose largest is as small as this packing finds.

    Groups above an even share take shards of their own; the capacity of the
    others starts at their even share, grows until the rest fits, and is then
    narrowed down to the smallest that does, or to a thousandth above it.
    """
    total, left = sum(size * groups for size, _, groups in classes), shards
    for size, _, groups in classes:
        while groups and left > 1 and size * left > total:
            total, left, groups = total - size, left - 1, groups - 1
        if groups:
            break
    capacity, slack = max(1, -(-total // left)), 1
    too_small = capacity - 1
    runs, used = plan_shards(classes, capacity)
    while used > shards:
        too_small, capacity, slack = capacity, capacity + slack, 2 * slack
        runs, used = plan_shards(classes, capacity)
    while capacity - too_small > max(1, capacity // 1000):
        middle = (too_small + capacity) // 2
        narrower, used = plan_shards(classes, middle)
        if used <= shards:
            runs, capacity = narrower, middle
        else:
            too_small = middle
    return runs


def assign_shards(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
                  row_overhead: int = 8) -> DataFrame:
    """Place ``docs`` (``doc_id, text``) into ``shards`` even shards, or the fewest of ``capacity`` bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``. A size is the text's
    UTF-8 bytes plus ``row_overhead``; a null text has no bytes and goes with
    the empty ones. ``slot`` numbers a shard's documents from 0 without gaps.
    Repeated and null ids are placed like any other. An empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + row_overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("_text"), F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().alias("_order")), "shard-rows")
    groups = staged(rows.groupBy("_text").agg(F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size"))
                    .withColumns({"_task": F.spark_partition_id(), "_order": F.monotonically_increasing_id()}), "shard-groups")
    classes = [tuple(r) for r in groups.groupBy("_size", "_rows").agg(F.count(F.lit(1)))
               .toPandas().sort_values(["_size", "_rows"], ascending=False).itertuples(index=False)]
    if not classes:
        return docs.sparkSession.createDataFrame([], "doc_id long, size long, text_crc32 long, shard int, slot long")
    runs = plan_even_shards(classes, shards) if shards else plan_shards(classes, capacity)[0]
    plan = docs.sparkSession.createDataFrame(
        [(*classes[r.item_class][:2], r.rank, r.items, r.first_bin, r.per_bin, r.slot) for r in runs],
        "_size long, _rows long, _from long, _items long, _first long, _per_bin long, _slot long")
    nth = F.col("_rank") - F.col("_from")
    placed = (ranked_within(groups, ["_size", "_rows"], "_task", "_order", "_rank").join(plan, ["_size", "_rows"])
              .where((nth >= 0) & (nth < F.col("_items")))
              .select("_text", (F.col("_first") + F.floor(nth / F.col("_per_bin"))).cast("int").alias("shard"),
                      (F.col("_slot") + nth % F.col("_per_bin") * F.col("_rows")).alias("_slot")))
    return (ranked_within(rows, ["_text"], "_task", "_order", "_copy").join(placed, "_text")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("_copy")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    return (assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), shards=24)
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}))
