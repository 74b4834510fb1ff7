"""Exact statistics of a measured value per group, without holding a group's values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_stats(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, n, least, greatest, mean, median`` of the non-null values per group; NULL keys form groups of their own.

    Equal values are counted before they travel. The middle ranks are then
    found with running counts inside buckets one unit wide. Only one row per
    bucket goes through the group's own window, so a group that holds a large
    share of all rows stays spread over many tasks.
    """
    counted = (rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value"))
               .agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", F.floor("_value")))
    so_far = Window.partitionBy(*keys, "_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_rank", F.sum("_n").over(so_far))
    group = Window.partitionBy(*keys)
    buckets = (counted.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_in"))
               .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_bucket").alias("_of"), "_in",
                       F.sum("_in").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
                       .alias("_until"), F.sum("_in").over(group).alias("_all")))
    same = F.col("_bucket") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    last = F.col("_until") - F.col("_in") + F.col("_rank")
    middle = [F.floor((F.col("_all") + step) / 2) for step in (1, 2)]  # equal for an odd count
    hits = sum((F.when((r > last - F.col("_n")) & (r <= last), 1).otherwise(0) for r in middle), F.lit(0))
    return (ranked.join(buckets, same).groupBy(*keys)
            .agg(F.sum("_n").alias("n"), F.min("_value").alias("least"), F.max("_value").alias("greatest"),
                 (F.sum(F.col("_value") * F.col("_n")) / F.sum("_n")).alias("mean"),
                 (F.sum(F.col("_value") * hits) / 2).alias("median")))
