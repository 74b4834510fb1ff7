"""How routes change: each traceroute against the one before it, by edit distance between their hop lists."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probestats.operators.cadence import previous_row

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hop_addresses(hops: Column) -> Column:
    """The distinct addresses that replied at each hop, sorted; none for a silent hop."""
    def addresses(hop: Column) -> Column:
        heard = F.transform(F.coalesce(hop["result"], F.array()), lambda reply: reply["from"])
        return F.array_sort(F.array_distinct(F.filter(heard, lambda a: a.isNotNull())))

    return F.transform(hops, addresses)


def route_distance(before: list, after: list) -> int:
    """Fewest hops to insert, delete or replace; hops match if they share an address or one of them is silent."""
    before, after = [set(hop) for hop in before], [set(hop) for hop in after]
    row = list(range(len(after) + 1))
    for i, old in enumerate(before, start=1):
        diagonal, row[0] = row[0], i
        for j, new in enumerate(after, start=1):
            replaced = diagonal + bool(old and new and old.isdisjoint(new))
            diagonal, row[j] = row[j], min(replaced, row[j] + 1, row[j - 1] + 1)
    return row[-1]


@F.pandas_udf(T.LongType())
def route_distances(before: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([0 if a is None else route_distance(a, b) for a, b in zip(before, after)], dtype="int64")


def route_stability(traces: DataFrame) -> DataFrame:
    """Per measurement and probe: comparisons of consecutive traceroutes, how many differ and by how much.

    Repeated rows count once. A second with differing routes has no single
    one and is left out. Only routes that are not written alike go to Python.
    """
    routes = (traces.where(F.col("prb_id").isNotNull() & F.col("timestamp").isNotNull() & (F.size("result") > 0))
              .select("msm_id", "prb_id", "timestamp", hop_addresses(F.col("result")).alias("route"))
              .groupBy("msm_id", "prb_id", "timestamp").agg(F.min("route").alias("route"), F.max("route").alias("_other"))
              .where(F.col("route") == F.col("_other")).drop("_other"))
    pairs = previous_row(routes, ["msm_id", "prb_id"], ["timestamp"], ["route"]).where("_prev is not null")
    changed = F.col("_prev.route") != F.col("route")
    compared = pairs.select("msm_id", "prb_id", "timestamp", route_distances(
        F.when(changed, F.col("_prev.route")), F.when(changed, F.col("route"))).alias("distance"))
    return compared.groupBy("msm_id", "prb_id").agg(
        F.count(F.lit(1)).alias("comparisons"), F.count_if(F.col("distance") > 0).alias("changes"), F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"), F.max(F.when(F.col("distance") > 0, F.col("timestamp"))).alias("last_change"))
