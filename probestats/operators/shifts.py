"""When the level of a daily series shifted: change points by cumulative sums.

The largest deviation of the running sum from a steady course marks the most
likely shift. If it is larger than chance allows, the series is split there and
both sides are searched again. A series has one value a day, so whole series fit
into an Arrow batch; Spark deals out the units and does all grouping.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CRITICAL = 1.358  # of the scaled deviation, at a level of 5 percent


def shift_after(values: np.ndarray) -> int:
    """How many values lie before the most likely shift; 0 if the level is steady."""
    if len(values) < 2 or values.min() == values.max():
        return 0
    deviation = np.abs(np.cumsum(values - values.mean())[:-1])
    if deviation.max() <= CRITICAL * values.std() * np.sqrt(len(values)):
        return 0
    return int(np.argmax(deviation >= deviation.max() * (1 - 1e-12))) + 1  # the first, also if rounding parts equal ones


def steady_parts(values: np.ndarray) -> np.ndarray:
    """The number of each value's part, from 0 in order."""
    starts, todo = np.zeros(len(values), int), [(0, len(values))]
    while todo:
        first, end = todo.pop()
        before = shift_after(values[first:end])
        if before:
            starts[first + before] = 1
            todo += [(first, first + before), (first + before, end)]
    return np.cumsum(starts)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def part_numbers(series: pd.Series) -> pd.Series:
    return series.map(lambda values: steady_parts(np.asarray(values, float)))


def loss_shifts(hourly: DataFrame) -> DataFrame:
    """Periods of steady daily loss of each unit, with the change from the period before.

    ``hourly`` holds ``unit_id, hour, packets_sent, packets_lost``. Days without packets are skipped.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86400).cast("int"))
    daily = (hourly.groupBy("unit_id", day.alias("day")).agg(F.sum("packets_sent").alias("sent"), F.sum("packets_lost").alias("lost"))
             .where("sent > 0"))
    series = daily.groupBy("unit_id").agg(F.array_sort(F.collect_list(F.struct("day", "sent", "lost"))).alias("_days"))
    parted = series.withColumn("_parts", part_numbers(F.transform("_days", lambda d: d["lost"] / d["sent"])))
    days = parted.select("unit_id", F.inline(F.arrays_zip("_parts", "_days"))).select("unit_id", "_parts", "_days.*")
    parts = days.groupBy("unit_id", "_parts").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"),
        (F.sum("lost") / F.sum("sent")).alias("loss_rate"))
    before = F.lag("loss_rate").over(Window.partitionBy("unit_id").orderBy("_parts"))
    return parts.withColumn("change", F.col("loss_rate") - before).drop("_parts")
