"""Gapless ranks within keys, without bringing a key's rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_within(stored: DataFrame, keys: list[str], task: str, order: str, name: str) -> DataFrame:
    """Number the rows of each key from 0 on, in ``task`` and then ``order`` order, as column ``name``.

    ``stored`` names in ``task`` the task that wrote each row. Rows are
    numbered within key and task, and each task's numbers start after those
    of the tasks before it, so a key that holds a large share of all rows is
    spread over as many tasks as wrote it.
    """
    local = F.row_number().over(Window.partitionBy(*keys, task).orderBy(order)) - 1
    before = Window.partitionBy(*keys).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(*keys, task).agg(F.count(F.lit(1)).alias("_counted"))
              .select(*keys, task, F.coalesce(F.sum("_counted").over(before), F.lit(0)).alias("_start")))
    return (stored.withColumn("_local", local).join(starts, [*keys, task])
            .withColumn(name, F.col("_start") + F.col("_local")).drop("_start", "_local"))
