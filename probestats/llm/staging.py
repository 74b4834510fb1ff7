"""Intermediate tables in the shared folder, and row identities that survive a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probestats.session import unique_subdir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared intermediate folder and read it back.

    What follows reads the stored rows: lineage is cut, a lost executor
    recomputes nothing before this point, and task numbers or running ids
    computed before it stay as they are.
    """
    path = unique_subdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Stage ``docs`` with a unique number for each row, so repeated or missing document ids do no harm; also gives its column's name."""
    name, taken = "_row_id", {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return staged(docs.withColumn(name, F.monotonically_increasing_id()), label), name
