"""Readers for the measurement tables stored as Parquet below one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from probestats.sources.schemas import RESULT_TABLES, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet; any other failure is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _project(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns``; those the table lacks come out as typed NULLs."""
    present = set(df.columns)
    types = {}
    for name in RESULT_TABLES:
        for field in TABLE_SCHEMAS[name].fields:
            types.setdefault(field.name, field.dataType)
    cols: list[Column] = []
    for c in columns:
        if c in present:
            cols.append(F.col(f"`{c}`"))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols)


def read_results(spark: SparkSession, root: str, columns: list[str],
                 tables: tuple[str, ...] = RESULT_TABLES) -> DataFrame:
    """Bag union of the result tables, pruned to ``columns``.

    Only the requested columns reach the Parquet scans, and nothing is
    de-duplicated: a row stored twice is counted twice downstream.
    """
    frames = [_project(read_table(spark, root, t), columns) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
