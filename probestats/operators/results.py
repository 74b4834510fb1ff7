"""The canonical results table and row-level selections over raw results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probestats.functions.rtt import clean_rtt
from probestats.operators.joins import bounded_broadcast

CANONICAL_COLUMNS = [
    "filename", "measurement_id", "probe_id", "timestamp", "ts", "type", "origin", "firmware", "af",
    "source_address", "destination_address", "destination_name", "protocol", "packets_sent",
    "packets_received", "rtt_avg", "rtt_min", "rtt_max", "step",
]

RAW_FOR_CANONICAL = ["file_name", "msm_id", "prb_id", "timestamp", "type", "from", "fw", "af",
                     "src_addr", "dst_addr", "dst_name", "proto", "sent", "rcvd", "avg", "min",
                     "max", "step"]


def canonical_results(raw: DataFrame) -> DataFrame:
    """Rename raw result fields to the common vocabulary and clean RTTs.

    ``raw`` holds rows of any result type with the fields of
    ``RAW_FOR_CANONICAL`` (absent ones NULL). One output row per input row.
    """
    return raw.select(
        F.col("file_name").alias("filename"),
        F.col("msm_id").alias("measurement_id"),
        F.col("prb_id").alias("probe_id"),
        "timestamp",
        F.timestamp_seconds("timestamp").alias("ts"),
        "type",
        F.col("from").alias("origin"),
        F.col("fw").alias("firmware"),
        "af",
        F.col("src_addr").alias("source_address"),
        F.col("dst_addr").alias("destination_address"),
        F.col("dst_name").alias("destination_name"),
        F.col("proto").alias("protocol"),
        F.col("sent").alias("packets_sent"),
        F.col("rcvd").alias("packets_received"),
        clean_rtt(F.col("avg")).alias("rtt_avg"),
        clean_rtt(F.col("min")).alias("rtt_min"),
        clean_rtt(F.col("max")).alias("rtt_max"),
        "step",
    )


def measurements_of_types(measurements: DataFrame, types: list[str]) -> DataFrame:
    """Ids of measurements whose summary type is one of ``types``."""
    return measurements.where(F.col("type.name").isin(types)).select("msm_id").distinct()


def filter_window(results: DataFrame, start: int, stop: int, ids: DataFrame | None = None,
                  day_column: str | None = None, days_late: int = 0) -> DataFrame:
    """Results with ``start <= timestamp <= stop`` (both ends inclusive), optionally of given ids.

    The range predicate reaches the Parquet scan; the id set is a semi join,
    broadcast only when it is provably small. In a dated archive name its
    ``day_column``, so only the folders of the window's days are read. Where
    late results sit in the folder of a later day, ``days_late`` says how
    many days later at most.
    """
    out = results.where(F.col("timestamp").between(F.lit(start), F.lit(stop)))
    if day_column is not None:
        first, last = (dt.date(1970, 1, 1) + dt.timedelta(days=second // 86400) for second in (start, stop))
        out = out.where(F.col(day_column).between(F.lit(first), F.lit(last + dt.timedelta(days=days_late))))
    if ids is not None:
        out = out.join(bounded_broadcast(ids), "msm_id", "left_semi")
    return out


def preview(results: DataFrame, limit: int = 20) -> DataFrame:
    """First ``limit`` results by time, probe and measurement, NULLs last.

    Spark plans this as a distributed top-k: each task keeps only its best
    ``limit`` rows, so no full sort or single-task gather of the input happens.
    """
    return (results
            .orderBy(F.col("timestamp").asc_nulls_last(), F.col("prb_id").asc_nulls_last(),
                     F.col("msm_id").asc_nulls_last())
            .limit(limit))


def repeated_keys(keys_only: DataFrame) -> DataFrame:
    """(msm_id, prb_id, timestamp) values that occur in more than one row (known probe and time only)."""
    keys = ["msm_id", "prb_id", "timestamp"]
    rows = keys_only.where(F.col("prb_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)


def duplicate_results(candidates: DataFrame) -> DataFrame:
    """Copies, files and whether all copies are identical, per repeated key.

    ``candidates`` holds only rows of repeated keys, with ``file_name`` and
    ``row_digest``, which is equal for rows that are equal in every column.
    """
    keys = ["msm_id", "prb_id", "timestamp"]
    return candidates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        (F.count_distinct("row_digest") == 1).alias("identical"),
    )


def file_catalog(results: DataFrame, measurements: DataFrame) -> DataFrame:
    """One row per result file: rows, smallest and distinct measurement ids, type and time span."""
    files = results.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("msm_id").alias("msm_id"),
        F.count_distinct("msm_id").alias("msm_ids"),
        F.min("type").alias("_row_type"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    lookup = measurements.select("msm_id", F.col("type.name").alias("_summary_type"))
    return (files.join(lookup, "msm_id", "left")
            .select("file_name", "rows", "msm_id", "msm_ids",
                    F.coalesce("_summary_type", "_row_type").alias("type"),
                    "first_timestamp", "last_timestamp"))


def missing_summaries(results: DataFrame, measurements: DataFrame) -> DataFrame:
    """Measurement ids used by results but absent from the summary cache, with row counts."""
    used = results.where(F.col("msm_id").isNotNull()).groupBy("msm_id").agg(
        F.count(F.lit(1)).alias("results"))
    return used.join(measurements.select("msm_id"), "msm_id", "left_anti")


def _attribute_columns() -> dict:
    from probestats.functions.loss import loss_rate

    return {
        "filename": F.col("file_name"),
        "measurement_id": F.col("msm_id"),
        "probe_id": F.col("prb_id"),
        "timestamp": F.col("timestamp"),
        "target": F.col("summary_target"),
        "loss_rate": loss_rate(F.col("sent"), F.col("rcvd")),
        "packets_sent": F.col("sent"),
        "packets_received": F.col("rcvd"),
        "rtt_avg": clean_rtt(F.col("avg")),
    }


ATTRIBUTES = ("filename", "measurement_id", "probe_id", "timestamp", "target", "loss_rate", "packets_sent",
              "packets_received", "rtt_avg")


def attribute(name: str) -> Column:
    """The result attribute of that name, case-insensitively, under its lower-case name."""
    columns = _attribute_columns()
    if name.lower() not in columns:
        raise ValueError(f"unknown attribute {name!r}; known: {', '.join(ATTRIBUTES)}")
    return columns[name.lower()].alias(name.lower())


def select_attributes(results: DataFrame, *names: str) -> DataFrame:
    """Select result attributes by name, case-insensitively.

    ``results`` holds raw result fields and ``summary_target`` (see
    ``attach_summary``). Known names: filename, measurement_id, probe_id,
    timestamp, target, loss_rate, packets_sent, packets_received, rtt_avg.
    """
    return results.select(*map(attribute, names))


def filter_probe(results: DataFrame, probe_id: int | None = None) -> DataFrame:
    """Results of one probe; ``None`` keeps every probe."""
    return results if probe_id is None else results.where(F.col("prb_id") == F.lit(probe_id))


def filter_type(results: DataFrame, result_type: str, column: str = "type") -> DataFrame:
    """Results of one measurement type."""
    return results.where(F.col(column) == F.lit(result_type))


def union_results(*frames: DataFrame) -> DataFrame:
    """Bag union of result frames of mixed types; nothing is de-duplicated.

    Absent columns are NULL. A column whose type differs between frames
    (``result`` is an array for pings and an object for DNS) is kept as JSON
    text, the form it has in the raw result files.
    """
    from pyspark.sql import types as T

    types: dict[str, set] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    mixed = {name for name, seen in types.items() if len(seen) > 1}

    def as_text(df: DataFrame) -> DataFrame:
        for field in df.schema.fields:
            if field.name in mixed:
                complex_type = isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType))
                text = F.to_json(F.col(f"`{field.name}`")) if complex_type else F.col(f"`{field.name}`").cast("string")
                df = df.withColumn(field.name, text)
        return df

    out = as_text(frames[0])
    for f in frames[1:]:
        out = out.unionByName(as_text(f), allowMissingColumns=True)
    return out
