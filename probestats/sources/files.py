"""Readers for result files and side files as they are stored outside the tables.

* result files: JSON lines, one result per line, of any result type; lines
  may be padded, encoded more than once as a JSON string, or broken
* the summary cache: one JSON object mapping measurement ids to summaries
* work lists: one measurement id per line, or JSON lines with a
  ``measurements`` array
* saved activity profiles written by the profile jobs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from probestats.sources import schemas
from probestats.sources.lines import parse_lines, result_rows, unreadable_lines


def _raw_result_schema() -> T.StructType:
    """Union of all result fields; ``result`` is kept as raw JSON text (array for pings, object for DNS)."""
    fields: dict[str, T.DataType] = {}
    for shape in (schemas.PING_RESULT, schemas.DNS_RESULT, schemas.TRACEROUTE_RESULT):
        for f in shape.fields:
            if f.name not in ("file_name",):
                fields.setdefault(f.name, f.dataType)
    fields["result"] = T.StringType()
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


RAW_RESULT = _raw_result_schema()


def read_result_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of JSON-lines result files: a file, a folder or a glob; empty files give nothing."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def parse_result_records(lines: DataFrame) -> DataFrame:
    """Every line that holds a result object, with all result fields typed and ``result`` as JSON text."""
    return result_rows(parse_lines(lines.withColumn("line_no", F.lit(None).cast("bigint")), RAW_RESULT),
                       schema=RAW_RESULT, rename_origin=False).drop("line_no")


def unreadable_result_lines(lines: DataFrame) -> DataFrame:
    """Lines of result files that hold no JSON object (for a quarantine table)."""
    return unreadable_lines(parse_lines(lines.withColumn("line_no", F.lit(None).cast("bigint")), RAW_RESULT)).drop("line_no")


_SHAPES = {"ping": schemas.PING_RESULT, "dns": schemas.DNS_RESULT, "traceroute": schemas.TRACEROUTE_RESULT}


def typed_results(records: DataFrame, result_type: str) -> DataFrame:
    """Records of one type in the table layout of that type, ``result`` parsed to its nested shape."""
    shape = _SHAPES[result_type]
    rows = records.where(F.col("type") == F.lit(result_type))
    cols = []
    for f in shape.fields:
        if f.name == "result":
            cols.append(F.from_json(F.col("result"), f.dataType).alias("result"))
        else:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summary cache file (one JSON object keyed by measurement id) as rows; empty when absent."""
    summary = T.StructType([f for f in schemas.MEASUREMENTS.fields])
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], schemas.MEASUREMENTS)
    entries = text.select(F.explode(F.from_json(F.col("value"), T.MapType(T.StringType(), summary))).alias("k", "v"))
    return entries.select(F.coalesce(F.col("v.msm_id"), F.col("k").try_cast("bigint")).alias("msm_id"),
                          *[F.col(f"v.`{f.name}`") for f in summary.fields if f.name != "msm_id"])


def read_measurement_ids(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Measurement ids of a work list; ``text`` holds one id per line, ``json`` a ``measurements`` array per line."""
    if fmt == "text":
        ids = spark.read.text(path).select(F.trim(F.col("value")).try_cast("bigint").alias("msm_id"))
    elif fmt == "json":
        ids = (spark.read.schema("measurements array<bigint>").json(path)
               .select(F.explode("measurements").alias("msm_id")))
    else:
        raise ValueError(f"unknown work-list format {fmt!r}")
    return ids.where(F.col("msm_id").isNotNull())


PROFILE_SCHEMA = T.StructType([
    T.StructField("probe_id", T.LongType()), T.StructField("ping", T.LongType()), T.StructField("dns", T.LongType()),
    T.StructField("traceroute", T.LongType()), T.StructField("num_targets", T.IntegerType()),
    T.StructField("targets_list", T.StringType()), T.StructField("num_origins", T.IntegerType()),
    T.StructField("origins_list", T.StringType()),
    T.StructField("origins", T.MapType(T.StringType(), T.LongType())),
    T.StructField("targets", T.MapType(T.StringType(), T.LongType())),
])


def read_profiles(spark: SparkSession, path: str, schema: T.StructType = PROFILE_SCHEMA, keyed: bool = False) -> DataFrame:
    """Saved activity profiles for later analysis.

    Files hold one JSON object per line, or with ``keyed`` one object each,
    whose keys are the values of the schema's first field. A keyed file is
    read as a whole by one task.
    """
    if not keyed:
        return spark.read.schema(schema).json(path)
    key, *others = schema.fields
    entries = (spark.read.text(path, wholetext=True)
               .select(F.explode(F.from_json("value", T.MapType(T.StringType(), T.StructType(others)))).alias("_key", "_profile")))
    return entries.select(F.col("_key").try_cast(key.dataType).alias(key.name), "_profile.*")
