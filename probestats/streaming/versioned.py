"""An idempotent sink for streaming aggregates.

Each micro-batch writes the rows it changed into its own ``batch_id``
partition, replacing that partition if the batch is replayed after a
restart. The current table is the newest version of every key. Replaying a
batch therefore never double counts, and readers never see a half-applied
batch as the newest version of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probestats.sources.tables import read_if_written


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("batch_id").parquet(path))


def start_versioned(aggregated: DataFrame, table_path: str, checkpoint_path: str,
                    available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start writing a streaming aggregate in update mode into a versioned table."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, table_path)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(spark: SparkSession, table_path: str, keys: list[str], values: list[str],
                 schema: str | None = None) -> DataFrame:
    """The newest version of every key (NULL keys included).

    With a ``schema`` for keys and values, a table that no batch has written yet is an empty one.
    """
    versions = read_if_written(spark, table_path)
    if versions is None:
        if schema is None:
            raise FileNotFoundError(f"no batch has been written to {table_path}")
        return spark.createDataFrame([], schema)
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def table_glob(root: str, name: str) -> str:
    """A path pattern that matches exactly the table ``name`` below ``root``.

    File stream sources take a folder or a glob; the one-character class
    turns a single file path into a glob that matches only that file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
