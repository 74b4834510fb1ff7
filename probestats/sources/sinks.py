"""Writers for reports and intermediate data sets.

Each writer overwrites its target folder, which Spark replaces as a whole
only after all tasks succeed, so a failed or retried job never leaves a
mixture of old and new part files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, header: bool = True, null_text: str = "None",
              sep: str = ",") -> None:
    """CSV with a header; NULL prints as ``None`` and text is quoted only when needed."""
    (df.write.mode("overwrite")
       .option("header", str(header).lower())
       .option("nullValue", null_text)
       .option("emptyValue", "")
       .option("sep", sep)
       .csv(path))


def write_tsv(df: DataFrame, path: str, null_text: str = "None") -> None:
    """Tab-separated lines without a header, the loss-report format."""
    write_csv(df, path, header=False, null_text=null_text, sep="\t")


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object per line and per key (NULL fields are omitted)."""
    df.write.mode("overwrite").json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table, optionally partitioned into folders by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_loss_report(df: DataFrame, path: str, fmt: str = "tsv", decimals: bool = False) -> None:
    """Save loss per key as tab-separated lines or one JSON record per line.

    With ``decimals`` the loss rate is written with three decimals (NULL as ``None``).
    """
    from pyspark.sql import functions as F

    from probestats.functions.loss import format_rate

    out = df.withColumn("loss_rate", format_rate(F.col("loss_rate"))) if decimals else df
    if fmt == "tsv":
        write_tsv(out, path)
    elif fmt == "json":
        write_json(out, path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
