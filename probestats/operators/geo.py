"""Geolocation of IPv4 origins with dated range snapshots.

Addresses and the starts of ranges are sorted together, and each address takes
the range that started last before it. No address is compared with several
ranges. To spread the sort over tasks it runs within each /16: a range is listed
once for every /16 it touches. Only distinct origins are located, so the work
follows the number of addresses, not of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probestats.functions.addresses import ipv4_to_number
from probestats.operators.joins import bounded_broadcast

LOCATION_FIELDS = ["cc", "country", "st", "state", "city", "postcode", "lat", "lng", "areacode", "tz", "metrocode"]
BUCKET = 65536


def latest_snapshot(geo: DataFrame) -> DataFrame:
    """Rows of the newest snapshot; an empty table raises an error when the job runs."""
    newest = geo.agg(F.max("snapshot_date").alias("snapshot_date")).select(
        F.when(F.col("snapshot_date").isNull(), F.raise_error(F.lit("geo_ranges holds no snapshot")))
         .otherwise(F.col("snapshot_date")).cast("date").alias("snapshot_date"))
    return geo.join(F.broadcast(newest), "snapshot_date", "left_semi")


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """``bucket, first, last, location``: the ranges cut at /16 bounds and where they overlap.

    Where ranges overlap, the one that starts last holds; of equal starts the
    shorter one. Ranges are compared with each other only inside a run of
    ranges that overlap; snapshots should have none, and then nothing is.
    """
    bucket = F.explode(F.sequence(F.floor(F.col("ip_start") / BUCKET), F.floor(F.col("ip_end") / BUCKET)))
    cut = (ranges.where("ip_start <= ip_end")
           .select(bucket.alias("bucket"), "ip_start", "ip_end", F.struct(*LOCATION_FIELDS).alias("location"))
           .select("bucket", F.greatest("ip_start", F.col("bucket") * BUCKET).alias("first"),
                   F.least("ip_end", F.col("bucket") * BUCKET + BUCKET - 1).alias("last"),
                   F.struct("ip_start", (-F.col("ip_end")).alias("end"), "location").alias("rank")))
    before = Window.partitionBy("bucket").orderBy("first", "last")
    reach = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = (cut.withColumn("_new", F.when(F.col("first") <= reach, 0).otherwise(1))
            .withColumn("run", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("bucket", "run"))))
    single = runs.where("_size = 1").select("bucket", "first", "last", "rank.location")
    overlapping = runs.where("_size > 1").select("bucket", "run", "first", "last", "rank")
    # Between two neighbouring bounds of a run the same ranges are open.
    bounds = overlapping.select("bucket", "run", F.explode(F.array("first", F.col("last") + 1)).alias("from")).distinct()
    steps = bounds.withColumn("until", F.lead("from").over(Window.partitionBy("bucket", "run").orderBy("from")) - 1)
    pieces = (steps.where("until is not null").join(overlapping, ["bucket", "run"]).where(F.col("from").between(F.col("first"), F.col("last")))
              .groupBy("bucket", "from", "until").agg(F.max("rank").alias("rank")))
    return single.unionByName(pieces.select("bucket", F.col("from").alias("first"), F.col("until").alias("last"), "rank.location"))


def locate_origins(origins: DataFrame, ranges: DataFrame) -> DataFrame:
    """Location of each distinct dotted-IPv4 origin found in ``ranges``.

    ``origins`` has an ``origin`` column; the result has ``origin`` plus the
    location fields, one row per matched origin.
    """
    number = ipv4_to_number(F.col("origin"))
    addresses = (origins.select("origin").distinct().select("origin", number.alias("at")).where("at is not null")
                 .withColumn("bucket", F.floor(F.col("at") / BUCKET)))
    starts = disjoint_ranges(ranges).select("bucket", F.col("first").alias("at"), F.struct("last", "location").alias("range"))
    # A range comes before an address that equals its start.
    order = Window.partitionBy("bucket").orderBy("at", F.col("range").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = starts.unionByName(addresses, allowMissingColumns=True).withColumn("open", F.last("range", ignorenulls=True).over(order))
    return (placed.where(F.col("range").isNull() & (F.col("at") <= F.col("open.last")))
            .select("origin", *[F.col(f"open.location.{f}").alias(f) for f in LOCATION_FIELDS]))


def tag_rows(rows: DataFrame, located: DataFrame, origin_col: str = "from") -> DataFrame:
    """Left join of rows with their origin's location; the row count is unchanged.

    The located side has one row per distinct matched address. When it
    provably fits the broadcast bound, rows are joined where they are read,
    with no shuffle; otherwise the shuffled join runs and adaptive execution
    splits the partitions of a hot origin (one shared address can carry a
    large share of all rows).
    """
    side = bounded_broadcast(located.withColumnRenamed("origin", "_origin"))
    return rows.join(side, rows[f"`{origin_col}`"] == F.col("_origin"), "left").drop("_origin")
