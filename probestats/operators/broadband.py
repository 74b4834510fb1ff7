"""Hourly loss of broadband units from UDP latency records, per ISP and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probestats.functions.loss import loss_measures

PEAK_HOURS = (19, 20, 21, 22)


def normalized_isp(isp: Column) -> Column:
    """ISP name without surrounding white space, lower-cased (NULL stays NULL)."""
    return F.lower(F.regexp_replace(isp, r"^\s+|\s+$", ""))


def utc_hour(rows: DataFrame, column: str) -> Column:
    """Start of the UTC hour; a time stored without a zone is UTC, whatever the session's zone."""
    if rows.schema[column].dataType.typeName() == "timestamp_ntz":
        return F.timestamp_seconds(F.unix_date(F.to_date(column)).cast("long") * 86400 + F.hour(column) * 3600)
    return F.timestamp_seconds(F.floor(F.unix_seconds(column) / 3600) * 3600)


def hourly_loss(udp: DataFrame) -> DataFrame:
    """Loss per unit and UTC hour, pooled over targets, from rows with both counters."""
    rows = udp.where(F.col("successes").isNotNull() & F.col("failures").isNotNull())
    grouped = rows.groupBy("unit_id", utc_hour(rows, "dtime").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("successes") + F.col("failures")).alias("_s"),
        F.sum("successes").alias("_r"))
    return grouped.select("unit_id", "hour", "records", *loss_measures(F.col("_s"), F.col("_r")))


def attach_unit_info(hourly: DataFrame, units: DataFrame) -> DataFrame:
    """Inner join of unit-hours with the unit's ISP, technology and region, copied as stored."""
    info = units.select("unit_id", "isp", "technology", "region")
    return hourly.join(info, "unit_id").select(
        "unit_id", "hour", "isp", "technology", "region",
        "packets_sent", "packets_received", "packets_lost", "loss_rate")


def loss_by_isp(joined: DataFrame, hours: tuple[int, ...] | None = None) -> DataFrame:
    """Unit-hours, lossy unit-hours and pooled loss per normalized ISP name.

    ``hours`` restricts the summary to those UTC hours of the day.
    """
    rows = joined if hours is None else joined.where(F.pmod(F.floor(F.unix_seconds("hour") / 3600), F.lit(24)).isin(*hours))
    grouped = rows.groupBy(normalized_isp(F.col("isp")).alias("isp")).agg(
        F.count(F.lit(1)).alias("unit_hours"),
        F.count_if(F.col("packets_lost") > 0).alias("lossy_unit_hours"),
        F.sum("packets_sent").alias("_s"), F.sum("packets_received").alias("_r"))
    return grouped.select("isp", "unit_hours", "lossy_unit_hours", *loss_measures(F.col("_s"), F.col("_r")))


LEVELS = ("all", "region", "isp", "unit")


def loss_drilldown(joined: DataFrame) -> DataFrame:
    """Unit-hours and loss of all units, each region, each provider in a region and each unit, in one aggregation.

    Hours are summed per unit before the groups of the other levels are
    formed. The groups of a level make up the one above exactly, so a
    group's share is taken of the sum over its neighbours.
    """
    keys = ["region", "isp", "unit_id"]
    per_unit = joined.groupBy("region", normalized_isp(F.col("isp")).alias("isp"), "unit_id").agg(
        F.count(F.lit(1)).alias("_hours"), F.count_if(F.col("packets_lost") > 0).alias("_lossy"),
        F.sum("packets_sent").alias("_s"), F.sum("packets_received").alias("_r"))
    levels = per_unit.groupingSets([keys[:n] for n in range(len(LEVELS))], *keys).agg(
        F.grouping_id().alias("_id"), F.sum("_hours").alias("unit_hours"), F.sum("_lossy").alias("lossy_unit_hours"),
        F.sum("_s").alias("packets_sent"), (F.sum("_s") - F.sum("_r")).alias("packets_lost")).where("unit_hours > 0")
    # Each column that a level leaves out sets one bit, from the last column on.
    level = F.element_at(F.array(*map(F.lit, LEVELS)), -F.length(F.replace(F.bin("_id"), F.lit("0"), F.lit(""))) - 1)
    above = Window.partitionBy("level", *[F.when(F.col("level").isin(*LEVELS[n + 2:]), F.col(keys[n])) for n in range(2)])
    return (levels.withColumn("level", level)
            .withColumn("share_of_lost", F.when(F.col("level") != "all", F.try_divide("packets_lost", F.sum("packets_lost").over(above))))
            .select("level", *keys, "unit_hours", "lossy_unit_hours", "packets_sent", "packets_lost",
                    F.try_divide("packets_lost", "packets_sent").alias("loss_rate"), "share_of_lost"))


def isp_reliability(joined: DataFrame, failed_at: float = 0.1) -> DataFrame:
    """Availability and outages per normalized ISP name, from unit-hours with a loss rate.

    An hour fails from a loss rate of ``failed_at`` on. An outage is a run of
    failed hours of one unit without a gap, also across midnight.
    """
    hour = F.unix_seconds("hour") / 3600
    rows = joined.where(F.col("loss_rate").isNotNull()).select(
        "unit_id", normalized_isp(F.col("isp")).alias("isp"), hour.cast("long").alias("_hour"),
        (F.col("loss_rate") >= failed_at).alias("_failed"))
    # Hours of one run rise as fast as their rank, so the difference stays the same within a run.
    rank = F.row_number().over(Window.partitionBy("unit_id", "_failed").orderBy("_hour"))
    runs = (rows.withColumn("_run", F.when(F.col("_failed"), F.col("_hour") - rank))
            .groupBy("isp", "unit_id", "_failed", "_run").agg(F.count(F.lit(1)).alias("_n")))
    failed = F.when(F.col("_failed"), F.col("_n"))
    grouped = runs.groupBy("isp").agg(
        F.count_distinct("unit_id").alias("units"), F.sum("_n").alias("observed_hours"),
        F.coalesce(F.sum(failed), F.lit(0)).alias("failed_hours"), F.count_if("_failed").alias("outages"),
        F.max(failed).alias("longest_outage_hours"))
    outages = F.when(F.col("outages") > 0, F.col("outages"))
    return grouped.select(
        "isp", "units", "observed_hours", "failed_hours", "outages",
        (1 - F.col("failed_hours") / F.col("observed_hours")).alias("availability"),
        (F.col("failed_hours") / outages).alias("mean_outage_hours"),
        ((F.col("observed_hours") - F.col("failed_hours")) / outages).alias("mean_hours_between_outages"),
        "longest_outage_hours")


def multihoming_estimate(joined: DataFrame) -> DataFrame:
    """How often a subscriber with two providers in one region would still see loss.

    A multihomed subscriber is modelled as a pair of units of different ISPs
    in the same region, and is lossy in an hour only when both units are.
    With, per region and hour, ``N`` units, ``L`` lossy units and per ISP
    ``n_i`` units and ``l_i`` lossy units, the number of cross-ISP pairs is
    ``(N^2 - sum n_i^2) / 2`` and of those with both lossy
    ``(L^2 - sum l_i^2) / 2``; pairs are counted, never enumerated. Unit-hours
    without a region or ISP take no part.
    """
    rows = (joined.where(F.col("region").isNotNull() & F.col("isp").isNotNull())
            .withColumn("isp_key", normalized_isp(F.col("isp")))
            .withColumn("lossy", (F.col("packets_lost") > 0).cast("long")))
    per_isp = rows.groupBy("region", "hour", "isp_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lossy").alias("l"))
    per_hour = per_isp.groupBy("region", "hour").agg(
        F.sum("n").alias("N"), F.sum("l").alias("L"),
        F.sum(F.col("n") * F.col("n")).alias("n2"), F.sum(F.col("l") * F.col("l")).alias("l2"))
    pairs = (F.col("N") * F.col("N") - F.col("n2")) / 2
    both = (F.col("L") * F.col("L") - F.col("l2")) / 2
    per_region = per_hour.groupBy("region").agg(
        F.sum("N").alias("unit_hours"), F.sum("L").alias("lossy_unit_hours"),
        F.sum(pairs).cast("bigint").alias("pair_hours"), F.sum(both).cast("bigint").alias("pair_hours_both_lossy"))
    isps = rows.groupBy("region").agg(F.count_distinct("isp_key").alias("isps"))
    out = per_region.join(isps, "region")
    return out.select(
        "region", "isps", "unit_hours", "lossy_unit_hours",
        F.try_divide(F.col("lossy_unit_hours").cast("double"), F.col("unit_hours")).alias("single_homed_lossy_share"),
        "pair_hours", "pair_hours_both_lossy",
        F.try_divide(F.col("pair_hours_both_lossy").cast("double"),
                     F.when(F.col("pair_hours") > 0, F.col("pair_hours"))).alias("multihomed_lossy_share"))
