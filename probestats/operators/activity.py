"""Activity profiles and the population studies built on them.

A profile counts results by type per key and records which origins (and
targets) the key used how often, as value-to-count maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probestats.functions.addresses import ip_class, stack_class
from probestats.functions.keys import key_list
from probestats.operators.joins import attach_summary
from probestats.operators.results import attribute

RESULT_TYPES = ("ping", "dns", "traceroute")


def profile_rows(results: DataFrame, measurements: DataFrame) -> DataFrame:
    """Rows ready for profiling: summary type and target win over the row's own.

    Adds ``probe_id``, ``ptype`` (summary type, else row type), ``target``
    (summary target, else '') and ``origin`` (NULL read as ''). Rows of any
    other type are dropped.
    """
    joined = attach_summary(results, measurements)
    return (joined
            .select(F.col("prb_id").alias("probe_id"), "timestamp",
                    F.coalesce("summary_type", "type").alias("ptype"),
                    F.coalesce("summary_target", F.lit("")).alias("target"),
                    F.coalesce(F.col("from"), F.lit("")).alias("origin"))
            .where(F.col("ptype").isin(*RESULT_TYPES)))


def attribute_rows(results: DataFrame, measurements: DataFrame, names: list[str]) -> DataFrame:
    """Rows ready for profiling by any result attributes; types and origins as in :func:`profile_rows`."""
    return (attach_summary(results, measurements)
            .select(*map(attribute, names), F.coalesce("summary_type", "type").alias("ptype"),
                    F.coalesce(F.col("from"), F.lit("")).alias("origin"))
            .where(F.col("ptype").isin(*RESULT_TYPES)))


def type_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Results by type and the number of distinct origins per key; origins are counted, never collected."""
    per_origin = rows.groupBy(*keys, "origin").agg(*[F.count_if(F.col("ptype") == t).alias(t) for t in RESULT_TYPES])
    return per_origin.groupBy(*keys).agg(*[F.sum(t).alias(t) for t in RESULT_TYPES], F.count(F.lit(1)).alias("num_origins"))


def _type_count(t: str) -> Column:
    return F.sum(F.when(F.col("kind") == "o", F.col(f"n_{t}"))).cast("bigint")


def activity_profile(rows: DataFrame, keys: list[str], with_targets: bool) -> DataFrame:
    """Counts by type and origin/target maps per key.

    Each row is emitted once per map it feeds (its origin, and its target when
    targets are profiled); a first aggregation on (key, map, value) combines
    map-side, so a hot key or a hot origin is reduced before it is shuffled.
    The second aggregation per key then sees one entry per distinct value.
    """
    if with_targets:
        entries = F.array(F.struct(F.lit("o").alias("kind"), F.col("origin").alias("value")),
                          F.struct(F.lit("t").alias("kind"), F.col("target").alias("value")))
        exploded = rows.select(*keys, "ptype", F.inline(entries))
    else:
        exploded = rows.select(*keys, "ptype", F.lit("o").alias("kind"), F.col("origin").alias("value"))
    per_value = exploded.groupBy(*keys, "kind", "value").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("ptype") == t).alias(f"n_{t}") for t in RESULT_TYPES],
    )
    aggs = [_type_count(t).alias(t) for t in RESULT_TYPES]
    aggs.append(F.collect_list(F.when(F.col("kind") == "o", F.struct("value", "n"))).alias("_o"))
    if with_targets:
        aggs.append(F.collect_list(F.when(F.col("kind") == "t", F.struct("value", "n"))).alias("_t"))
    prof = per_value.groupBy(*keys).agg(*aggs)
    prof = prof.withColumn("origins", F.map_from_entries(F.array_sort("_o")))
    if with_targets:
        prof = prof.withColumn("targets", F.map_from_entries(F.array_sort("_t")))
    return prof.withColumn("num_origins", F.size("origins")).withColumn("origins_list", key_list(F.col("origins")))


def activity_stats(profile: DataFrame) -> DataFrame:
    """Per type: probes profiled, min, max, total and average count (zeros included)."""
    aggs = [F.count(F.lit(1)).alias("num_keys")]
    for t in RESULT_TYPES:
        aggs += [F.min(t).alias(f"{t}_min"), F.max(t).alias(f"{t}_max"),
                 F.coalesce(F.sum(t), F.lit(0)).cast("bigint").alias(f"{t}_sum"), F.avg(t).alias(f"{t}_avg")]
    one = profile.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("type"), F.col("num_keys").alias("num_keys"),
                              F.col(f"{t}_min").alias("min_count"), F.col(f"{t}_max").alias("max_count"),
                              F.col(f"{t}_sum").alias("total"), F.col(f"{t}_avg").alias("average"))
                     for t in RESULT_TYPES])
    return one.select(F.inline(rows))


def origin_pairs(results: DataFrame) -> DataFrame:
    """Distinct (probe, origin) pairs with a known probe; a NULL origin reads as ''."""
    return (results.where(F.col("prb_id").isNotNull())
            .select("prb_id", F.coalesce(F.col("from"), F.lit("")).alias("origin"))
            .distinct())


def probe_ip_stack(pairs: DataFrame, method: str = "length") -> DataFrame:
    """IP stack of each probe from the classes of its distinct origins.

    ``method`` ``length`` classes origins by character count (the census
    rule); ``syntax`` by the address text, so short IPv6 forms count as IPv6.
    """
    cls = ip_class(F.col("origin"), method)
    per_probe = pairs.groupBy("prb_id").agg(
        F.count_if(cls == "ipv4").alias("ipv4_origins"),
        F.count_if(cls == "ipv6").alias("ipv6_origins"),
        F.count_if(cls == "shorter").alias("_shorter"),
        F.count_if(cls == "longer").alias("_longer"),
    )
    return per_probe.withColumn("stack", stack_class(F.col("ipv4_origins"), F.col("ipv6_origins")))


def ip_stack_census(stacks: DataFrame) -> DataFrame:
    """Probes per stack class plus too-short and too-long origins, in one row."""
    return stacks.agg(
        *[F.count_if(F.col("stack") == s).alias(s) for s in ("ipv4_only", "ipv6_only", "both", "neither")],
        F.coalesce(F.sum("_shorter"), F.lit(0)).cast("bigint").alias("total_shorter"),
        F.coalesce(F.sum("_longer"), F.lit(0)).cast("bigint").alias("total_longer"),
    )


def malformed_origins(results: DataFrame) -> DataFrame:
    """(probe, origin) pairs whose origin is non-empty but shorter than 7 characters."""
    n = F.length(F.col("from"))
    return (results.where(F.col("from").isNotNull() & (n >= 1) & (n < 7))
            .groupBy("prb_id", F.col("from").alias("origin"))
            .agg(F.count(F.lit(1)).alias("results")))


def origin_cohorts(pair_profile: DataFrame) -> DataFrame:
    """Probe-target pairs seen from exactly one or two origins, one row per type."""
    kept = pair_profile.where(F.col("num_origins").isin(1, 2))
    per_type = F.array(*[F.struct(F.lit(t).alias("type"), F.col(t).alias("count")) for t in RESULT_TYPES])
    return kept.select("probe_id", "target", F.col("num_origins").cast("int").alias("cohort"),
                       F.inline(per_type))


def cohort_histograms(cohorts: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each (cohort, type) series over its own range.

    The per-series range is a six-row table, broadcast by construction.
    A constant series puts every value in the middle bin.
    """
    ranges = cohorts.groupBy("cohort", "type").agg(F.min("count").alias("lo"), F.max("count").alias("hi"))
    x = cohorts.join(F.broadcast(ranges), ["cohort", "type"])
    width = (F.col("hi") - F.col("lo")).cast("double")
    spread = F.col("hi") > F.col("lo")
    bin_ix = F.when(spread, F.least(F.lit(bins - 1),
                                    F.floor((F.col("count") - F.col("lo")) * bins / width).cast("int"))
                    ).otherwise(F.lit(bins // 2))
    counted = x.groupBy("cohort", "type", bin_ix.alias("bin"), "lo", "hi").agg(F.count(F.lit(1)).alias("frequency"))
    lo = F.col("lo").cast("double")
    span = (F.col("hi") - F.col("lo")).cast("double")
    low = F.when(spread, lo + F.col("bin") * span / bins).otherwise(lo - 0.5 + F.lit((bins // 2) / bins))
    high = F.when(spread, lo + (F.col("bin") + 1) * span / bins).otherwise(low + F.lit(1.0 / bins))
    return counted.select("cohort", "type", F.col("bin").cast("int").alias("bin"),
                          low.alias("bin_low"), high.alias("bin_high"), "frequency")


def cohort_test(cohorts: DataFrame, critical: float = 1.358) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per result type: do the counts of cohorts 1 and 2 follow different distributions?

    Pairs are counted per count value first. Running totals over these values
    then give both distribution functions side by side, so only distinct
    counts are ordered, never the pairs. Differences are compared as whole
    numbers, exactly. ``critical`` is 1.358 for a level of 5 percent.
    """
    counted = cohorts.groupBy("type", "count").agg(*[F.count_if(F.col("cohort") == c).alias(f"n{c}") for c in (1, 2)])
    all_values = Window.partitionBy("type")
    so_far = all_values.orderBy("count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counted.select("type", "count", *[F.sum(f"n{c}").over(so_far).cast("decimal(19,0)").alias(f"upto{c}") for c in (1, 2)],
                             *[F.sum(f"n{c}").over(all_values).alias(f"pairs_{c}") for c in (1, 2)])
    apart = F.abs(F.col("upto1") * F.col("pairs_2") - F.col("upto2") * F.col("pairs_1"))

    def median(cohort: int) -> Column:
        middle = [F.floor((F.col(f"pairs_{cohort}") + step) / 2) for step in (1, 2)]  # equal for an odd number
        return (sum(F.min(F.when(F.col(f"upto{cohort}") >= rank, F.col("count"))) for rank in middle) / 2).alias(f"median_{cohort}")

    tested = (running.where("pairs_1 > 0 and pairs_2 > 0").groupBy("type", "pairs_1", "pairs_2")
              .agg(median(1), median(2), F.max(F.struct(apart.alias("apart"), (-F.col("count")).alias("at"))).alias("widest")))
    both = F.col("pairs_1").cast("double") * F.col("pairs_2")
    return (tested.withColumn("statistic", F.col("widest.apart").cast("double") / both)
            .select("type", "pairs_1", "pairs_2", "median_1", "median_2", "statistic", (-F.col("widest.at")).alias("at_count"),
                    (F.col("statistic") > critical * F.sqrt((F.col("pairs_1") + F.col("pairs_2")) / both)).alias("differs")))


def cohort_top_counts(cohorts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent count values per series; ties go to the smaller value."""
    freq = cohorts.groupBy("cohort", "type", F.col("count").alias("value")).agg(
        F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("cohort", "type").orderBy(F.desc("frequency"), F.asc("value"))
    return (freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("cohort", "type", F.col("rank").cast("int"), "value", "frequency"))


def loss_by_stack(pings: DataFrame, stacks: DataFrame) -> DataFrame:
    """Pooled loss of probes grouped by IP stack class.

    Loss is summed per probe first, so the join with the per-probe class is
    between two per-probe tables, never the raw rows.
    """
    from probestats.functions.loss import both_counters, loss_measures

    per_probe = (pings.where(F.col("prb_id").isNotNull() & both_counters(F.col("sent"), F.col("rcvd")))
                 .groupBy("prb_id").agg(F.sum("sent").alias("s"), F.sum("rcvd").alias("r")))
    joined = per_probe.join(stacks.select("prb_id", "stack"), "prb_id")
    grouped = joined.groupBy("stack").agg(F.count(F.lit(1)).alias("probes"),
                                          F.sum("s").alias("_s"), F.sum("r").alias("_r"))
    return grouped.select("stack", "probes", *loss_measures(F.col("_s"), F.col("_r")))
