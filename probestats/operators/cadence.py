"""Time between consecutive results of a series, and distributions of it.

Consecutive rows are found with window functions, but a window never spans
a whole series: rows are windowed per series *and UTC day*, and only the
first and last row of each series-day go through a second, per-series
window that links one day to the next. A probe holding a large share of all
rows is therefore split into day-sized groups, each at most 86,400 distinct
seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probestats.functions.timeutil import epoch_day_number


def previous_row(df: DataFrame, keys: list[str], order_cols: list[str], carry: list[str],
                 bucket: Column | None = None) -> DataFrame:
    """Attach ``_prev``: a struct of ``order_cols + carry`` of the previous row in its series.

    Series are ``keys``; rows are ordered by ``order_cols`` (the first being
    an epoch second). ``_prev`` is NULL for the first row of a series.
    """
    ts = order_cols[0]
    bucket = epoch_day_number(F.col(ts)) if bucket is None else bucket
    x = df.withColumn("_bucket", bucket)
    payload = F.struct(*[F.col(c) for c in order_cols + carry])
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    x = (x.withColumn("_prev", F.lag(payload).over(w_in))
          .withColumn("_edge", F.col("_prev").isNull() | F.lead(F.lit(1)).over(w_in).isNull()))
    # First and last rows of the days share one group per series; all others stay in groups of one day.
    w_edge = Window.partitionBy(*keys, "_edge", F.when(~F.col("_edge"), F.col("_bucket"))).orderBy("_bucket", *order_cols)
    return x.withColumn("_prev", F.coalesce("_prev", F.lag(payload).over(w_edge))).drop("_bucket", "_edge")


def per_second_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Results per (series, second) over rows with every key and the timestamp present."""
    cond = F.col("timestamp").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond).groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("_n"))


def series_gaps(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Gaps between consecutive results of each series as ``(keys, gap, weight)`` rows.

    ``n`` results in one second add ``n - 1`` zero gaps (one row of that
    weight); each later distinct second adds one gap of weight 1.
    """
    linked = previous_row(per_second_counts(rows, keys), keys, ["timestamp"], [])
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    both = F.array(F.struct(none.alias("gap"), (F.col("_n") - 1).alias("weight")),
                   F.struct((F.col("timestamp") - F.col("_prev.timestamp")).alias("gap"), one.alias("weight")))
    return linked.select(*keys, F.inline(both)).where("gap is not null and weight > 0")


def compact_gaps(gaps: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct gap values with their total weight, pooled over series (per ``keys``)."""
    return gaps.groupBy(*(keys or []), "gap").agg(F.sum("weight").alias("weight"))


def expand_gaps(gaps: DataFrame) -> DataFrame:
    """One row per gap (weights written out), for sketches that take plain values."""
    return gaps.select(F.explode(F.array_repeat(F.col("gap"), F.col("weight").cast("int"))).alias("gap"))


PERCENTILES = (0.1, 0.2, 0.25, 0.5, 0.75, 0.9)


def gap_summary(compact: DataFrame, score: int = 30) -> DataFrame:
    """Count, exact interpolated percentiles, mode and percentile rank of ``score``.

    Works on the compact (gap, weight) table, so the exact percentile holds
    one entry per distinct gap value, not one per gap.
    """
    w = F.col("weight")
    agg = compact.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("num_gaps"),
        F.percentile(F.col("gap"), F.array(*[F.lit(q) for q in PERCENTILES]), w).alias("_p"),
        F.max(F.struct(w.alias("n"), (-F.col("gap")).alias("neg"))).alias("_mode"),
        F.coalesce(F.sum(F.when(F.col("gap") < score, w)), F.lit(0)).alias("_left"),
        F.coalesce(F.sum(F.when(F.col("gap") <= score, w)), F.lit(0)).alias("_right"),
    )
    names = ["p10", "p20", "p25", "p50", "p75", "p90"]
    rank = F.try_divide(
        (F.col("_left") + F.col("_right") + F.when(F.col("_right") > F.col("_left"), 1).otherwise(0)) * 50.0,
        F.when(F.col("num_gaps") > 0, F.col("num_gaps").cast("double")))
    return agg.select(
        "num_gaps", *[F.get(F.col("_p"), i).alias(n) for i, n in enumerate(names)],
        (-F.col("_mode.neg")).alias("mode"), F.col("_mode.n").alias("mode_count"),
        rank.alias("rank_30"))


def gap_ecdf(compact: DataFrame, bucket_width: int = 3600) -> DataFrame:
    """Share of gaps at or below each distinct gap.

    The running sum is computed within buckets of ``bucket_width`` seconds
    (each bucket is one small window partition); bucket offsets and the
    grand total come from the much smaller table of bucket totals. Everything
    stays in one plan, so the gap table is computed once.
    """
    x = compact.withColumn("_b", F.floor(F.col("gap") / bucket_width))
    within = x.withColumn("_cum", F.sum("weight").over(
        Window.partitionBy("_b").orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = x.groupBy("_b").agg(F.sum("weight").alias("_bt"))
    offsets = totals.select(
        "_b",
        (F.sum("_bt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_bt")).alias("_off"),
        F.sum("_bt").over(Window.partitionBy()).alias("_total"))
    return (within.join(offsets, "_b")
            .select("gap", ((F.col("_off") + F.col("_cum")) / F.col("_total")).alias("share")))


def gap_histogram(compact: DataFrame) -> DataFrame:
    """One-second bins from the smallest to the largest gap; the last bin also holds the largest.

    Every gap is its own bin except the largest, which joins the bin below it
    when the gaps are not all equal; the one-row table of bounds is joined on
    the largest gap only.
    """
    bounds = compact.agg(F.max("gap").alias("_hi"), F.min("gap").alias("_lo"))
    x = compact.join(F.broadcast(bounds), compact["gap"] == bounds["_hi"], "left")
    bin_start = F.when(F.col("_hi").isNotNull() & (F.col("_hi") > F.col("_lo")), F.col("gap") - 1).otherwise(F.col("gap"))
    return x.groupBy(bin_start.alias("bin_start")).agg(F.sum("weight").cast("bigint").alias("frequency"))


def per_key_gap_summary(compact: DataFrame, key: str) -> DataFrame:
    """Per key: number of gaps, interpolated median, mode (ties to the smaller) and largest gap."""
    w = F.col("weight")
    return compact.groupBy(key).agg(
        F.sum(w).cast("bigint").alias("num_gaps"),
        F.percentile(F.col("gap"), F.lit(0.5), w).alias("gap_median"),
        (-F.max(F.struct(w.alias("n"), (-F.col("gap")).alias("neg"))).getField("neg")).alias("gap_mode"),
        F.max("gap").alias("gap_max"),
    )
