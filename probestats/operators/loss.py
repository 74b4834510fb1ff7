"""Packet-loss aggregations over ping results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probestats.functions.addresses import FOUR_DIGIT_GROUPS, prefix16
from probestats.functions.loss import both_counters, loss_measures


def packet_totals(df: DataFrame, keys: list[Column | str], keep_invalid: bool = False,
                  extra: list[Column] | None = None) -> DataFrame:
    """Sum ``sent`` and ``rcvd`` per key over rows where both counters exist.

    The sums are two conditional aggregates, so Spark combines them map-side
    before the one shuffle on the key; a hot key costs no more than any other.
    With ``keep_invalid`` a key whose rows all lack a counter is still listed,
    with NULL measures; otherwise such keys are dropped.
    """
    valid = both_counters(F.col("sent"), F.col("rcvd"))
    source = df if keep_invalid else df.where(valid)
    sent = F.sum(F.when(valid, F.col("sent")))
    rcvd = F.sum(F.when(valid, F.col("rcvd")))
    grouped = source.groupBy(*keys).agg(sent.alias("_sent"), rcvd.alias("_rcvd"), *(extra or []))
    n = len(keys)
    key_cols = grouped.columns[:n]
    extra_cols = grouped.columns[n + 2:]
    return grouped.select(
        *[F.col(f"`{c}`") for c in key_cols],
        *[F.col(f"`{c}`") for c in extra_cols],
        *loss_measures(F.col("_sent"), F.col("_rcvd")),
    )


def loss_by_origin(pings: DataFrame, keep_invalid: bool = True) -> DataFrame:
    """Loss per origin address (``from``); every origin is listed by default."""
    return packet_totals(pings, [F.col("from").alias("origin")], keep_invalid=keep_invalid)


def loss_by_probe(pings: DataFrame) -> DataFrame:
    """Loss per probe over valid rows whose type is exactly ``ping``."""
    return packet_totals(pings.where(F.col("type") == "ping"),
                         [F.col("prb_id").alias("probe_id")])


def loss_by_prefix16(pings: DataFrame) -> DataFrame:
    """Loss per IPv4 /16 origin prefix over valid IPv4 pings with a dotted origin."""
    rows = pings.where((F.col("type") == "ping") & (F.col("af") == 4)
                       & F.col("from").rlike(FOUR_DIGIT_GROUPS))
    return packet_totals(rows, [prefix16(F.col("from")).alias("prefix")])


def loss_key_counts(origin_loss: DataFrame) -> DataFrame:
    """Origins seen, and origins left with a usable loss figure."""
    return origin_loss.agg(
        F.count(F.lit(1)).alias("origins_total"),
        F.count("packets_sent").alias("origins_valid"),
    )
