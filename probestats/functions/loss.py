"""Packet counters: validity, loss and loss rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def both_counters(sent: Column, rcvd: Column) -> Column:
    """A row takes part in loss sums only when both counters are present."""
    return sent.isNotNull() & rcvd.isNotNull()


def packets_lost(sent: Column, rcvd: Column) -> Column:
    """``sent - rcvd``; NULL when either is missing, negative with duplicate replies."""
    return sent - rcvd


def loss_rate(sent: Column, rcvd: Column) -> Column:
    """Lost share of sent packets; NULL when nothing was sent or a counter is missing."""
    return F.try_divide((sent - rcvd).cast("double"), F.when(sent != 0, sent.cast("double")))


def failure_flag(type_col: Column, sent: Column, rcvd: Column, threshold: float = 0.1) -> Column:
    """A ping fails when its loss rate reaches ``threshold``; NULL for other types."""
    return F.when(type_col == F.lit("ping"), loss_rate(sent, rcvd) >= F.lit(threshold))


def loss_measures(sent_total: Column, received_total: Column) -> list[Column]:
    """The four loss measures from summed counters, as output columns."""
    return [
        sent_total.alias("packets_sent"),
        received_total.alias("packets_received"),
        packets_lost(sent_total, received_total).alias("packets_lost"),
        loss_rate(sent_total, received_total).alias("loss_rate"),
    ]


def format_rate(rate: Column) -> Column:
    """A rate as text with three decimals (ties rounded to even), ``None`` when NULL."""
    return F.when(rate.isNotNull(), F.format_string("%.3f", F.bround(rate, 3))).otherwise(F.lit("None"))


def valid_packet_counts(df, sent: str = "sent", rcvd: str = "rcvd"):
    """Rows whose two counters are present and integral (text counters are cast, bad text dropped)."""
    s = F.col(sent).try_cast("bigint")
    r = F.col(rcvd).try_cast("bigint")
    return df.withColumn(sent, s).withColumn(rcvd, r).where(both_counters(F.col(sent), F.col(rcvd)))
