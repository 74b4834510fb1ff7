"""Epoch-second arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400


def epoch_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an epoch second (UTC)."""
    return F.floor(ts / F.lit(DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(epoch_day_number(ts))


def day_start(ts: Column) -> Column:
    """First second of the UTC day holding ``ts``."""
    return ts - F.pmod(ts, F.lit(DAY))


def hour_start_ts(ts: Column) -> Column:
    """Start of the UTC hour of an epoch second, as a timestamp."""
    return F.timestamp_seconds(ts - F.pmod(ts, F.lit(3600)))


def date_epoch(d: Column) -> Column:
    """First second (UTC) of a DATE value."""
    return F.unix_date(d).cast("bigint") * F.lit(DAY)


def day_stamp(ts: Column) -> Column:
    """``YYYY-MM-DD`` of an epoch second in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def minute_stamp(ts: Column) -> Column:
    """``YYYY-MM-DD-HH-MM`` of an epoch second in UTC."""
    secs = F.pmod(ts, F.lit(DAY))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(secs, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0")
    return F.concat_ws("-", day_stamp(ts), hh, mm)


# Archive file names end in ``YYYY-MM-DD_daily.<type>.<msm_id>``.
DAILY_MARK = "_daily."


def _base_name(file_name: Column) -> Column:
    return F.substring_index(file_name, "/", -1)


def archive_day(file_name: Column) -> Column:
    """Measurement day encoded in an archive file name (NULL if the name does not fit).

    Plain substring and cast operations, cheap enough to run on every row.
    """
    base = _base_name(file_name)
    return F.when(F.substring(base, 11, len(DAILY_MARK)) == F.lit(DAILY_MARK),
                  F.substring(base, 1, 10).try_cast("date"))


def archive_msm_id(file_name: Column) -> Column:
    """Measurement id encoded in an archive file name."""
    base = _base_name(file_name)
    return F.when(F.substring(base, 11, len(DAILY_MARK)) == F.lit(DAILY_MARK),
                  F.substring_index(base, ".", -1).try_cast("bigint"))


def day_bounds(ts: Column) -> Column:
    """First and last second of the UTC day holding ``ts``, as a struct (start, end)."""
    start = day_start(ts)
    return F.struct(start.alias("start"), (start + DAY - 1).alias("end"))


ARCHIVE_ROOT = "/archive/results"


def archive_name(ts: Column, result_type: Column, msm_id: Column, style: str = "day",
                 root: str = ARCHIVE_ROOT, label: str = "daily") -> Column:
    """Archive path ``<root>/YYYY/MM/<stamp>_<label>.<type>.<id>`` of a window starting at ``ts``.

    ``style`` ``day`` stamps ``YYYY-MM-DD``, ``minute`` stamps ``YYYY-MM-DD-HH-MM`` (UTC).
    """
    stamp = day_stamp(ts) if style == "day" else minute_stamp(ts)
    ym = F.date_format(utc_date(ts), "yyyy/MM")
    return F.concat(F.lit(root + "/"), ym, F.lit("/"), stamp, F.lit(f"_{label}."), result_type, F.lit("."),
                    msm_id.cast("string"))
