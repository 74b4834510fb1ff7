"""Display keys and map renderings used by the profile reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_none(c: Column) -> Column:
    """Decimal or plain text of a value, ``None`` when it is NULL."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def pair_key(a: Column, b: Column) -> Column:
    """Display key ``a ; b``."""
    return F.concat(text_or_none(a), F.lit(" ; "), text_or_none(b))


def key_or_sentinel(c: Column, label: str) -> Column:
    """The value as text, or a sentinel label when it is missing."""
    return F.coalesce(c.cast("string"), F.lit(label))


def sentinel_to_null(c: Column, label: str, dtype: str = "bigint") -> Column:
    """Inverse of :func:`key_or_sentinel`."""
    return F.when(c != F.lit(label), c).cast(dtype)


def key_list(m: Column) -> Column:
    """Map keys sorted by code point, each followed by ``;``, concatenated."""
    return F.array_join(F.transform(F.array_sort(F.map_keys(m)), lambda k: F.concat(k, F.lit(";"))), "")
