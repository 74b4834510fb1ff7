"""Round-trip-time cleaning and array medians."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_rtt(c: Column, decimals: int | None = 3) -> Column:
    """NULL for the ``-1`` "no reply" sentinel (any negative), else rounded half-up."""
    value = c if decimals is None else F.round(c, decimals)
    return F.when(c >= 0, value)


def array_median(values: Column) -> Column:
    """Median of a numeric array with no NULLs: middle value, or mean of the two middles; NULL when empty.

    The sorted array is bound once through a one-element ``transform`` (array
    functions with lambdas are evaluated without code generation, so every
    reference to an unbound expression would sort again).
    """
    def middle(s: Column) -> Column:
        n = F.size(s)
        lo = F.get(s, F.floor((n - 1) / 2).cast("int"))
        hi = F.get(s, F.floor(n / 2).cast("int"))
        return F.when(n > 0, (lo + hi) / 2)

    return F.get(F.transform(F.array(F.array_sort(values)), middle), 0)
