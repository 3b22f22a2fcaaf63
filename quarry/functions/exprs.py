"""Small column expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def fold(col: Column) -> Column:
    """Text as the app's database compares it: lower case, trailing spaces ignored."""
    return F.lower(F.regexp_replace(col, r" +$", ""))


def null_safe_on(left, right, cols: list[str]) -> Column:
    """Join condition matching null keys to null keys."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def completed_years(birth: Column, as_of: Column) -> Column:
    """Age in completed years at as_of; a birthday on as_of counts."""
    years = F.year(as_of) - F.year(birth)
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def seeded_unit(seed: int, *cols: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from row content and a seed.

    It depends only on the values, never on partitioning or task order.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)
