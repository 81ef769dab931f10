"""Arithmetic on rates and amounts. Null operands and division by zero return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000
BILLION = 1_000_000_000


def scale_to_unit(measure: str, unit: int) -> Column:
    """Scale a measure to millions, billions or any other unit, without rounding."""
    return F.col(measure) / unit


def spread() -> Column:
    """Return the highest rate minus the lowest rate of a refined row."""
    return F.col("highest_rate") - F.col("lowest_rate")


def relative_change(old: Column | str, new: Column | str) -> Column:
    """Return the change from `old` to `new` as a fraction of `old`."""
    old, new = _to_column(old), _to_column(new)
    return F.try_divide(new - old, old)


def positive(measure: Column | str) -> Column:
    """Return the measure if it is positive, otherwise null."""
    return F.when(_to_column(measure) > 0, _to_column(measure))


def not_negative(measure: Column | str) -> Column:
    """Return the measure if it is non-negative, otherwise null."""
    return F.when(_to_column(measure) >= 0, _to_column(measure))


def has_multiple_values(measure: Column | str) -> Column:
    """Check whether a group has more than one distinct value. Exact, unlike a variance test."""
    return F.min(measure) < F.max(measure)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return a group's Pearson correlation of two non-null columns; null if either is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
