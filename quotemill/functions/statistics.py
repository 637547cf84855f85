"""Aggregates that return null instead of an error or NaN on insufficient or degenerate data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numbers import clamp


def sample_stddev(value: Column | str, min_values: int) -> Column:
    """Return the sample standard deviation, or null below ``min_values`` non-null values."""
    return F.when(F.count(value) >= min_values, F.stddev_samp(value))


def correlation(x: Column | str, y: Column | str, min_pairs: int) -> Column:
    """Return the Pearson correlation, or null with fewer than ``min_pairs`` non-null pairs.

    Also returns null for a constant series, such as the base currency, on which the built-in
    ``corr`` raises in ANSI mode.
    """
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    coefficient = clamp(F.try_divide(F.regr_sxy(y, x), denominator), -1.0, 1.0)
    return F.when(F.regr_count(y, x) >= min_pairs, coefficient)
