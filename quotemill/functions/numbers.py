"""Predicates and arithmetic on doubles. Spark orders NaN above infinity, so ``NaN > 0`` is true."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def is_positive(value: Column | str) -> Column:
    """Check that a value is finite and greater than zero, as required for prices and amounts."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero or either input is null."""
    return F.try_divide(new, old) - 1


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
