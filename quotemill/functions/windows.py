"""The per-asset window specification, and window frames with constant cost per row."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def asset_history_window() -> WindowSpec:
    """Partition by asset and order by date. Windows using this spec share one shuffle and sort."""
    return Window.partitionBy("asset_symbol").orderBy("date")


def before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def expanding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def is_last_of_month() -> Column:
    """Flag each asset's last row in each calendar month."""
    next_row_month = F.trunc(F.lead("date").over(asset_history_window()), "month")
    return ~next_row_month.eqNullSafe(F.trunc("date", "month"))
