"""Detect price gaps and stale feeds using the trading calendar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import clamp
from quotemill.functions.windows import asset_history_window, before, expanding_window
from quotemill.operators.joins import lookup_join
from quotemill.operators.metrics import latest_date
from quotemill.operators.universe import get_configured_assets
from quotemill.sources.scratch import stage


def missing_trading_days(
    prices: DataFrame, universe: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find runs of trading days with no price between each asset's first and last price.

    Gap length comes from the trading-day indices of the surrounding prices, which avoids exploding
    the calendar per asset. A price on a non-trading day does not end a gap.
    """
    window = asset_history_window()
    day_index = _index_trading_days(calendar)
    indexed = (
        prices.join(_assets_with_span(universe, calendar), "asset_symbol")
        .withColumn("day", _clamp_to_span(F.col("date")))
        .join(day_index, ["kind", "day"])
    )
    is_endpoint = (
        F.lag("date").over(window).isNull() | F.lead("date").over(window).isNull()
    )
    boundaries = indexed.withColumn("at_either_end", is_endpoint).where(
        "is_open OR at_either_end"
    )
    prior_trading_days = F.col("open_through") - F.col("is_open").cast("long")
    gaps = boundaries.select(
        "asset_symbol",
        F.lag("next_open").over(window).alias("gap_start"),
        F.col("previous_open").alias("gap_end"),
        (prior_trading_days - F.lag("open_through").over(window)).alias("missing_days"),
    )
    return gaps.where("missing_days > 0")


def find_stale_assets(
    prices: DataFrame, universe: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find configured assets that have no prices or lag the latest date by a trading day or more."""
    last_dates = stage(prices.groupBy("asset_symbol").agg(F.max("date").alias("date")))
    day_index = _index_trading_days(calendar)
    assets = _assets_with_span(universe, calendar).join(
        last_dates, "asset_symbol", "left"
    )
    for name, day in {"own": F.col("date"), "latest": latest_date(last_dates)}.items():
        index_lookup = day_index.select(
            "kind", "day", F.col("open_through").alias(name)
        )
        clamped = assets.withColumn("day", _clamp_to_span(day))
        assets = lookup_join(clamped, index_lookup, ["kind", "day"], "left")
    days_behind = F.when(F.col("date").isNotNull(), F.col("latest") - F.col("own"))
    report = assets.select(
        "asset_symbol",
        "kind",
        F.col("date").alias("last_date"),
        days_behind.alias("days_behind"),
    )
    return report.where("last_date IS NULL OR days_behind > 0")


def _calendar_spans(calendar: DataFrame) -> DataFrame:
    """Return each kind's calendar range, padded with one non-trading day on each side.

    The padding days act as sentinels for all out-of-range dates.
    """
    return calendar.groupBy("kind").agg(
        F.date_sub(F.min("date"), 1).alias("span_start"),
        F.date_add(F.max("date"), 1).alias("span_end"),
    )


def _assets_with_span(universe: DataFrame, calendar: DataFrame) -> DataFrame:
    kinds = get_configured_assets(universe).select("asset_symbol", "kind")
    return lookup_join(kinds, _calendar_spans(calendar), ["kind"], "left")


def _clamp_to_span(day: Column) -> Column:
    return clamp(day, F.col("span_start"), F.col("span_end"))


def _index_trading_days(calendar: DataFrame) -> DataFrame:
    """List all days per kind with a running trading-day count and previous and next trading day."""
    all_days = _calendar_spans(calendar).select(
        "kind",
        F.explode(F.sequence("span_start", "span_end")).alias("day"),
        F.lit(False),
    )
    trading = calendar.select(
        "kind", F.col("date").alias("day"), F.lit(True).alias("is_open")
    )
    days = (
        trading.union(all_days)
        .groupBy("kind", "day")
        .agg(F.max("is_open").alias("is_open"))
    )
    asc_window = Window.partitionBy("kind").orderBy("day")
    desc_window = Window.partitionBy("kind").orderBy(F.desc("day"))
    trading_day = F.when(F.col("is_open"), F.col("day"))
    return days.withColumns(
        {
            "open_through": F.count(trading_day).over(expanding_window(asc_window)),
            "previous_open": F.max(trading_day).over(before(asc_window)),
            "next_open": F.min(trading_day).over(before(desc_window)),
        }
    )
