"""What-if investment scenarios evaluated for every asset."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import whole
from quotemill.operators.metrics import latest_date

# Default amounts and holding period for the standard scenarios.
HOLDING_AMOUNT = 1000.0
MONTHLY_AMOUNT = 100.0
LUMP_AMOUNT = 1200.0
YEAR_DAYS = 365

# Final values within this tolerance are treated as a tie.
TIE_TOLERANCE = 1e-6


def buy_and_hold(
    prices: DataFrame,
    amount: float,
    start: date | Column | None = None,
    end: date | Column | None = None,
) -> DataFrame:
    """Compute the final value of a buy-and-hold investment in each asset.

    Buys at the first price on or after ``start`` and sells at the last price on or before ``end``.
    The lookups are independent and have no distance limit. A lookup with no match yields nulls.
    """
    day = F.col("date")
    with_eligible_dates = prices.withColumns(
        {
            "may_buy": day if start is None else F.when(day >= start, day),
            "may_sell": day if end is None else F.when(day <= end, day),
        }
    )
    trades = with_eligible_dates.groupBy("asset_symbol").agg(
        F.min("may_buy").alias("buy_date"),
        F.min_by("price", "may_buy").alias("buy_price"),
        F.max("may_sell").alias("sell_date"),
        F.max_by("price", "may_sell").alias("sell_price"),
    )
    return trades.withColumn(
        "final_value", amount * F.col("sell_price") / F.col("buy_price")
    )


def trailing_year_value(prices: DataFrame, amount: float = HOLDING_AMOUNT) -> DataFrame:
    """Compute the value of ``amount`` invested one year before the latest date across all assets."""
    return buy_and_hold(
        prices, amount, start=F.date_sub(latest_date(prices), YEAR_DAYS)
    )


def aggregate_monthly_prices(prices: DataFrame) -> DataFrame:
    """Return the first ``date``, first ``price`` and ``close`` per asset and month with prices."""
    return prices.groupBy("asset_symbol", F.trunc("date", "month").alias("month")).agg(
        F.min("date").alias("date"),
        F.min_by("price", "date").alias("price"),
        F.max_by("price", "date").alias("close"),
    )


def compare_dca_to_lump_sum(
    prices: DataFrame,
    monthly_amount: float = MONTHLY_AMOUNT,
    lump_amount: float = LUMP_AMOUNT,
) -> DataFrame:
    """Compare dollar-cost averaging (DCA) with a lump sum invested at the asset's first price.

    DCA buys at each month's first price. Both strategies cover the asset's full history, so
    ``invested`` may differ from ``lump_amount``.
    """
    last_price = F.max_by("close", "month")
    first_price = F.min_by("price", "month")
    units = F.sum(monthly_amount / F.col("price"))
    return (
        aggregate_monthly_prices(prices)
        .groupBy("asset_symbol")
        .agg(
            F.count("*").alias("months"),
            (F.count("*") * float(monthly_amount)).alias("invested"),
            units.alias("units"),
            (units * last_price).alias("dca_value"),
            (lump_amount * last_price / first_price).alias("lump_value"),
        )
    )


def backtest_dca(
    prices: DataFrame, monthly_amount: float = MONTHLY_AMOUNT, months: int = 12
) -> DataFrame:
    """How often a lump sum beat monthly buying, over every unbroken stretch of priced months."""
    asset_window = Window.partitionBy("asset_symbol").orderBy("month")
    units = F.sum(monthly_amount / F.col("price")).over(
        asset_window.rowsBetween(1 - months, 0)
    )
    opening_price = F.lag("price", months - 1).over(asset_window)
    is_consecutive = F.lag("month", months - 1).over(asset_window) == F.add_months(
        "month", 1 - months
    )
    trials = aggregate_monthly_prices(prices).select(
        "asset_symbol",
        is_consecutive.alias("unbroken"),
        (units * F.col("close")).alias("dca"),
        (monthly_amount * months * F.col("close") / opening_price).alias("lump"),
    )
    return (
        trials.where("unbroken")
        .groupBy("asset_symbol")
        .agg(
            F.count("*").alias("trials"),
            F.count_if(F.col("lump") - F.col("dca") > TIE_TOLERANCE).alias("lump_wins"),
            F.avg("dca").alias("mean_dca_value"),
            F.avg("lump").alias("mean_lump_value"),
            F.min("dca").alias("worst_dca_value"),
            F.min("lump").alias("worst_lump_value"),
        )
    )


def compute_holding_outcomes(
    prices: DataFrame, amount: float = HOLDING_AMOUNT, holding_days: int = YEAR_DAYS
) -> DataFrame:
    """Summarise the value of ``amount`` after ``holding_days`` over each asset's possible buy dates."""
    asset_window = Window.partitionBy("asset_symbol").orderBy("day")
    sell_window = asset_window.rangeBetween(Window.unboundedPreceding, holding_days)
    holdings = (
        prices.withColumn("day", F.unix_date("date"))
        .withColumn("sell_price", F.last("price").over(sell_window))
        .withColumn("last_day", F.max("day").over(whole(asset_window)))
        .where(F.col("day") + holding_days <= F.col("last_day"))
    )
    final_value = amount * F.col("sell_price") / F.col("price")
    return holdings.groupBy("asset_symbol").agg(
        F.count("*").alias("holdings"),
        F.count_if(F.col("sell_price") < F.col("price")).alias("losses"),
        F.min(final_value).alias("worst_value"),
        F.median(final_value).alias("median_value"),
        F.max(final_value).alias("best_value"),
    )
