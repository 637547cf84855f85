"""Queries that value what-if investments and investment plans."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import holdings, portfolios, scenarios
from quotemill.operators.returns import compute_daily_returns
from quotemill.queries.inputs import read_prices
from quotemill.sources.tables import read_table


def trailing_year_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of 1,000 invested in each asset one year before the latest date."""
    return scenarios.trailing_year_value(read_prices(spark, data_dir))


def monthly_first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's first price per calendar month, the purchase price for monthly plans."""
    return scenarios.aggregate_monthly_prices(read_prices(spark, data_dir)).drop(
        "close"
    )


def dca_vs_lump_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dollar-cost averaging (DCA) at 100 a month with a lump sum of 1,200, per asset."""
    return scenarios.compare_dca_to_lump_sum(read_prices(spark, data_dir))


def dca_vs_lump_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a lump sum beat monthly buying, over every stretch of twelve months."""
    return scenarios.backtest_dca(read_prices(spark, data_dir))


def one_year_holding_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the outcomes of investing 1,000 for one year, across all purchase dates."""
    return scenarios.compute_holding_outcomes(read_prices(spark, data_dir))


def investment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of each buy-and-hold plan."""
    return portfolios.value_lump_sum_plans(*_read_plans_and_prices(spark, data_dir))


def dollar_cost_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of every monthly buying plan."""
    return portfolios.value_monthly_plans(*_read_plans_and_prices(spark, data_dir))


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly rate of return that every monthly buying plan earned."""
    return portfolios.compute_money_weighted_returns(
        *_read_plans_and_prices(spark, data_dir)
    )


def plans_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's value with the same contributions invested in the benchmark."""
    return portfolios.compare_plans_to_benchmark(
        *_read_plans_and_prices(spark, data_dir)
    )


def portfolio_month_end_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's invested amount and market value at every month end."""
    return portfolios.value_portfolios_at_month_end(
        *_read_plans_and_prices(spark, data_dir)
    )


def holdings_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation of each pair of assets held in the same portfolio."""
    plans, prices = _read_plans_and_prices(spark, data_dir)
    return holdings.with_pair_correlation(
        holdings.co_held_pairs(plans), compute_daily_returns(prices)
    )


def _read_plans_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "investment_plans"), read_prices(spark, data_dir)
