"""Queries that compute metrics per asset and date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.config import MetricSpec
from quotemill.operators import (
    corporate_actions,
    currencies,
    ewma,
    metrics,
    returns,
    rolling,
)
from quotemill.operators.cleaning import clean_prices
from quotemill.operators.revisions import mark_known_at
from quotemill.plans.refresh import MetricStore
from quotemill.queries.inputs import get_date_range, read_prices, read_raw
from quotemill.sources.files import write_snapshot
from quotemill.sources.scratch import stage, new_scratch_path
from quotemill.sources.tables import read_table

EURO_SPEC = MetricSpec(benchmark="EUR", horizons=(21,), frames=(63,))
NEW_BATCH_FROM = date(2025, 1, 1)


def build_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a metrics snapshot for all prices, named after their date range."""
    prices = stage(read_prices(spark, data_dir))
    output_dir = new_scratch_path(spark, "processed")
    return write_snapshot(
        metrics.build_metrics(prices), output_dir, "metrics", get_date_range(prices)
    )


def metrics_vs_other_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics with EUR as the benchmark, over one trading month and one trading quarter."""
    metric_columns = [
        "daily_return",
        "eur_return",
        "r21d",
        "rel_r21d",
        "vol_63d",
        "corr_eur_63d",
    ]
    metrics_df = metrics.build_metrics(read_prices(spark, data_dir), EURO_SPEC)
    return metrics_df.select("asset_symbol", "date", *metric_columns)


def refresh_metrics_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build metrics from pre-2025 runs, then apply all later rows as one incremental batch."""
    runs = read_table(spark, data_dir, "load_runs")
    raw_prices = mark_known_at(read_raw(spark, data_dir), runs, NEW_BATCH_FROM)
    store = MetricStore(spark, new_scratch_path(spark, "refresh"))
    store.apply(raw_prices.where("known"), batch="history")
    store.apply(raw_prices.where("NOT known"), batch="news")
    return store.read(batch="news")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the return since the asset's previous price to each price row."""
    return returns.with_daily_return(read_prices(spark, data_dir))


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add returns over the five horizons to each price row."""
    return returns.with_horizon_returns(read_prices(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of daily returns over the three trailing windows."""
    return rolling.with_volatility(daily_returns(spark, data_dir))


def align_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each daily return with the benchmark return for the same date."""
    return returns.with_benchmark_return(daily_returns(spark, data_dir))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the benchmark correlation of daily returns over the three trailing windows."""
    return rolling.with_correlation(align_benchmark(spark, data_dir))


def relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and excess returns over the benchmark for the five horizons."""
    return returns.with_relative_returns(read_prices(spark, data_dir))


def stored_price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns directly from the price fact table, including null and zero prices."""
    return returns.compute_returns_from_facts(
        read_table(spark, data_dir, "stored_prices")
    )


def calendar_relative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute and benchmark-relative returns over calendar days instead of row offsets."""
    return returns.compute_calendar_returns(read_prices(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly, quarterly and yearly closing prices and returns."""
    return returns.compute_period_returns(read_prices(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted (EWMA) volatility for each daily return."""
    ewma_df = ewma.with_ewma_volatility(
        returns.compute_daily_returns(read_prices(spark, data_dir))
    )
    return ewma_df.select("asset_symbol", "date", "daily_return", "ewma_vol")


def fill_calendar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all assets to a daily calendar, forward-filling days without a price."""
    return returns.forward_fill_prices(read_prices(spark, data_dir))


def prices_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each configured asset's prices to USD at the exchange rate as of the price date."""
    universe = read_table(spark, data_dir, "asset_universe")
    return currencies.prices_in_base_currency(read_prices(spark, data_dir), universe)


def resolve_quote_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each configured asset's latest price to USD via its chain of quote currencies."""
    universe = read_table(spark, data_dir, "asset_universe")
    return currencies.resolve_quote_chains(read_prices(spark, data_dir), universe)


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust traded prices for splits up to each asset's latest price date."""
    return corporate_actions.split_adjusted_prices(
        *_read_unadjusted_prices_and_actions(spark, data_dir)
    )


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of 1,000 invested per asset, with splits and reinvested dividends."""
    return corporate_actions.total_returns(
        *_read_unadjusted_prices_and_actions(spark, data_dir)
    )


def _read_unadjusted_prices_and_actions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_actions = read_table(spark, data_dir, "corporate_actions")
    prices = clean_prices(read_table(spark, data_dir, "unadjusted_prices"))
    return prices, corporate_actions.effective_actions(raw_actions)
