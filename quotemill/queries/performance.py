"""Queries that rank and compare assets and asset classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.config import BENCHMARK, FIAT_CURRENCIES, MetricSpec
from quotemill.operators import asset_classes, performance, returns, risk, rotation
from quotemill.operators.metrics import (
    get_latest_risk_metrics,
    latest_date,
    on_latest_date,
)
from quotemill.plans import reporting
from quotemill.queries.inputs import read_prices
from quotemill.sources.scratch import checkpoint, new_scratch_path
from quotemill.sources.tables import read_table

MONTH_SPEC = MetricSpec(horizons=(30,), frames=(30,))


def best_worst_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary report of the best and worst asset against the benchmark per horizon."""
    relative_returns = returns.with_relative_returns(read_prices(spark, data_dir))
    return reporting.write_summary(relative_returns, new_scratch_path(spark, "reports"))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown analysis report and return the values it contains."""
    prices = read_prices(spark, data_dir)
    report_dir = new_scratch_path(spark, "reports")
    comparison_df = returns.with_benchmark_comparison(prices)
    latest_metrics = checkpoint(
        get_latest_risk_metrics(
            comparison_df, also=[performance.agg_latest_valid_returns()]
        )
    )
    summary = reporting.write_summary(latest_metrics, report_dir)
    return reporting.write_analysis(
        prices, summary, on_latest_date(latest_metrics), report_dir
    )


def winner_rotation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a monthly rotation into the best or worst recent performers."""
    return rotation.backtest_rotation(read_prices(spark, data_dir))


def latest_valid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the latest return with a non-null benchmark comparison per asset and horizon."""
    relative_returns = returns.with_relative_returns(read_prices(spark, data_dir))
    return performance.get_latest_valid_returns(relative_returns)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest price and metrics, flagging rows on the overall latest date."""
    prices = read_prices(spark, data_dir)
    returns_df = returns.with_daily_return(
        returns.with_relative_returns(prices, MONTH_SPEC)
    )
    latest_metrics = checkpoint(get_latest_risk_metrics(returns_df, MONTH_SPEC))
    is_current = (F.col("date") == latest_date(latest_metrics)).alias("on_latest_date")
    metric_columns = ["price", "daily_return", "r30d", "rel_r30d", "vol_30d"]
    return latest_metrics.select("asset_symbol", "date", is_current, *metric_columns)


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets priced on the latest date by descending volatility."""
    daily_returns = returns.with_daily_return(read_prices(spark, data_dir))
    return risk.rank_by_volatility(_compute_latest_risk(daily_returns))


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assets priced on the latest date by descending benchmark correlation."""
    daily_returns = returns.with_daily_return(read_prices(spark, data_dir))
    return risk.rank_by_correlation(
        _compute_latest_risk(returns.with_benchmark_return(daily_returns))
    )


def volatility_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare benchmark volatility with average fiat currency volatility on the latest date."""
    prices = read_prices(spark, data_dir)
    benchmark_and_fiat = prices.where(
        F.col("asset_symbol").isin(BENCHMARK, *FIAT_CURRENCIES)
    )
    latest_metrics = checkpoint(
        get_latest_risk_metrics(
            returns.with_daily_return(benchmark_and_fiat), MONTH_SPEC
        )
    )
    # The latest benchmark or fiat date is a lower bound on max_date, so skip cleaning older rows.
    recent_prices = prices.where(
        F.col("date") >= F.coalesce(latest_date(latest_metrics), "date")
    )
    max_date = F.lit(recent_prices.agg(F.max("date")).first()[0]).cast("date")
    return risk.compare_benchmark_to_fiat_volatility(
        latest_metrics.where(F.col("date") == max_date)
    ).withColumn("date", max_date)


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top and bottom ten assets by benchmark-relative return."""
    relative_returns = returns.with_relative_returns(
        read_prices(spark, data_dir), MONTH_SPEC
    )
    return performance.daily_leaderboard(relative_returns)


def outperformance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and for how long each asset outperformed the benchmark."""
    relative_returns = returns.with_relative_returns(
        read_prices(spark, data_dir), MONTH_SPEC
    )
    return performance.compute_outperformance_streaks(relative_returns)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown and recovery date."""
    return risk.max_drawdown(read_prices(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each asset's daily returns on the benchmark's to get alpha, beta and R-squared."""
    exposure = risk.compute_benchmark_exposure(
        returns.compute_paired_returns(read_prices(spark, data_dir))
    )
    return exposure.select("asset_symbol", "pairs", "alpha", "beta", "r_squared")


def risk_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's Sharpe, Sortino, information and up/down capture ratios."""
    return risk.compute_risk_adjusted_returns(
        returns.compute_paired_returns(read_prices(spark, data_dir))
    )


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each asset's value-at-risk breaches, based on the previous day's EWMA volatility."""
    return risk.backtest_value_at_risk(
        returns.compute_daily_returns(read_prices(spark, data_dir))
    )


def asset_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean return and volatility by asset class, year and quarter, with subtotals."""
    return asset_classes.class_rollup(*_read_returns_and_universe(spark, data_dir))


def asset_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted daily index for each asset class."""
    return asset_classes.class_index(*_read_returns_and_universe(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per asset class and month."""
    return asset_classes.return_quantiles(*_read_returns_and_universe(spark, data_dir))


def _compute_latest_risk(daily_returns: DataFrame) -> DataFrame:
    return on_latest_date(checkpoint(get_latest_risk_metrics(daily_returns)))


def _read_returns_and_universe(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    daily_returns = returns.compute_daily_returns(read_prices(spark, data_dir))
    return daily_returns, read_table(spark, data_dir, "asset_universe")
