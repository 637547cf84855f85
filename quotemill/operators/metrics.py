"""Build the metrics table for the full history or for each asset's latest date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.config import DEFAULT_SPEC, MetricSpec
from quotemill.functions.statistics import correlation, sample_stddev
from quotemill.functions.windows import asset_history_window, whole
from quotemill.operators.returns import with_benchmark_comparison
from quotemill.operators.rolling import (
    benchmark_correlation,
    volatility,
    with_frame_statistics,
)
from quotemill.session import compute_task_count

# Sorting the metrics for one million prices takes about 200 MB.
MAX_TASK_PRICES = 1_000_000
MIN_TASK_PRICES = 75_000


def build_metrics(prices: DataFrame, spec: MetricSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute returns, volatility, benchmark correlation and relative returns for every price.

    The plan has one shuffle and sort by asset, and one broadcast of the benchmark series. Columns
    of ``prices`` other than date, symbol and price are passed through after the metric columns.
    """
    base_cols = ["date", "asset_symbol", "price"]
    statistics = [volatility(spec), benchmark_correlation(spec)]
    return with_frame_statistics(
        with_benchmark_comparison(prices, spec), statistics, spec
    ).select(
        *base_cols,
        "daily_return",
        *spec.returns,
        *spec.volatilities,
        spec.benchmark_return,
        *spec.correlations,
        *spec.relative_returns,
        *[name for name in prices.columns if name not in base_cols],
    )


def repartition_by_asset(prices: DataFrame, count: int) -> DataFrame:
    """Repartition about ``count`` prices by asset so each partition's metrics fit in one task.

    This replaces the shuffle in ``build_metrics``, which Spark would size from the input prices
    even though the metrics are ten times larger.
    """
    num_partitions = compute_task_count(
        prices.sparkSession, count, MIN_TASK_PRICES, MAX_TASK_PRICES
    )
    return prices.repartition(num_partitions, "asset_symbol")


def get_latest_risk_metrics(
    returns: DataFrame, spec: MetricSpec = DEFAULT_SPEC, also: Sequence[Column] = ()
) -> DataFrame:
    """Return each asset's latest row with the same volatility that ``build_metrics`` computes.

    Correlations are added if the benchmark's daily return column is present. Only the final window
    frames are aggregated, which is much cheaper than rolling over the full history. ``also`` lists
    additional per-asset aggregates to compute in the same pass.
    """
    asset_window = asset_history_window()
    rows_after = F.count("*").over(whole(asset_window)) - F.row_number().over(
        asset_window
    )

    def trailing_returns(frame_size: int) -> Column:
        return F.when(F.col("_rows_after") < frame_size, F.col("daily_return"))

    latest_values = [
        F.max_by(c, "date").alias(c) for c in returns.columns if c != "asset_symbol"
    ]
    statistics = [
        sample_stddev(trailing_returns(n), spec.min_values(n)).alias(
            spec.volatility_column(n)
        )
        for n in spec.frames
    ]
    if spec.benchmark_return in returns.columns:
        statistics += [
            correlation(
                trailing_returns(n), spec.benchmark_return, spec.min_values(n)
            ).alias(name)
            for n, name in zip(spec.frames, spec.correlations)
        ]
    numbered = returns.withColumn("_rows_after", rows_after)
    return numbered.groupBy("asset_symbol").agg(*latest_values, *statistics, *also)


def latest_date(df: DataFrame) -> Column:
    """Return the latest date in ``df`` as a scalar subquery."""
    return df.agg(F.max("date")).scalar()


def on_latest_date(df: DataFrame) -> DataFrame:
    """Filter ``df`` to its latest date. Assets with no price on that date are excluded."""
    return df.where(F.col("date") == latest_date(df))
