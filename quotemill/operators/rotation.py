"""Backtest of a monthly rotation into the best or worst past performers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.config import DEFAULT_SPEC, MetricSpec
from quotemill.functions.numbers import relative_change
from quotemill.functions.windows import expanding_window
from quotemill.operators.joins import join_calendar
from quotemill.operators.ordering import number_rows
from quotemill.operators.performance import is_comparison_asset
from quotemill.operators.scenarios import HOLDING_AMOUNT, aggregate_monthly_prices
from quotemill.sources.scratch import stage

QUINTILES = 5
RANKING_KEY = ["lookback", "month"]


def backtest_rotation(
    prices: DataFrame,
    lookbacks: Sequence[int] = (1, 3, 6, 12),
    spec: MetricSpec = DEFAULT_SPEC,
    amount: float = HOLDING_AMOUNT,
) -> DataFrame:
    """Compute the next-month return and cumulative value of each past-performance quintile.

    Comparison assets are ranked by growth over the ``lookback`` months before the holding month,
    with the best in quintile 1. An asset with no price in the holding month has a zero return.
    Ranking uses a single range-partitioned sort, so no task has to hold all assets for a month.
    """
    holding_periods = stage(_build_holding_periods(prices, lookbacks))
    last_priced_month = holding_periods.agg(F.add_months(F.max("month"), -1)).scalar()
    candidates = (
        holding_periods.where(
            is_comparison_asset(spec) & (F.col("month") <= last_priced_month)
        )
        .select("asset_symbol", "month", "earned", F.inline("records"))
        .where(F.isnotnull("growth"))
    )
    ranked = number_rows(
        candidates, [*RANKING_KEY, F.desc("growth"), "asset_symbol"], "number"
    )
    rank_stats = ranked.groupBy(RANKING_KEY).agg(
        F.min("number").alias("best"), F.count("*").alias("field")
    )
    quintile = F.expr(f"int({QUINTILES} * (number - best) div field) + 1").alias(
        "quintile"
    )
    quintile_returns = (
        join_calendar(ranked, rank_stats, RANKING_KEY)
        .groupBy(*RANKING_KEY, quintile)
        .agg(
            F.count("*").alias("members"),
            F.avg(F.zeroifnull("earned")).alias("mean_return"),
        )
    )

    benchmark_returns = holding_periods.where(
        F.col("asset_symbol") == spec.benchmark
    ).select("month", "earned")
    strategy_window = expanding_window(
        Window.partitionBy("lookback", "quintile").orderBy("month")
    )
    return join_calendar(quintile_returns, benchmark_returns, "month").select(
        *quintile_returns.columns,
        (F.col("mean_return") - F.col("earned")).alias("rel_return"),
        (amount * F.product(1 + F.col("mean_return")).over(strategy_window)).alias(
            "value"
        ),
    )


def _build_holding_periods(prices: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Build one row per asset for the holding ``month`` after each monthly close.

    ``records`` holds the growth over each lookback, and ``earned`` is the holding month's return.
    """
    asset_window = Window.partitionBy("asset_symbol").orderBy("number")

    def close_at_offset(months: int) -> Column:
        return F.last("close").over(asset_window.rangeBetween(months, months))

    growth_structs = [
        F.struct(
            F.lit(n).alias("lookback"),
            (F.col("close") / close_at_offset(-n)).alias("growth"),
        )
        for n in lookbacks
    ]
    closes = aggregate_monthly_prices(prices).withColumn(
        "number", F.year("month") * 12 + F.month("month")
    )
    return closes.select(
        "asset_symbol",
        F.add_months("month", 1).alias("month"),
        relative_change(close_at_offset(1), "close").alias("earned"),
        F.array(*growth_structs).alias("records"),
    )
