"""Daily returns summarised by asset class.

Classes can be heavily skewed, so returns are always aggregated before any window is applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.config import BASE_CURRENCY
from quotemill.functions.windows import expanding_window
from quotemill.operators.universe import get_configured_assets

UNKNOWN_KIND = "unknown"
QUANTILE_ACCURACY = 10_000


def class_rollup(returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Roll up mean return and volatility by kind, year and quarter, with subtotals per ``level``.

    Returns are pre-aggregated to moments per asset and quarter, so only those rows are expanded
    across the four grouping sets.
    """
    moments = returns.groupBy(
        "asset_symbol", F.year("date").alias("year"), F.quarter("date").alias("quarter")
    ).agg(
        F.count("*").alias("n"),
        F.avg("daily_return").alias("mean"),
        F.var_pop("daily_return").alias("variance"),
    )
    n, mean = F.col("n"), F.col("mean")
    count, total = F.sum(n), F.sum(n * mean)
    ss_within = F.sum(n * F.col("variance"))
    ss_between = F.greatest(F.sum(n * mean * mean) - total * total / count, F.lit(0.0))
    rollup_keys = ["kind", "year", "quarter"]
    groups = (
        _with_asset_kind(moments, universe)
        .rollup(*rollup_keys)
        .agg(
            (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("level"),
            F.count_distinct("asset_symbol").alias("assets"),
            count.alias("returns"),
            (total / count).alias("mean_return"),
            F.sqrt(F.try_divide(ss_within + ss_between, count - 1)).alias("volatility"),
        )
    )
    labelled = groups.fillna({"kind": "all", "year": 0, "quarter": 0})
    return labelled.select(
        "level", *rollup_keys, "assets", "returns", "mean_return", "volatility"
    )


def class_index(
    returns: DataFrame, universe: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Build an equal-weighted daily index per kind of configured asset, excluding base currency."""
    constituents = get_configured_assets(universe).where(
        F.col("asset_symbol") != BASE_CURRENCY
    )
    index_returns = (
        returns.join(constituents, "asset_symbol")
        .groupBy("kind", "date")
        .agg(F.count("*").alias("members"), F.avg("daily_return").alias("index_return"))
    )
    window = expanding_window(Window.partitionBy("kind").orderBy("date"))
    growth = F.product(1 + F.col("index_return")).over(window)
    return index_returns.withColumn("index_level", base_level * growth)


def return_quantiles(
    returns: DataFrame,
    universe: DataFrame,
    percents: Sequence[int] = (1, 5, 50, 95, 99),
) -> DataFrame:
    """Compute approximate daily return quantiles per kind and month (historical value at risk)."""
    quantiles = F.percentile_approx(
        "daily_return", [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    monthly_stats = (
        _with_asset_kind(returns, universe)
        .groupBy("kind", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("returns"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        F.col("quantiles")[i].alias(f"p{p:02d}") for i, p in enumerate(percents)
    ]
    return monthly_stats.select("kind", "month", "returns", *quantile_columns)


def _with_asset_kind(df: DataFrame, universe: DataFrame) -> DataFrame:
    kinds = get_configured_assets(universe).select("asset_symbol", "kind")
    return df.join(kinds, "asset_symbol", "left").fillna({"kind": UNKNOWN_KIND})
