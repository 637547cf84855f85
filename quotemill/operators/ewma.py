"""Exponentially weighted volatility, computed with window sums instead of a row-by-row loop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.windows import asset_history_window, expanding_window

# Weights this small are far below double precision relative to the weights of recent rows.
NEGLIGIBLE_WEIGHT = 1e-100
SPAN_GROWTH = 8


def with_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Add ``ewma_vol``, the square root of the exponentially weighted variance.

    The recurrence ``v = decay * previous v + (1 - decay) * daily_return ** 2`` is seeded with the
    first squared return. It unrolls to a sum of positive terms, with lag ``i`` weighted by
    ``decay ** i``. Each span's sum is built from the partial sums of shorter, adjacent spans. All
    spans reuse the sort that produced the returns, and no weight exceeds one, which avoids
    overflow in long series.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, got {decay}")
    asset_window = asset_history_window()
    variance = F.col("_variance")
    weight = F.when(F.row_number().over(asset_window) == 1, 1.0).otherwise(1 - decay)
    has_observations = F.count("daily_return").over(expanding_window(asset_window)) > 0
    shock = F.when(has_observations, weight * F.zeroifnull(F.pow("daily_return", 2)))

    partial_sums, span = returns.withColumn("_variance", shock), 1
    while decay**span > NEGLIGIBLE_WEIGHT:
        lagged_terms = [
            decay**offset * F.zeroifnull(F.lag(variance, offset).over(asset_window))
            for offset in range(span, SPAN_GROWTH * span, span)
            if decay**offset > 0
        ]
        partial_sums, span = (
            partial_sums.withColumn("_variance", sum(lagged_terms, variance)),
            SPAN_GROWTH * span,
        )
    return partial_sums.select(*returns.columns, F.sqrt(variance).alias("ewma_vol"))
