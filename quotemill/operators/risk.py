"""Risk metrics, rankings and comparisons: volatility, correlation, beta and drawdown."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.config import BASE_CURRENCY, DEFAULT_SPEC, FIAT_CURRENCIES, MetricSpec
from quotemill.functions.numbers import relative_change
from quotemill.functions.statistics import correlation
from quotemill.functions.windows import asset_history_window, expanding_window, whole
from quotemill.operators.ewma import with_ewma_volatility
from quotemill.operators.ordering import number_rows

FIAT_VERDICT = "Fiat currencies (avg)"
MIN_PAIRS = 60


def rank_by_volatility(
    latest_metrics: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Rank the given metric rows by volatility over the shortest window."""
    return _rank_by_first_measure(latest_metrics, spec.volatilities)


def rank_by_correlation(
    latest_metrics: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Rank the given metric rows by benchmark correlation, excluding the constant base currency."""
    return _rank_by_first_measure(
        latest_metrics.where(F.col("asset_symbol") != BASE_CURRENCY), spec.correlations
    )


def compare_benchmark_to_fiat_volatility(
    latest_metrics: DataFrame,
    spec: MetricSpec = DEFAULT_SPEC,
    fiat_symbols: Sequence[str] = FIAT_CURRENCIES,
) -> DataFrame:
    """Return one row comparing the benchmark's volatility with the fiat currency average.

    ``verdict`` names the benchmark only if it is strictly more volatile. A tie or a missing value
    on either side yields ``FIAT_VERDICT``.
    """
    vol_col = spec.volatilities[0]
    symbol = F.col("asset_symbol")
    benchmark_vol = F.max(F.when(symbol == spec.benchmark, F.col(vol_col)))
    avg_fiat_vol = F.avg(F.when(symbol.isin(*fiat_symbols), F.col(vol_col)))
    verdict = F.when(benchmark_vol > avg_fiat_vol, spec.benchmark_name).otherwise(
        FIAT_VERDICT
    )
    return latest_metrics.agg(
        F.max("date").alias("date"),
        benchmark_vol.alias(f"{spec.tag}_{vol_col}"),
        avg_fiat_vol.alias(f"fiat_{vol_col}"),
        verdict.alias("verdict"),
    )


def compute_benchmark_exposure(
    paired_returns: DataFrame,
    spec: MetricSpec = DEFAULT_SPEC,
    by: Sequence[str] = ("asset_symbol",),
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Regress daily returns on benchmark returns for each group.

    Returns the regression's ``alpha``, ``beta`` and ``r_squared``, plus the ``mean_return``,
    ``volatility`` and ``correlation`` over the same pairs. Groups with fewer than ``min_pairs``
    pairs or zero benchmark variance are excluded.
    """
    return_col = "daily_return"
    benchmark_col = spec.benchmark_return
    regressions = paired_returns.groupBy(*by).agg(
        F.count("*").alias("pairs"),
        F.regr_intercept(return_col, benchmark_col).alias("alpha"),
        F.regr_slope(return_col, benchmark_col).alias("beta"),
        F.avg(return_col).alias("mean_return"),
        F.stddev_samp(return_col).alias("volatility"),
        correlation(return_col, benchmark_col, min_pairs).alias("correlation"),
    )
    valid_regressions = regressions.where(
        (F.col("pairs") >= min_pairs) & F.col("beta").isNotNull()
    )
    return valid_regressions.withColumn(
        "r_squared", F.col("correlation") * F.col("correlation")
    )


def compute_risk_adjusted_returns(
    paired_returns: DataFrame,
    spec: MetricSpec = DEFAULT_SPEC,
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Compute each asset's mean daily return per unit of risk, without annualising.

    ``sharpe`` divides by the standard deviation and ``sortino`` by the downside deviation.
    ``information_ratio`` divides the mean excess return over the benchmark by the tracking error.
    ``up_capture`` and ``down_capture`` are the ratios of asset return to benchmark return on days
    when the benchmark rose and fell, respectively.
    """
    asset_return = F.col("daily_return")
    benchmark_return = F.col(spec.benchmark_return)
    downside_deviation = F.sqrt(F.avg(F.pow(F.least(asset_return, F.lit(0.0)), 2)))

    def mean_over_stddev(value: Column) -> Column:
        return F.try_divide(F.avg(value), F.stddev_samp(value))

    def capture_ratio(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, asset_return)),
            F.sum(F.when(condition, benchmark_return)),
        )

    ratios = paired_returns.groupBy("asset_symbol").agg(
        F.count("*").alias("pairs"),
        mean_over_stddev(asset_return).alias("sharpe"),
        F.try_divide(F.avg(asset_return), downside_deviation).alias("sortino"),
        mean_over_stddev(asset_return - benchmark_return).alias("information_ratio"),
        capture_ratio(benchmark_return > 0).alias("up_capture"),
        capture_ratio(benchmark_return < 0).alias("down_capture"),
    )
    return ratios.where(F.col("pairs") >= min_pairs)


def backtest_value_at_risk(
    returns: DataFrame,
    tail_prob: float = 0.01,
    warm_up_rows: int = 30,
    significance: float = 0.05,
) -> DataFrame:
    """Count breaches of the Gaussian value at risk based on the previous day's EWMA volatility.

    The expected ratio of ``breaches`` to ``days`` is ``tail_prob``. ``is_calibrated`` indicates
    whether the observed ratio passes the likelihood-ratio test from Kupiec, "Techniques for
    verifying the accuracy of risk measurement models" (1995).
    """
    normal = NormalDist()
    asset_window = asset_history_window()
    var_threshold = normal.inv_cdf(tail_prob) * F.lag("ewma_vol").over(asset_window)
    is_breach = F.when(
        F.row_number().over(asset_window) > warm_up_rows,
        F.col("daily_return") < var_threshold,
    )
    observations = (
        with_ewma_volatility(returns)
        .select("asset_symbol", is_breach.alias("breach"))
        .dropna()
    )
    counts = observations.groupBy("asset_symbol").agg(
        F.count("*").alias("days"), F.count_if("breach").alias("breaches")
    )
    days, breaches = F.col("days"), F.col("breaches")

    def log_ratio_term(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(count * F.log(count / (days * expected_rate)))

    statistic = 2 * (
        log_ratio_term(breaches, tail_prob)
        + log_ratio_term(days - breaches, 1 - tail_prob)
    )
    is_calibrated = statistic <= normal.inv_cdf(significance / 2) ** 2
    return counts.withColumns(
        {"likelihood_ratio": statistic, "is_calibrated": is_calibrated}
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery dates.

    Ties resolve to the earliest date. An asset with no drawdown gets 0 and null dates.
    """
    asset_window = asset_history_window()
    day = F.col("date")
    with_running_max = prices.withColumn(
        "high", F.max("price").over(expanding_window(asset_window))
    )
    drawdown = F.struct(relative_change("price", "high").alias("depth"), day, "high")
    with_trough = with_running_max.withColumn(
        "trough", F.min(drawdown).over(whole(asset_window))
    )
    has_drawdown = F.col("trough.depth") < 0
    reaches_peak = has_drawdown & (F.col("price") >= F.col("trough.high"))
    return with_trough.groupBy("asset_symbol").agg(
        F.min("trough.depth").alias("max_drawdown"),
        F.min(F.when(reaches_peak, day)).alias("peak_date"),
        F.min(F.when(has_drawdown, F.col("trough.date"))).alias("trough_date"),
        F.min(F.when(reaches_peak & (day > F.col("trough.date")), day)).alias(
            "recovery_date"
        ),
    )


def _rank_by_first_measure(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Assign a 1-based ``rank_no`` by the first measure: descending, nulls last, ties by symbol."""
    sort_cols = [F.desc_nulls_last(measures[0]), "asset_symbol"]
    return number_rows(df.select("asset_symbol", *measures), sort_cols, "rank_no")
