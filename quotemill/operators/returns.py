"""Absolute and benchmark-relative asset returns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.config import DEFAULT_SPEC, MetricSpec
from quotemill.functions.numbers import is_finite, nan_to_null, relative_change
from quotemill.functions.windows import asset_history_window, expanding_window
from quotemill.operators.joins import join_calendar

GRAINS = ("week", "month", "quarter", "year")


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Add ``daily_return`` from the previous price, even across gaps; null on an asset's first row."""
    return prices.withColumn(
        "daily_return", _trailing_return(1, "price", asset_history_window())
    )


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Add ``daily_return`` and drop each asset's first row, where it is null."""
    return with_daily_return(prices).where(F.col("daily_return").isNotNull())


def with_horizon_returns(
    prices: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add ``rNd``, the return over the asset's last N rows, for each horizon."""
    asset_window = asset_history_window()
    return prices.withColumns(
        {
            spec.return_column(n): _trailing_return(n, "price", asset_window)
            for n in spec.horizons
        }
    )


def with_returns(prices: DataFrame, spec: MetricSpec = DEFAULT_SPEC) -> DataFrame:
    return with_horizon_returns(with_daily_return(prices), spec)


def with_benchmark_columns(
    df: DataFrame,
    benchmark: str,
    aliases: Mapping[str, str],
    on: Sequence[str] = ("date",),
) -> DataFrame:
    """Join the benchmark's values for the same date to every row, renamed using ``aliases``."""
    aliased_cols = [F.col(name).alias(alias) for name, alias in aliases.items()]
    benchmark_series = df.where(F.col("asset_symbol") == benchmark).select(
        *on, *aliased_cols
    )
    return join_calendar(df, benchmark_series, on).select(
        *df.columns, *aliases.values()
    )


def with_benchmark_return(
    daily_returns: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add the benchmark's ``daily_return`` to every row, or null on dates where it has none."""
    return with_benchmark_columns(
        daily_returns, spec.benchmark, {"daily_return": spec.benchmark_return}
    )


def with_relative_returns(
    prices: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add ``rNd`` and ``rel_rNd``, its difference from the benchmark's ``rNd`` on the same date."""
    asset_returns = with_horizon_returns(prices, spec)
    benchmark_returns = asset_returns.where(F.col("asset_symbol") == spec.benchmark)
    joined = _subtract_benchmark_returns(
        asset_returns, benchmark_returns, spec, F.col("date")
    )
    return joined.select(*asset_returns.columns, *spec.relative_returns)


def with_benchmark_comparison(
    prices: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add absolute returns, relative returns and the benchmark's daily return with a single join."""
    asset_returns = with_returns(prices, spec)
    benchmark_returns = asset_returns.where(F.col("asset_symbol") == spec.benchmark)
    joined = _subtract_benchmark_returns(
        asset_returns, benchmark_returns, spec, F.col("date"), also=["daily_return"]
    )
    benchmark_daily_return = F.col("_theirs.daily_return").alias(spec.benchmark_return)
    return joined.select(
        *asset_returns.columns, benchmark_daily_return, *spec.relative_returns
    )


def compute_paired_returns(
    prices: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Pair asset and benchmark daily returns, keeping only dates where both exist."""
    joined = with_benchmark_return(compute_daily_returns(prices), spec)
    return joined.where(F.col(spec.benchmark_return).isNotNull())


def compute_returns_from_facts(
    facts: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute returns directly from the price fact table, which may contain null or zero prices.

    Missing prices are forward-filled with the asset's latest finite price. A return from a zero
    price is null.
    """
    asset_window = Window.partitionBy("asset_key").orderBy("date_key")
    last_finite_price = F.last(
        F.when(is_finite("price"), F.col("price")), ignorenulls=True
    )
    filled_price = last_finite_price.over(expanding_window(asset_window)).alias(
        "filled_price"
    )
    filled = facts.select("asset_key", "date_key", filled_price)
    horizons = {"daily_return": 1} | {spec.return_column(n): n for n in spec.horizons}
    return filled.withColumns(
        {
            name: _trailing_return(n, "filled_price", asset_window)
            for name, n in horizons.items()
        }
    )


def forward_fill_prices(prices: DataFrame, days_after: int = 0) -> DataFrame:
    """Forward-fill to one row per calendar day, until ``days_after`` days past an asset's last price."""
    next_date = F.lead("date").over(asset_history_window())
    valid_until = F.coalesce(F.date_sub(next_date, 1), F.date_add("date", days_after))
    intervals = prices.select(
        "asset_symbol",
        "price",
        F.col("date").alias("price_date"),
        valid_until.alias("until"),
    )
    daily_prices = intervals.withColumn(
        "date", F.explode(F.sequence("price_date", "until"))
    )
    is_filled = (F.col("date") > F.col("price_date")).alias("is_filled")
    return daily_prices.select("asset_symbol", "date", "price", "price_date", is_filled)


def compute_calendar_returns(
    prices: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute absolute and benchmark-relative returns over N calendar days.

    Each date uses the latest price on or before it, so 30 days cover the same period for stocks and
    cryptocurrencies, and the benchmark has a return even on dates without a price.
    """
    max_horizon = max(spec.horizons)
    benchmark_prices = prices.where(F.col("asset_symbol") == spec.benchmark)
    benchmark_returns = _with_calendar_returns(
        forward_fill_prices(benchmark_prices, days_after=max_horizon), spec
    )
    last_filled_date = benchmark_prices.agg(
        F.date_add(F.max("date"), max_horizon)
    ).scalar()
    asset_returns = _with_calendar_returns(prices, spec)
    joined = _subtract_benchmark_returns(
        asset_returns, benchmark_returns, spec, F.least("date", last_filled_date)
    )
    return joined.select("asset_symbol", "date", *spec.returns, *spec.relative_returns)


def compute_period_returns(
    prices: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute closes, returns and benchmark-relative returns by week, month, quarter and year.

    A period's return is null unless the immediately preceding period has a close.
    """
    period_structs = [
        F.when(
            ~F.trunc("next_date", grain).eqNullSafe(F.trunc("date", grain)),
            F.struct(
                F.lit(grain).alias("grain"),
                F.trunc("date", grain).alias("period_start"),
                F.trunc(F.date_sub(F.trunc("date", grain), 1), grain).alias(
                    "period_before"
                ),
            ),
        )
        for grain in GRAINS
    ]
    closes = (
        prices.withColumn("next_date", F.lead("date").over(asset_history_window()))
        .select(
            "asset_symbol",
            F.col("price").alias("close"),
            F.inline(F.array(*period_structs)),
        )
        .where(F.col("grain").isNotNull())
    )
    period_window = Window.partitionBy("asset_symbol", "grain").orderBy("period_start")
    is_consecutive = F.lag("period_start").over(period_window) == F.col("period_before")
    key_cols = ["asset_symbol", "grain", "period_start"]
    returns = closes.select(
        *key_cols,
        "close",
        F.when(is_consecutive, _trailing_return(1, "close", period_window)).alias(
            "period_return"
        ),
    )
    joined = with_benchmark_columns(
        returns,
        spec.benchmark,
        {"period_return": "_benchmark"},
        on=("grain", "period_start"),
    )
    relative_return = F.col("period_return") - F.col("_benchmark")
    return joined.select(*returns.columns, relative_return.alias("rel_return"))


def _trailing_return(lag_rows: int, price_col: str, window: WindowSpec) -> Column:
    return relative_change(price_col, F.lag(price_col, lag_rows).over(window))


def _subtract_benchmark_returns(
    asset_returns: DataFrame,
    benchmark_returns: DataFrame,
    spec: MetricSpec,
    join_date: Column,
    also: Sequence[str] = (),
) -> DataFrame:
    lookup = benchmark_returns.select("date", F.struct(*spec.returns, *also)).toDF(
        "_day", "_theirs"
    )
    relative_returns = {
        relative_col: nan_to_null(F.col(return_col) - F.col(f"_theirs.{return_col}"))
        for return_col, relative_col in zip(spec.returns, spec.relative_returns)
    }
    return join_calendar(
        asset_returns.withColumn("_day", join_date), lookup, "_day"
    ).withColumns(relative_returns)


def _with_calendar_returns(prices: DataFrame, spec: MetricSpec) -> DataFrame:
    asset_window = Window.partitionBy("asset_symbol").orderBy("_day")

    def price_as_of(days_back: int) -> Column:
        as_of_window = asset_window.rangeBetween(Window.unboundedPreceding, -days_back)
        return F.last("price").over(as_of_window)

    returns = {
        spec.return_column(n): relative_change("price", price_as_of(n))
        for n in spec.horizons
    }
    return (
        prices.withColumn("_day", F.unix_date("date")).withColumns(returns).drop("_day")
    )
