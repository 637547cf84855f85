"""Apply stock splits and dividends to unadjusted prices.

Notices and prices are each deduplicated by asset and date, then unioned into one timeline per
asset. This avoids a range join and prevents skew from assets that have a notice every day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.config import BENCHMARK
from quotemill.functions.numbers import is_positive, relative_change
from quotemill.functions.windows import asset_history_window, before, expanding_window
from quotemill.operators.cleaning import deduplicate_by_key
from quotemill.operators.returns import with_benchmark_columns
from quotemill.operators.scenarios import HOLDING_AMOUNT


def effective_actions(notices: DataFrame) -> DataFrame:
    """Return ``ratio`` and ``dividend`` from the latest notice for each asset and ``date``.

    Values that are not finite and positive default to a no-op, so an invalid notice cancels an
    earlier one.
    """

    def positive_or_default(name: str, default: float) -> Column:
        return F.when(is_positive(name), F.col(name)).otherwise(default)

    return deduplicate_by_key(notices, ["asset_symbol", "ex_date"], "action_id").select(
        "asset_symbol",
        F.col("ex_date").alias("date"),
        positive_or_default("split_ratio", 1.0).alias("ratio"),
        positive_or_default("cash_dividend", 0.0).alias("dividend"),
    )


def split_adjusted_prices(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust prices to the units of each asset's latest price so splits do not affect returns."""
    desc_window = Window.partitionBy("asset_symbol").orderBy(
        F.desc("date"), F.desc("is_price")
    )
    has_taken_effect = F.count("price").over(expanding_window(desc_window)) > 0
    split_factor = F.product("ratio").over(expanding_window(desc_window))
    adjusted_return = relative_change(
        "adjusted_price", F.lead("adjusted_price").over(desc_window)
    )
    return (
        _build_timeline(prices, actions)
        .withColumn("ratio", F.when(has_taken_effect, F.col("ratio")))
        .select(
            "asset_symbol",
            "date",
            "is_price",
            "price",
            split_factor.alias("split_factor"),
        )
        .where("is_price")
        .withColumn("adjusted_price", F.try_divide("price", "split_factor"))
        .withColumn("adjusted_return", adjusted_return)
        .drop("is_price")
    )


def total_returns(
    prices: DataFrame,
    actions: DataFrame,
    amount: float = HOLDING_AMOUNT,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute total returns on ``amount`` invested at each asset's first price, reinvesting dividends.

    Each action applies its split before its dividend. Cash is reinvested at the next price, so
    dividends paid between the same two prices do not compound.
    """
    timeline_window = _timeline_window()
    prices_with_actions = (
        _with_price_steps(prices, _merge_actions_between_prices(prices, actions))
        .withColumn("held", F.lag("ratio", 1, 1.0).over(timeline_window))
        .withColumn("paid", F.lag("dividend", 1, 0.0).over(timeline_window))
        .where("is_price")
    )
    asset_window = asset_history_window()
    price = F.col("price")
    dividend = F.col("paid")
    growth = F.when(F.col("step") == 0, amount / price).otherwise(
        F.col("held") + dividend / price
    )
    value = F.col("units") * price
    holdings = prices_with_actions.withColumn(
        "units", F.product(growth).over(expanding_window(asset_window))
    ).select(
        "asset_symbol",
        "date",
        price,
        F.zeroifnull(F.lag("units").over(asset_window) * dividend).alias(
            "dividend_cash"
        ),
        "units",
        value.alias("value"),
        relative_change(value, F.lag(value).over(asset_window)).alias("total_return"),
    )
    with_benchmark = with_benchmark_columns(
        holdings, benchmark, {"total_return": "theirs"}
    )
    relative_return = F.col("total_return") - F.col("theirs")
    return with_benchmark.select(
        *holdings.columns, relative_return.alias("rel_total_return")
    )


def _merge_actions_between_prices(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Merge the actions between consecutive prices into one row.

    ``dividend`` is per unit held before the first action. Only action rows are sorted by gap; each
    price can then read its merged action from the preceding row.
    """
    gap_window = expanding_window(
        Window.partitionBy("asset_symbol", "step").orderBy("date")
    )
    action_rows = _with_price_steps(prices, actions).where("NOT is_price")
    with_cumulative_ratio = action_rows.withColumn(
        "held", F.product("ratio").over(gap_window)
    )
    merged = with_cumulative_ratio.groupBy("asset_symbol", "step").agg(
        F.max("date").alias("date"),
        F.max_by("held", "date").alias("ratio"),
        F.sum(F.col("held") * F.col("dividend")).alias("dividend"),
    )
    return merged.drop("step")


def _with_price_steps(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Build the timeline and add ``step``, the number of prices preceding each row."""
    step = F.count(F.when(F.col("is_price"), 1)).over(before(_timeline_window()))
    return _build_timeline(prices, actions).withColumn("step", step)


def _timeline_window() -> WindowSpec:
    return Window.partitionBy("asset_symbol").orderBy("date", "is_price")


def _build_timeline(prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Union actions with prices, treated as no-op actions. A price sorts after that day's action."""
    quotes = prices.select("asset_symbol", "date", "price").withColumns(
        {"ratio": F.lit(1.0), "dividend": F.lit(0.0)}
    )
    timeline = quotes.unionByName(actions, allowMissingColumns=True)
    return timeline.withColumn("is_price", F.isnotnull("price"))
