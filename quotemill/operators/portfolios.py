"""Valuation of investment plans, each with its own asset, amount and date range.

To avoid a row-level join between plans and prices, each asset's price history is collected into a
nested array (months of daily prices) and joined to its plans once. A price lookup then scans the
months and the days of a single month. The join is salted to handle skew, since a third of all plans
may buy the benchmark.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.config import BENCHMARK
from quotemill.functions.numbers import (
    array_sum,
    is_finite,
    is_positive,
    relative_change,
)
from quotemill.functions.windows import expanding_window
from quotemill.operators.joins import join_calendar, lookup_join
from quotemill.operators.metrics import latest_date
from quotemill.operators.returns import forward_fill_prices
from quotemill.operators.scenarios import YEAR_DAYS

LUMP, MONTHLY = "lump", "monthly"

PLANS_PER_SALT = 1_000
MAX_NEWTON_STEPS = 60
RATE_TOLERANCE = 1e-13


def value_lump_sum_plans(plans: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the final value of each ``lump`` plan.

    A plan buys at the first price on or after its start date and sells at the last price on or
    before its end date. The lookups are independent, so a date range that falls within a price gap
    has a buy date after its sell date and still gets a value.
    """
    final_value = F.col("amount") * F.col("sell.price") / F.col("buy.price")
    return _with_trades(plans.where(F.col("style") == LUMP), prices).select(
        "plan_id",
        F.col("buy.date").alias("buy_date"),
        F.col("buy.price").alias("buy_price"),
        F.col("sell.date").alias("sell_date"),
        F.col("sell.price").alias("sell_price"),
        F.when(is_finite("amount"), final_value).alias("final_value"),
    )


def value_monthly_plans(plans: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each ``monthly`` plan with a valid amount at the last price in its date range."""
    month_count = F.zeroifnull(F.array_size("purchases")).cast("long")
    return _with_monthly_plan_values(plans, prices).select(
        "plan_id",
        month_count.alias("months"),
        (F.col("amount") * month_count).alias("invested"),
        "units",
        "final_value",
    )


def compute_money_weighted_returns(plans: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the money-weighted return of each monthly plan.

    This is the continuously compounded annual rate at which the purchases grow to the final value.
    A purchase on the valuation date adds equally to both sides of that equation and is excluded.
    """
    sell = F.col("sell")
    prior_purchases = F.filter("purchases", lambda buy: buy["date"] < sell["date"])
    years_held = F.transform(
        "earlier", lambda buy: F.datediff(sell["date"], buy["date"]) / YEAR_DAYS
    )
    growth = array_sum(F.transform("earlier", lambda buy: sell["price"] / buy["price"]))
    solver_inputs = (
        _with_monthly_plan_values(plans, prices)
        .select(
            "plan_id",
            "sell",
            "final_value",
            _explode_once_if_not_empty(prior_purchases).alias("earlier"),
        )
        .withColumns({"years": years_held, "log_growth": F.log(growth)})
    )
    rate = _solve_rate(F.col("years"), F.col("log_growth"))
    return solver_inputs.select(
        "plan_id",
        sell["date"].alias("value_date"),
        "final_value",
        rate.alias("annual_log_rate"),
    )


def compare_plans_to_benchmark(
    plans: DataFrame, prices: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compare each plan with investing the same amounts in the benchmark on the same dates.

    Plans without purchases are excluded. The benchmark trades at its latest price as of each date.
    ``benchmark_value`` is null if the plan's first purchase predates the benchmark's first price.
    """
    benchmark_prices = prices.where(F.col("asset_symbol") == benchmark)
    benchmark_quotes = forward_fill_prices(benchmark_prices).select("date", "price")
    purchases = (
        _with_purchases(plans.where(is_positive("amount")), prices)
        .select(
            "plan_id",
            "amount",
            "sell",
            _explode_once_if_not_empty(F.col("purchases")).alias("purchases"),
        )
        .withColumn("buy", F.explode("purchases"))
    )
    for side in ("buy", "sell"):
        with_join_key = purchases.withColumn(
            "day", F.least(f"{side}.date", latest_date(benchmark_prices))
        )
        purchases = join_calendar(
            with_join_key, benchmark_quotes.toDF("day", f"{side}_quote"), "day"
        )

    amount = F.col("amount")
    benchmark_value = F.sum(amount * F.col("sell_quote") / F.col("buy_quote"))
    plan_values = purchases.groupBy("plan_id").agg(
        F.sum(amount).alias("invested"),
        F.sum(amount * F.col("sell.price") / F.col("buy.price")).alias("final_value"),
        F.when(F.every(F.isnotnull("buy_quote")), benchmark_value).alias(
            "benchmark_value"
        ),
    )
    return plan_values.withColumn(
        "lead", relative_change("final_value", "benchmark_value")
    )


def value_portfolios_at_month_end(plans: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each portfolio's total invested and market value per month since its first purchase.

    Units are never sold and are valued at the asset's latest price, even if it is stale. Plans are
    valued independently, so even a large portfolio only requires a sum.
    """
    valid_plans = plans.where(F.col("portfolio_id").isNotNull() & is_positive("amount"))
    closes = F.filter(
        F.transform("history", _last_element),
        lambda day: day["date"] >= F.col("buy.date"),
    )
    # The arrays align: both have one entry per month with prices, starting at the first purchase.
    by_month = F.arrays_zip(closes.alias("close"), F.col("purchases").alias("purchase"))
    plan_months = _with_purchases(valid_plans, prices).select(
        "plan_id", "portfolio_id", "amount", F.inline(by_month)
    )

    plan_window = Window.partitionBy("plan_id").orderBy("month")
    contribution = F.when(F.isnotnull("purchase"), F.col("amount"))
    positions = plan_months.withColumn(
        "month", F.trunc("close.date", "month")
    ).withColumns(
        {
            "invested": F.sum(contribution).over(expanding_window(plan_window)),
            "units": F.sum(contribution / F.col("purchase.price")).over(
                expanding_window(plan_window)
            ),
            "next_month": F.lead("month").over(plan_window),
        }
    )

    held_until = F.coalesce(
        F.add_months("next_month", -1), F.trunc(latest_date(prices), "month")
    )
    months = F.sequence("month", "held_until", F.expr("INTERVAL 1 MONTH"))
    monthly_positions = positions.withColumn("held_until", held_until).withColumn(
        "month", F.explode(months)
    )
    return monthly_positions.groupBy("portfolio_id", "month").agg(
        F.sum("invested").alias("invested"),
        F.sum(F.col("units") * F.col("close.price")).alias("market_value"),
    )


def _build_price_histories(prices: DataFrame) -> DataFrame:
    daily_prices = F.sort_array(F.collect_list(F.struct("date", "price")))
    by_asset = prices.repartition("asset_symbol")
    by_month = by_asset.groupBy("asset_symbol", F.trunc("date", "month")).agg(
        daily_prices.alias("days")
    )
    return by_month.groupBy("asset_symbol").agg(
        F.sort_array(F.collect_list("days")).alias("history")
    )


def _with_trades(plans: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``buy`` (first price on or after the start) and ``sell`` (last on or before the end)."""
    start = F.coalesce("start_date", F.lit(date.min.isoformat()).cast("date"))
    end = F.coalesce("end_date", F.lit(date.max.isoformat()).cast("date"))
    first_month = _first_element(
        F.filter("history", lambda days: _last_element(days)["date"] >= start)
    )
    last_month = _last_element(
        F.filter("history", lambda days: _first_element(days)["date"] <= end)
    )
    plan_assets = plans.select("asset_symbol").distinct()
    histories = _build_price_histories(
        prices.join(plan_assets, "asset_symbol", "left_semi")
    )
    with_history = lookup_join(
        plans, histories, ["asset_symbol"], "left", "plan_id", PLANS_PER_SALT
    )
    return with_history.withColumns(
        {
            "buy": _first_element(
                F.filter(first_month, lambda day: day["date"] >= start)
            ),
            "sell": _last_element(F.filter(last_month, lambda day: day["date"] <= end)),
        }
    )


def _with_purchases(plans: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``purchases``, an array of purchase dates and prices, or null if there are none."""
    buy, sell = F.col("buy"), F.col("sell")
    later_purchases = F.filter(
        F.transform("history", _first_element),
        lambda day: (day["date"] > buy["date"]) & (day["date"] <= sell["date"]),
    )
    purchases = F.when(F.col("style") == LUMP, F.array(buy)).when(
        F.col("style") == MONTHLY, F.concat(F.array(buy), later_purchases)
    )
    has_prices = buy["date"] <= sell["date"]
    return _with_trades(plans, prices).withColumn(
        "purchases", F.when(has_prices, purchases)
    )


def _with_monthly_plan_values(plans: DataFrame, prices: DataFrame) -> DataFrame:
    monthly_plans = plans.where((F.col("style") == MONTHLY) & is_positive("amount"))
    units = array_sum(
        F.transform("purchases", lambda buy: F.col("amount") / buy["price"])
    )
    with_units = _with_purchases(monthly_plans, prices).withColumn("units", units)
    return with_units.withColumn("final_value", F.col("units") * F.col("sell.price"))


def _solve_rate(years: Column, log_growth: Column) -> Column:
    """Solve ``log(sum(exp(g * years))) = log_growth`` for the rate ``g`` using Newton's method.

    The left side is convex and increasing in ``g``, so the iteration converges monotonically from
    any initial value above the root. It starts at the rate where the largest term alone equals the
    target sum, which prevents overflow.
    """
    initial_rate = log_growth / F.when(log_growth >= 0, F.array_max(years)).otherwise(
        F.array_min(years)
    )

    def make_state(rate: Column, step: Column) -> Column:
        return F.struct(rate.alias("rate"), step.alias("step"))

    def update_state(state: Column, _: Column) -> Column:
        def add_term(acc: Column, t: Column) -> Column:
            term = F.exp(state["rate"] * t - log_growth)
            return F.array(acc[0] + term, acc[1] + term * t)

        def apply_newton_step(sums: Column) -> Column:
            step = F.try_divide(F.log(sums[0]) * sums[0], sums[1])
            return make_state(state["rate"] - step, step)

        has_converged = state["step"] <= RATE_TOLERANCE
        next_state = F.aggregate(years, F.lit([0.0, 0.0]), add_term, apply_newton_step)
        return F.when(has_converged, state).otherwise(next_state)

    iterations = F.sequence(F.lit(1), F.lit(MAX_NEWTON_STEPS))
    return F.aggregate(
        iterations,
        make_state(initial_rate, F.lit(1.0)),
        update_state,
        lambda state: state["rate"],
    )


def _explode_once_if_not_empty(values: Column) -> Column:
    """Emit the array as one row, or no row if it is empty. A filter would evaluate it twice."""
    return F.explode(F.filter(F.array(values), lambda arr: F.array_size(arr) > 0))


def _first_element(values: Column) -> Column:
    return F.get(values, 0)


def _last_element(values: Column) -> Column:
    return F.try_element_at(values, F.lit(-1))
