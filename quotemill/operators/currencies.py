"""Convert prices to the base currency through a single quote currency or a chain of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.config import BASE_CURRENCY
from quotemill.functions.windows import asset_history_window
from quotemill.operators.joins import filter_by_keys, lookup_join
from quotemill.operators.universe import get_configured_assets
from quotemill.sources.scratch import checkpoint, stage

RESOLVED = "resolved"
UNKNOWN = "unknown"
CYCLE = "cycle"


def prices_in_base_currency(
    prices: DataFrame, universe: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Convert each configured asset's prices using its quote currency's as-of exchange rate.

    The currency must itself be quoted in the base currency and have a price at most
    ``max_age_days`` old; otherwise the rate is null. Prices already in the base currency, usually
    the majority, skip the rate join.
    """
    assets = get_configured_assets(universe).select("asset_symbol", "currency")
    quoted = stage(prices.join(assets, "asset_symbol"))
    is_base_currency = F.col("currency") == BASE_CURRENCY
    base_prices = quoted.where(is_base_currency)
    foreign_prices = quoted.where(~is_base_currency)
    quote_currencies = (
        assets.where(~is_base_currency)
        .select(F.col("currency").alias("asset_symbol"))
        .distinct()
    )

    next_date = F.lead("date").over(asset_history_window())
    valid_until = F.least(F.date_sub(next_date, 1), F.date_add("date", max_age_days))
    fx_quotes = filter_by_keys(
        base_prices, quote_currencies, "asset_symbol"
    ).withColumn("until", valid_until)
    rates = fx_quotes.select(
        F.col("asset_symbol").alias("currency"),
        F.explode(F.sequence("date", "until")).alias("date"),
        F.col("price").alias("rate"),
    )
    foreign_with_rates = lookup_join(
        foreign_prices, stage(rates), ["currency", "date"], "left"
    )
    with_rates = base_prices.withColumn("rate", F.lit(1.0)).unionByName(
        foreign_with_rates
    )
    price_usd = (F.col("price") * F.col("rate")).alias("price_usd")
    return with_rates.select(
        "asset_symbol", "date", "currency", "price", "rate", price_usd
    )


def resolve_quote_chains(prices: DataFrame, universe: DataFrame) -> DataFrame:
    """Price every configured asset in the base currency by following quote currencies.

    ``status`` is ``resolved``, ``unknown`` if the chain reaches an unconfigured symbol, or ``cycle``.
    Uses pointer jumping: each iteration joins every unresolved chain to the chain starting at its
    endpoint, doubling its length, so n hops take log2(n) iterations. If no chain terminates in an
    iteration, the remaining ones must lead into cycles.
    """
    latest_prices = prices.groupBy("asset_symbol").agg(
        F.max_by("price", "date").alias("price")
    )
    is_base = F.col("asset_symbol") == BASE_CURRENCY
    initial_chains = (
        get_configured_assets(universe)
        .join(latest_prices, "asset_symbol", "left")
        .select(
            "asset_symbol",
            F.col("currency").alias("reached"),
            F.when(is_base | (F.col("currency") == BASE_CURRENCY), RESOLVED).alias(
                "status"
            ),
            F.when(is_base, 0).otherwise(1).cast("long").alias("hops"),
            F.when(is_base, 1.0).otherwise(F.col("price")).alias("value"),
        )
    )
    chains = checkpoint(initial_chains)
    previous_count = None
    while (pending_count := chains.where("status IS NULL").count()) not in (
        0,
        previous_count,
    ):
        chains = checkpoint(_extend_quote_chains(chains))
        previous_count = pending_count

    is_resolved = F.col("status") == RESOLVED
    return chains.select(
        "asset_symbol",
        F.coalesce("status", F.lit(CYCLE)).alias("status"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        F.when(is_resolved, F.col("value")).alias("usd_price"),
    )


def _extend_quote_chains(chains: DataFrame) -> DataFrame:
    successors = chains.select(
        F.col("asset_symbol").alias("reached"),
        F.struct("reached", "status", "hops", "value").alias("onward"),
    )
    joined = lookup_join(
        chains.where("status IS NULL"), successors, ["reached"], "left"
    )
    extended = joined.select(
        "asset_symbol",
        F.col("onward.reached").alias("reached"),
        F.when(F.col("onward").isNull(), UNKNOWN)
        .otherwise(F.col("onward.status"))
        .alias("status"),
        (F.col("hops") + F.col("onward.hops")).alias("hops"),
        (F.col("value") * F.col("onward.value")).alias("value"),
    )
    return chains.where("status IS NOT NULL").unionByName(extended)
