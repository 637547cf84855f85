"""The configured asset universe and its mapping to provider symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.config import BASE_CURRENCY
from quotemill.operators.ingest import OK
from quotemill.operators.joins import lookup_join
from quotemill.sources.feeds import BARS, SYNTHETIC, TICKS

CURRENCY_PAIR_PREFIX = "C:"
REQUEST_KEY = ["feed", "provider_symbol"]


def get_configured_assets(universe: DataFrame) -> DataFrame:
    """Return one row per symbol with the ``kind`` and ``currency`` of its first entry.

    A null currency defaults to the base currency.
    """
    currency = F.coalesce(F.min_by("currency", "entry_id"), F.lit(BASE_CURRENCY))
    return universe.groupBy("asset_symbol").agg(
        F.min_by("kind", "entry_id").alias("kind"), currency.alias("currency")
    )


def resolve_provider_symbols(universe: DataFrame) -> DataFrame:
    """Map each universe entry to its feed and provider symbol."""
    symbol = F.col("asset_symbol")
    kind = F.col("kind")
    provider_id = F.col("provider_id")
    is_base = symbol == BASE_CURRENCY
    fx_pair = F.when(
        provider_id.startswith(CURRENCY_PAIR_PREFIX), provider_id
    ).otherwise(F.concat(F.lit(CURRENCY_PAIR_PREFIX), provider_id))
    feed = F.when(is_base, SYNTHETIC).when(kind == "crypto", TICKS).otherwise(BARS)
    provider_symbol = (
        F.when(kind == "crypto", provider_id)
        .when(kind == "fx", fx_pair)
        .otherwise(symbol)
    )
    return universe.select(
        "entry_id",
        symbol,
        feed.alias("feed"),
        F.when(~is_base, provider_symbol).alias("provider_symbol"),
    )


def count_responses(universe: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each entry's feed, provider symbol and landed response count, regardless of status."""
    counts = payloads.groupBy(REQUEST_KEY).count()
    with_counts = lookup_join(
        resolve_provider_symbols(universe), counts, REQUEST_KEY, "left", "entry_id"
    )
    return with_counts.select(
        "entry_id",
        "asset_symbol",
        *REQUEST_KEY,
        F.zeroifnull("count").alias("responses")
    )


def find_requests_to_retry(
    universe: DataFrame, validated_responses: DataFrame
) -> DataFrame:
    """Return the configured requests whose latest response is missing or not ``ok``.

    ``reason`` is that response's status, or ``never_landed``. ``last_good_at`` is the fetch time of
    the latest ``ok`` response, which determines how far back the retry must fetch.
    """
    requests = (
        resolve_provider_symbols(universe).select(REQUEST_KEY).dropna().distinct()
    )
    latest_status = validated_responses.groupBy(REQUEST_KEY).agg(
        F.max_by("status", "payload_seq").alias("reason"),
        F.max(F.when(F.col("status") == OK, F.col("fetched_at"))).alias("last_good_at"),
    )
    with_status = requests.join(latest_status, REQUEST_KEY, "left").fillna(
        {"reason": "never_landed"}
    )
    return with_status.where(F.col("reason") != OK)


def with_asset_symbol(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Add ``asset_symbol``, with one row per response and matching asset; null if unmatched."""
    requests = (
        resolve_provider_symbols(universe)
        .select(*REQUEST_KEY, "asset_symbol")
        .distinct()
    )
    return lookup_join(payloads, requests, REQUEST_KEY, "left", spread_by="payload_seq")
