"""Queries on the landed feed responses."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import ingest, universe
from quotemill.plans import landing
from quotemill.queries.inputs import (
    DEFAULT_RANGE,
    get_date_range,
    create_storage,
    read_raw,
)
from quotemill.sources.files import write_snapshot
from quotemill.sources.tables import read_table


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation status and write rejected responses to quarantine."""
    payloads = read_table(spark, data_dir, "feed_payloads")
    return landing.screen_responses(payloads, create_storage(spark, "screening"))


def strict_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether strict mode would load each run, with the supporting counts."""
    return ingest.run_verdicts(_read_validated_responses(spark, data_dir))


def map_provider_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured asset's feed, provider symbol and landed response count."""
    return universe.count_responses(
        read_table(spark, data_dir, "asset_universe"),
        read_table(spark, data_dir, "feed_payloads"),
    )


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured requests to retry, whose latest response is missing or invalid."""
    asset_universe = read_table(spark, data_dir, "asset_universe")
    return universe.find_requests_to_retry(
        asset_universe, _read_validated_responses(spark, data_dir)
    )


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price row per daily bar that has a numeric close."""
    bars = ingest.bar_prices(_read_validated_responses(spark, data_dir))
    return bars.select("payload_seq", "pos", "provider_symbol", "date", "price")


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last price per UTC day in each tick response."""
    daily_prices = ingest.tick_prices(
        _read_validated_responses(spark, data_dir).drop(
            "http_status", "run_id", "fetched_at"
        )
    )
    return daily_prices.select(
        "payload_seq", "date", "provider_symbol", "price", "pairs"
    )


def ingest_close_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every bar's close price and timestamp, keeping null closes."""
    payloads = read_table(spark, data_dir, "feed_payloads")
    return landing.extract_closes(payloads, create_storage(spark, "closes"))


def land_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the raw price snapshot of both feeds and the constant base currency."""
    return landing.land_raw_prices(
        read_table(spark, data_dir, "feed_payloads"),
        read_table(spark, data_dir, "asset_universe"),
        DEFAULT_RANGE,
        create_storage(spark, "landing"),
    )


def constant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a base currency price of 1.0 for every day in the raw data's date range."""
    return ingest.constant_series(spark, get_date_range(read_raw(spark, data_dir)))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw price snapshot as a single lazy plan, without writing it."""
    responses = universe.with_asset_symbol(
        read_table(spark, data_dir, "feed_payloads"),
        read_table(spark, data_dir, "asset_universe"),
    )
    matched = responses.where("asset_symbol IS NOT NULL")
    return ingest.union_sources(ingest.judge_responses(matched), DEFAULT_RANGE)


def parquet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw rows to one snapshot named after their date range and read it back."""
    raw = read_raw(spark, data_dir)
    raw_dir = create_storage(spark, "snapshot").raw_dir
    return write_snapshot(raw, raw_dir, "raw_prices", get_date_range(raw))


def _read_validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.judge_responses(read_table(spark, data_dir, "feed_payloads"))
