"""Queries on the data quality, revision history and coverage of raw prices."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numbers import nan_to_null
from quotemill.operators import calendars, cleaning, coverage, quality, revisions
from quotemill.plans import reporting
from quotemill.queries.inputs import DEFAULT_RANGE, read_prices, read_raw
from quotemill.sources.scratch import new_scratch_path
from quotemill.sources.tables import read_table

PRICE_TABLES = ("raw_prices", "price_ticks", "stored_prices")
ROW_COLUMNS = ("date", "asset_symbol", "price", "source", "seq")
KNOWN_AT = date(2024, 7, 1)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data quality report: nulls, duplicates and non-positive prices before cleaning."""
    report = quality.build_quality_report(read_raw(spark, data_dir))
    return reporting.write_quality_report(report, new_scratch_path(spark, "reports"))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gap report of calendar days with no raw row for each asset."""
    return reporting.write_gap_report(
        read_raw(spark, data_dir), new_scratch_path(spark, "reports")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw, tick and stored price tables."""
    counts = [
        quality.count_nulls(read_table(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in PRICE_TABLES
    ]
    return reduce(DataFrame.union, counts)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with a duplicate (asset, date) key, ordered by date and symbol."""
    return quality.duplicate_rows(_read_raw_rows(spark, data_dir))


def non_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with price <= 0, flagging those that leave a gap after cleaning."""
    non_positive_df = quality.non_positive_prices(read_raw(spark, data_dir))
    return non_positive_df.select(
        "seq", "date", "asset_symbol", "price", "source", "loses_day"
    )


def last_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest raw row per asset and date, without validating prices."""
    return cleaning.deduplicate_by_key(_read_raw_rows(spark, data_dir))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest raw row per asset and date, then drop invalid prices."""
    return cleaning.clean_prices(read_raw(spark, data_dir).select(*ROW_COLUMNS))


def trailing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned prices within the default date range."""
    return read_prices(spark, data_dir).where(DEFAULT_RANGE.contains())


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-day spikes and runs of unchanged quotes in the cleaned prices."""
    return quality.find_suspect_prices(read_prices(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision that a re-run or backfill made to a previously ingested price."""
    return revisions.price_revisions(read_raw(spark, data_dir))


def prices_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time cleaned prices as of mid-2024 alongside their current values."""
    runs = read_table(spark, data_dir, "load_runs")
    return revisions.prices_as_known_at(read_raw(spark, data_dir), runs, KNOWN_AT)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days that have no price and need backfilling."""
    return calendars.missing_trading_days(*_read_prices_and_calendars(spark, data_dir))


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configured assets with stale prices or no prices at all."""
    return calendars.find_stale_assets(*_read_prices_and_calendars(spark, data_dir))


def run_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's date range with its price and asset coverage."""
    ranges = coverage.resolve_run_ranges(read_table(spark, data_dir, "load_runs"))
    return coverage.range_coverage(ranges, read_prices(spark, data_dir))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assets in the raw data per day and over the trailing 30 and 365 days."""
    return coverage.estimate_active_assets(read_raw(spark, data_dir))


def _read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_raw(spark, data_dir)
        .select(*ROW_COLUMNS)
        .withColumn("price", nan_to_null("price"))
    )


def _read_prices_and_calendars(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    tables = [
        read_table(spark, data_dir, name)
        for name in ("asset_universe", "trading_calendar")
    ]
    return [read_prices(spark, data_dir), *tables]
