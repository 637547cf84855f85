"""Shared input readers and scratch storage for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.config import DateRange, Storage
from quotemill.operators.cleaning import clean_prices, repartition_by_asset
from quotemill.sources.scratch import new_scratch_path
from quotemill.sources.tables import read_table

# Fixed as-of date for the queries, and the default date range ending on it.
TODAY = date(2025, 3, 14)
RANGE_DAYS = 364
DEFAULT_RANGE = DateRange.trailing(RANGE_DAYS, TODAY)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_prices")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all raw prices."""
    raw = repartition_by_asset(read_raw(spark, data_dir))
    return clean_prices(raw).select("date", "asset_symbol", "price")


def get_date_range(df: DataFrame) -> DateRange:
    """Return the range from min to max ``date``, defaulting to ``TODAY`` if there are no dates."""
    min_date, max_date = df.agg(F.min("date"), F.max("date")).first()
    return DateRange(min_date or TODAY, max_date or TODAY)


def create_storage(spark: SparkSession, purpose: str) -> Storage:
    return Storage.under(new_scratch_path(spark, purpose))
