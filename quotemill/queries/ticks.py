"""Queries on the intraday ticks."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import ticks
from quotemill.queries.inputs import read_prices
from quotemill.sources.tables import read_table


def daily_last_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last tick to arrive for each asset and UTC day."""
    return ticks.get_last_arrival_per_day(read_table(spark, data_dir, "price_ticks"))


def reconcile_ticks_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily prices with the closes derived from ticks."""
    ticks_df = read_table(spark, data_dir, "price_ticks")
    return ticks.reconcile_closes(ticks_df, read_prices(spark, data_dir))


def ticks_in_benchmark_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick to benchmark units, using the benchmark price as of its timestamp."""
    return ticks.ticks_in_benchmark_units(read_table(spark, data_dir, "price_ticks"))


def realised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility per asset and day from five-minute closes."""
    return ticks.compute_realised_volatility(read_table(spark, data_dir, "price_ticks"))


def approx_tick_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick arrival delays per asset, to help choose the daily close's grace period."""
    return ticks.compute_arrival_delays(read_table(spark, data_dir, "price_ticks"))
