"""Queries that replay a full table through a streaming job, with stops and restarts."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.scratch import new_scratch_path
from quotemill.sources.tables import read_table
from quotemill.streaming.alerts import PriceJumpAlerts
from quotemill.streaming.candles import HourlyCandles, HourlyRelativeReturns
from quotemill.streaming.closes import DailyCloses
from quotemill.streaming.prices import LatestMetrics, PayloadPrices
from quotemill.streaming.quality import QualityCounters
from quotemill.streaming.runner import StreamJob
from quotemill.streaming.sessions import FeedSessions


def stream_payloads_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed price table built from the stream of feed payloads."""
    return _replay(PayloadPrices, read_table(spark, data_dir, "feed_payloads"))


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest price, returns and volatility from the price stream."""
    return _replay(LatestMetrics, read_table(spark, data_dir, "raw_prices"))


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming data quality counts for each load run."""
    return _replay(QualityCounters, read_table(spark, data_dir, "raw_prices"))


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes as of one hour after midnight, flagging those that need a backfill."""
    return _replay(DailyCloses, read_table(spark, data_dir, "price_ticks"))


def stream_hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly open, high, low and close (OHLC) prices."""
    return _replay(HourlyCandles, read_table(spark, data_dir, "price_ticks"))


def stream_hourly_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's hourly return with the benchmark's."""
    return _replay(HourlyRelativeReturns, read_table(spark, data_dir, "price_ticks"))


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each tick that changes its asset's price by more than 5%."""
    return _replay(PriceJumpAlerts, read_table(spark, data_dir, "price_ticks"))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each asset's ticks. Gaps between sessions are feed outages."""
    return _replay(FeedSessions, read_table(spark, data_dir, "price_ticks"))


def _replay(job: type[StreamJob], source_df: DataFrame) -> DataFrame:
    spark = source_df.sparkSession
    return job(spark, new_scratch_path(spark, "stream")).replay(source_df)
