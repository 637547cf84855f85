"""Intraday tick operators.

One asset may account for a third of all ticks, so to avoid skew no window is partitioned by asset
alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.config import BENCHMARK, DEFAULT_SPEC, MetricSpec
from quotemill.functions.dates import (
    HOUR_MS,
    MINUTE_MS,
    epoch_ms,
    is_valid_timestamp,
    time_bucket,
    utc_date,
)
from quotemill.functions.numbers import is_finite, is_positive, relative_change
from quotemill.functions.windows import expanding_window
from quotemill.operators.joins import lookup_join
from quotemill.schemas import DOUBLE, LONG, struct

TICK_SCHEMA = struct(timestamp_ms=LONG, tick_seq=LONG, price=DOUBLE)
DELAY_ACCURACY = 10_000


def is_valid_tick() -> Column:
    return (
        F.isnotnull("asset_symbol") & F.isnotnull("timestamp_ms") & is_positive("price")
    )


def is_dated_tick() -> Column:
    """Check that a tick is valid and has a valid date, as daily and hourly results require."""
    return is_valid_tick() & is_valid_timestamp("timestamp_ms")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that have an asset, a timestamp and a valid price, and drop exact duplicates."""
    return ticks.where(is_valid_tick()).distinct()


def tick_struct() -> Column:
    """Pack a tick into a struct that sorts by timestamp, then by arrival order."""
    return F.struct(*TICK_SCHEMA.names)


def tick_date() -> Column:
    return utc_date("timestamp_ms").alias("date")


def get_last_arrival_per_day(ticks: DataFrame) -> DataFrame:
    """Return the last tick received per asset and UTC day, keeping zero and negative prices."""
    has_valid_key = F.isnotnull("asset_symbol") & is_valid_timestamp("timestamp_ms")
    usable_ticks = ticks.where(has_valid_key & is_finite("price"))
    deduplicated = usable_ticks.select(
        "asset_symbol", tick_date(), "tick_seq", "price"
    ).distinct()
    return deduplicated.groupBy("asset_symbol", "date").agg(
        F.max("tick_seq").alias("tick_seq"),
        F.max_by("price", "tick_seq").alias("price"),
        F.count("*").alias("ticks"),
    )


def reconcile_closes(
    ticks: DataFrame, prices: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Reconcile each day's last tick with the daily price.

    ``status`` is ``match``, ``mismatch`` or ``no_daily``. Prices dated before the first tick are
    filtered out at scan time.
    """
    tick_closes = (
        ticks.where(is_dated_tick())
        .groupBy("asset_symbol", tick_date())
        .agg(F.max(tick_struct())["price"].alias("tick_close"))
    )
    first_tick_date = ticks.agg(F.min(tick_date())).scalar()
    recent_prices = prices.where(F.col("date") >= first_tick_date)
    daily_prices = recent_prices.select(
        "asset_symbol", "date", F.col("price").alias("daily_price")
    )
    difference = relative_change("tick_close", "daily_price")
    status = (
        F.when(F.col("daily_price").isNull(), "no_daily")
        .when(F.abs(difference) > tolerance, "mismatch")
        .otherwise("match")
    )
    joined = tick_closes.join(daily_prices, ["asset_symbol", "date"], "left")
    return joined.withColumns({"difference": difference, "status": status})


def compute_realised_volatility(
    ticks: DataFrame, bucket_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute realised volatility per asset and UTC day from the closes of non-empty time buckets."""
    closes = (
        ticks.where(is_dated_tick())
        .groupBy(
            "asset_symbol",
            tick_date(),
            time_bucket("timestamp_ms", bucket_ms).alias("slot"),
        )
        .agg(F.max(tick_struct())["price"].alias("close"))
    )
    day_window = Window.partitionBy("asset_symbol", "date").orderBy("slot")
    log_returns = closes.withColumn(
        "move", F.log(F.col("close") / F.lag("close").over(day_window))
    )
    return log_returns.groupBy("asset_symbol", "date").agg(
        F.count("*").alias("slots"),
        F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("realised_vol"),
    )


def compute_arrival_delays(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the exact maximum and approximate percentiles of tick arrival delay per asset."""
    delay = F.try_subtract(epoch_ms("received_at"), "timestamp_ms").alias("delay")
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], DELAY_ACCURACY
    )
    delay_stats = (
        clean_ticks(ticks)
        .select("asset_symbol", delay)
        .groupBy("asset_symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.max("delay").alias("max_delay_ms"),
            quantiles.alias("at"),
        )
    )
    percentile_cols = [
        F.col("at")[i].cast("double").alias(f"p{p}_ms")
        for i, p in enumerate(percentiles)
    ]
    return delay_stats.select("asset_symbol", "ticks", "max_delay_ms", *percentile_cols)


def ticks_in_benchmark_units(
    ticks: DataFrame, spec: MetricSpec = DEFAULT_SPEC, max_age_ms: int = HOUR_MS
) -> DataFrame:
    """Divide each tick's price by the benchmark's as-of price, if at most ``max_age_ms`` old."""
    valid_ticks = ticks.where(is_valid_tick()).select(
        "tick_seq", "asset_symbol", "timestamp_ms", "price"
    )
    benchmark_quotes = get_benchmark_quotes_as_of(
        valid_ticks, spec.benchmark, max_age_ms
    )
    asset_ticks = valid_ticks.where(F.col("asset_symbol") != spec.benchmark).distinct()
    return lookup_join(
        asset_ticks, benchmark_quotes, ["timestamp_ms"], "left", spread_by="tick_seq"
    ).select(
        "tick_seq",
        "asset_symbol",
        F.col("quote.tick_seq").alias(f"{spec.tag}_tick_seq"),
        F.col("quote.price").alias(f"{spec.tag}_price"),
        (F.col("price") / F.col("quote.price")).alias(f"price_in_{spec.tag}"),
    )


def get_benchmark_quotes_as_of(
    ticks: DataFrame, benchmark: str = BENCHMARK, max_age_ms: int = HOUR_MS
) -> DataFrame:
    """Return the latest benchmark quote as of each distinct tick timestamp.

    Timestamps are grouped into buckets of ``max_age_ms``, which limits each window partition to
    that many rows. Each bucket is seeded with the previous bucket's last quote, as any older quote
    has expired.
    """
    benchmark_seq = F.when(F.col("asset_symbol") == benchmark, F.col("tick_seq"))
    by_timestamp = ticks.groupBy("timestamp_ms").agg(
        F.max(benchmark_seq).alias("tick_seq"),
        F.max_by("price", benchmark_seq).alias("price"),
    )
    quote = tick_struct()
    bucket = time_bucket("timestamp_ms", max_age_ms)
    timeline = by_timestamp.select(
        bucket.alias("slot"),
        "timestamp_ms",
        F.when(F.isnotnull("tick_seq"), quote).alias("quote"),
    )
    seed_quotes = (
        ticks.where(F.col("asset_symbol") == benchmark)
        .groupBy((bucket + 1).alias("slot"))
        .agg(F.max(quote).alias("quote"))
    )
    bucket_window = expanding_window(
        Window.partitionBy("slot").orderBy(F.asc_nulls_first("timestamp_ms"))
    )
    forward_filled = timeline.unionByName(seed_quotes, allowMissingColumns=True).select(
        "timestamp_ms",
        F.last("quote", ignorenulls=True).over(bucket_window).alias("quote"),
    )
    return forward_filled.where(
        F.col("timestamp_ms") - F.col("quote.timestamp_ms") <= max_age_ms
    )
