"""Market coverage metrics for runs and feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import parse_iso_date
from quotemill.functions.numbers import clamp, is_positive
from quotemill.functions.windows import asset_history_window, expanding_window

DEFAULT_RUN_DAYS = 365

# 2 ** 14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def resolve_run_ranges(runs: DataFrame) -> DataFrame:
    """Resolve each run's date range: ``explicit`` if both arguments are set, else ``trailing``.

    A single argument is ignored. If both are set and either is not a date, the run is ``invalid``.
    """
    start = parse_iso_date("start_arg")
    end = parse_iso_date("end_arg")
    is_trailing = ~((F.col("start_arg") != "") & (F.col("end_arg") != "")).eqNullSafe(
        True
    )
    is_explicit = start.isNotNull() & end.isNotNull()
    run_date = F.col("started_at").cast("date")
    trailing_start = F.date_sub(
        run_date, F.coalesce("n_days", F.lit(DEFAULT_RUN_DAYS)) - 1
    )
    return runs.select(
        "run_id",
        F.when(is_trailing, "trailing")
        .when(is_explicit, "explicit")
        .otherwise("invalid")
        .alias("mode"),
        F.when(is_trailing, trailing_start)
        .when(is_explicit, start)
        .alias("start_date"),
        F.when(is_trailing, run_date).when(is_explicit, end).alias("end_date"),
    )


def range_coverage(ranges: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the price count and distinct asset count for each run's date range.

    Each asset is counted at its first price in the range, which has no previous price on or after
    the start. This lets prices be pre-aggregated by date and previous date before joining to runs.
    """
    date_pair_counts = (
        prices.select(
            "date", F.lag("date").over(asset_history_window()).alias("previous_date")
        )
        .groupBy("date", "previous_date")
        .count()
        .withColumn("year", F.year("date"))
    )
    start = F.col("start_date")
    end = F.col("end_date")
    years = F.sequence(clamp(F.year(start), 1, 9999), clamp(F.year(end), 1, 9999))
    run_years = ranges.where(start <= end).withColumn("year", F.explode(years))
    in_range = run_years.join(date_pair_counts, "year").where(
        F.col("date").between(start, end)
    )
    is_first_price = F.col("previous_date").isNull() | (F.col("previous_date") < start)
    counts = in_range.groupBy("run_id").agg(
        F.sum("count").alias("price_rows"),
        F.sum(F.when(is_first_price, F.col("count"))).alias("assets"),
    )
    return ranges.join(counts, "run_id", "left").fillna({"price_rows": 0, "assets": 0})


def estimate_active_assets(
    raw: DataFrame, window_sizes: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Estimate the distinct assets delivered in the N days ending on each date, as ``assets_Nd``.

    Only one HyperLogLog sketch per day is shuffled. Dates are bucketed into N-day blocks, so each
    window is a prefix of one block plus a suffix of the previous block. Both come from cumulative
    unions, making the cost independent of N.
    """
    valid_prices = raw.where(
        F.col("asset_symbol").isNotNull()
        & F.col("date").isNotNull()
        & is_positive("price")
    )
    sketch = F.hll_sketch_agg(F.xxhash64("asset_symbol"), HLL_LG_CONFIG_K)
    daily_sketches = valid_prices.groupBy("date").agg(sketch.alias("sketch"))

    day = F.unix_date("date")
    span = F.col("span")
    is_own_block = F.col("own")
    bucketed = (
        daily_sketches.withColumn("span", F.explode(F.lit(list(window_sizes))))
        .withColumn("own", F.explode(F.lit([True, False])))
        .withColumn("block", F.floor(day / span) + F.when(is_own_block, 0).otherwise(1))
        .withColumn("place", F.when(is_own_block, day).otherwise(day + span - 1))
    )
    block_window = Window.partitionBy("span", "block")
    expiry_window = block_window.orderBy(F.desc("place"), "own")
    prefix = F.hll_union_agg(F.when(is_own_block, F.col("sketch"))).over(
        expanding_window(block_window.orderBy("place"))
    )
    suffix = F.hll_union_agg(F.when(~is_own_block, F.col("sketch"))).over(
        expanding_window(expiry_window)
    )
    has_suffix = F.bool_or(~is_own_block).over(expanding_window(expiry_window))
    window_sketch = F.when(has_suffix, F.hll_union(prefix, suffix)).otherwise(prefix)
    estimates = bucketed.withColumn(
        "assets", F.hll_sketch_estimate(window_sketch)
    ).where(is_own_block)
    return estimates.groupBy("date").agg(
        *[
            F.max(F.when(span == n, F.col("assets"))).alias(f"assets_{n}d")
            for n in window_sizes
        ]
    )
