"""Anomaly scoring to detect bad prints in tick data.

A tick should agree with at least two nearby reference prices, so its expected price is the second
nearest of them. This flags one or two outliers even at the end of a series, but not a sustained
level shift, which supplies its own reference prices. Reference prices across an outage are ignored.
The typical deviation from the expected price is estimated per asset and hour of day. Ticks are only
aggregated and joined; window functions run over five-minute slots.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import HOUR_MS, MINUTE_MS, time_bucket
from quotemill.functions.windows import expanding_window
from quotemill.operators.joins import lookup_join
from quotemill.operators.ticks import is_dated_tick
from quotemill.sources.scratch import stage

SLOT_MS = 5 * MINUTE_MS
NEIGHBOUR_SLOTS = 4

# The median of this many ticks is robust to two outliers, so it counts as two reference prices.
MIN_DENSE_SLOT_TICKS = 5

# A gap is an outage if it exceeds both an hour and this multiple of the asset's median gap.
OUTAGE_SLOTS, OUTAGE_GAPS = HOUR_MS // SLOT_MS, 5

# Deviation is estimated from this quantile of absolute residuals: 1.645 sigma for Gaussian noise.
DEVIATION_QUANTILE = 0.9
QUANTILE_Z_SCORE = 1.645

# Hourly estimates are shrunk towards the asset's all-day estimate, weighted as this many ticks.
PRIOR_TICKS = 50

# Bounds on the estimate: pegged prices may still move, and a small sample may be all outliers.
MIN_DEVIATION, MAX_DEVIATION = 1e-4, 0.1

BAD_PRINT_SCORE = 10.0


def with_expected_price(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks and add ``expected_price``, which is null without reference prices."""
    bucketed = ticks.withColumn("slot", time_bucket("timestamp_ms", SLOT_MS))
    levels = (
        bucketed.where(is_dated_tick())
        .distinct()
        .groupBy("asset_symbol", "slot")
        .agg(
            F.percentile_approx("price", 0.5, 100).alias("level"),
            F.count("*").alias("ticks"),
        )
    )
    join_keys = ["asset_symbol", "slot"]
    with_references = lookup_join(
        bucketed.distinct(), _reference_levels(levels), join_keys, "left"
    )

    def with_distance(level: Column) -> Column:
        return F.struct(F.abs(F.log("price") - F.log(level)), level.alias("level"))

    second_nearest = F.sort_array(F.transform("witnesses", with_distance))[1]
    return with_references.select(
        *ticks.columns, second_nearest["level"].alias("expected_price")
    )


def estimate_deviations(enriched_ticks: DataFrame) -> DataFrame:
    """Estimate the ``deviation`` of log price residuals per asset and UTC ``hour``."""
    sigma = (
        F.percentile_approx("distance", DEVIATION_QUANTILE, 1_000) / QUANTILE_Z_SCORE
    )
    residuals = enriched_ticks.where(is_dated_tick()).select(
        "asset_symbol", _utc_hour(), _abs_log_residual()
    )
    asset_stats = residuals.groupBy("asset_symbol").agg(sigma.alias("all_day"))
    hourly_stats = residuals.groupBy("asset_symbol", "hour").agg(
        sigma.alias("own"), F.count("*").alias("n")
    )
    prior_sigma, n = F.col("all_day"), F.col("n")
    hourly_sigma = F.least("own", 5 * prior_sigma)
    shrunk_sigma = (n * hourly_sigma + PRIOR_TICKS * prior_sigma) / (n + PRIOR_TICKS)
    deviation = F.least(
        F.greatest(shrunk_sigma, F.lit(MIN_DEVIATION)), F.lit(MAX_DEVIATION)
    )
    joined = hourly_stats.join(asset_stats, "asset_symbol")
    return joined.select("asset_symbol", "hour", deviation.alias("deviation"))


def score_ticks(
    ticks: DataFrame,
    deviations: DataFrame | None = None,
    bad_print_score: float = BAD_PRINT_SCORE,
) -> DataFrame:
    """Compute each distinct tick's ``score``: its absolute log residual divided by the deviation.

    If ``deviations`` is not given, it is estimated from ``ticks``. Assets or hours missing from it
    fall back to the lenient ``MAX_DEVIATION``. A tick without an asset, a timestamp or a valid
    price has a null score and is always flagged as a bad print.
    """
    columns = ["tick_seq", "asset_symbol", "timestamp_ms", "price"]
    enriched = stage(with_expected_price(ticks.select(columns)))
    estimates = estimate_deviations(enriched) if deviations is None else deviations
    joined = lookup_join(
        enriched.select("*", _utc_hour()), estimates, ["asset_symbol", "hour"], "left"
    )
    score = F.when(
        is_dated_tick(),
        _abs_log_residual() / F.coalesce("deviation", F.lit(MAX_DEVIATION)),
    )
    is_bad_print = F.coalesce(score > bad_print_score, F.lit(True)).alias(
        "is_bad_print"
    )
    return joined.select(*columns, "expected_price", score.alias("score"), is_bad_print)


def _reference_levels(levels: DataFrame) -> DataFrame:
    """Collect at least two reference prices per slot in the ``witnesses`` column.

    A slot's own median price is included only if the slot is dense or has too few neighbours.
    """
    asset_window = Window.partitionBy("asset_symbol").orderBy("slot")
    median_gap = F.median("gap").over(Window.partitionBy("asset_symbol"))
    is_outage = F.col("gap") > F.greatest(F.lit(OUTAGE_SLOTS), OUTAGE_GAPS * median_gap)
    segment = Window.partitionBy("asset_symbol", "stretch").orderBy("slot")
    is_dense = F.col("ticks") >= MIN_DENSE_SLOT_TICKS
    weighted_levels = F.collect_list(
        F.array_repeat("level", F.when(is_dense, 2).otherwise(1))
    )
    frames = segment.rowsBetween(-NEIGHBOUR_SLOTS, -1), segment.rowsBetween(
        1, NEIGHBOUR_SLOTS
    )
    num_refs = F.size("others")
    own_weight = (
        F.when(is_dense | (num_refs < 2), 2)
        .when(num_refs < NEIGHBOUR_SLOTS, 1)
        .otherwise(0)
    )
    own_levels = F.array_repeat("level", own_weight)
    return (
        levels.withColumn("gap", F.col("slot") - F.lag("slot").over(asset_window))
        .withColumn("is_outage", is_outage)
        .withColumn(
            "stretch", F.count_if("is_outage").over(expanding_window(asset_window))
        )
        .withColumn(
            "others",
            F.flatten(F.concat(*[weighted_levels.over(frame) for frame in frames])),
        )
        .select(
            "asset_symbol", "slot", F.concat("others", own_levels).alias("witnesses")
        )
    )


def _utc_hour() -> Column:
    return F.pmod(time_bucket("timestamp_ms", HOUR_MS), F.lit(24)).alias("hour")


def _abs_log_residual() -> Column:
    return F.abs(F.log("price") - F.log("expected_price")).alias("distance")
