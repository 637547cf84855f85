"""Asset performance relative to the benchmark, from metric rows with ``rNd`` and ``rel_rNd``.

Comparison assets are all assets except the benchmark and the base currency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.config import BASE_CURRENCY, DEFAULT_SPEC, MetricSpec
from quotemill.functions.windows import asset_history_window, expanding_window
from quotemill.operators.joins import join_calendar
from quotemill.sources.scratch import stage

LEADERBOARD_KEY = ("date", "side")


def agg_latest_valid_returns(spec: MetricSpec = DEFAULT_SPEC) -> Column:
    """Build a per-asset aggregate of each horizon's latest return with a non-null relative return."""

    def latest_for_horizon(horizon: int) -> Column:
        relative_return = F.col(spec.relative_column(horizon))
        valid_date = F.when(relative_return.isNotNull(), F.col("date"))
        return F.struct(
            F.lit(spec.label(horizon)).alias("window"),
            F.max(valid_date).alias("date"),
            F.max_by(spec.return_column(horizon), valid_date).alias("asset_return"),
            F.max_by(relative_return, valid_date).alias("rel_return"),
        )

    return F.array(*map(latest_for_horizon, spec.horizons)).alias("comparisons")


def get_latest_valid_returns(
    metrics: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Get the latest return with a non-null relative return per horizon and comparison asset.

    Dates may differ across horizons and assets. Aggregation is skipped if the input already has
    one row per asset with the ``comparisons`` column from ``agg_latest_valid_returns``.
    """
    comparison_assets = metrics.where(is_comparison_asset(spec))
    if "comparisons" not in comparison_assets.columns:
        comparison_assets = comparison_assets.groupBy("asset_symbol").agg(
            agg_latest_valid_returns(spec)
        )
    latest_returns = comparison_assets.select(
        "asset_symbol", F.inline("comparisons")
    ).where(F.col("date").isNotNull())
    return latest_returns.select(
        "window", "asset_symbol", "date", "asset_return", "rel_return"
    )


def find_best_and_worst_performers(
    metrics: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find the comparison assets with the highest and lowest latest relative return per horizon.

    Results are sorted longest horizon first. Ties for both best and worst are broken by ascending
    symbol. The best asset may still underperform the benchmark.
    """
    symbol = F.col("asset_symbol")
    relative_return = F.col("rel_return")
    summary = (
        get_latest_valid_returns(metrics, spec)
        .groupBy("window")
        .agg(
            F.min_by(symbol, F.struct(-relative_return, symbol)).alias("best_asset"),
            F.max(relative_return).alias(f"best_rel_vs_{spec.tag}"),
            F.min_by(symbol, F.struct(relative_return, symbol)).alias("worst_asset"),
            F.min(relative_return).alias(f"worst_rel_vs_{spec.tag}"),
        )
    )
    return summary.orderBy(window_order(spec))


def window_order(spec: MetricSpec) -> Column:
    """Return the 1-based sort position of the ``window`` label, longest horizon first."""
    labels = [spec.label(horizon) for horizon in reversed(spec.horizons)]
    return F.array_position(F.lit(labels), F.col("window"))


def daily_leaderboard(
    metrics: DataFrame,
    spec: MetricSpec = DEFAULT_SPEC,
    horizon: int = 30,
    places: int = 10,
) -> DataFrame:
    """Rank the best and worst comparison assets for each date.

    Only rows that pass ``prefilter_top_n_candidates`` are sorted. Even with many ties, Spark keeps
    only the top ``places`` rows per task before the shuffle, so no task holds an entire date.
    """
    asset_return = F.col(spec.return_column(horizon))
    relative_col = spec.relative_column(horizon)
    candidates = metrics.where(
        is_comparison_asset(spec) & F.col(relative_col).isNotNull()
    )
    scored = (
        stage(candidates.select("date", "asset_symbol", asset_return, relative_col))
        .withColumn("side", F.explode(F.lit(["best", "worst"])))
        .withColumn(
            "standing",
            F.when(F.col("side") == "best", -asset_return).otherwise(asset_return),
        )
    )
    rank_window = Window.partitionBy(*LEADERBOARD_KEY).orderBy(
        "standing", "asset_symbol"
    )
    ranked = prefilter_top_n_candidates(scored, places).withColumn(
        "rank_no", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("rank_no") <= places).select(
        "date", "side", "rank_no", "asset_symbol", relative_col
    )


def prefilter_top_n_candidates(df: DataFrame, places: int) -> DataFrame:
    """Keep rows whose ``standing`` could be among the ``places`` lowest for their date and side.

    Assets are hashed into buckets. A row that exceeds the minimums of ``places`` buckets cannot
    rank in the top ``places``, so it is pruned.
    """
    bucket = F.pmod(F.xxhash64("asset_symbol"), F.lit(2 * places + 1))
    bucket_mins = df.groupBy(*LEADERBOARD_KEY, bucket).agg(
        F.min("standing").alias("standing")
    )
    cutoff = F.get(F.sort_array(F.collect_list("standing")), places - 1)
    with_cutoff = join_calendar(
        df,
        bucket_mins.groupBy(*LEADERBOARD_KEY).agg(cutoff.alias("_bar")),
        LEADERBOARD_KEY,
    )
    return with_cutoff.where(
        ~(F.col("standing") > F.col("_bar")).eqNullSafe(True)
    ).drop("_bar")


def compute_outperformance_streaks(
    metrics: DataFrame, spec: MetricSpec = DEFAULT_SPEC, horizon: int = 30
) -> DataFrame:
    """Compute how often and how long each comparison asset strictly outperformed the benchmark.

    Days with a null relative return are ignored and do not break a streak.
    """
    asset_window = asset_history_window()
    relative_return = F.col(spec.relative_column(horizon))
    outperformed = F.col("won")
    comparisons = metrics.where(
        is_comparison_asset(spec) & relative_return.isNotNull()
    ).select("asset_symbol", "date", (relative_return > 0).alias("won"))
    flagged = comparisons.withColumns(
        {
            "row": F.row_number().over(asset_window),
            "starts": outperformed & ~F.lag(outperformed, 1, False).over(asset_window),
        }
    )

    def value_at_streak_start(name: str) -> Column:
        return F.when(
            outperformed,
            F.max(F.when(F.col("starts"), F.col(name))).over(
                expanding_window(asset_window)
            ),
        )

    streaks = flagged.withColumns(
        {
            "length": F.zeroifnull(
                F.col("row") - value_at_streak_start("row") + 1
            ).cast("long"),
            "start": value_at_streak_start("date"),
        }
    )
    return streaks.groupBy("asset_symbol").agg(
        F.count("*").alias("compared_days"),
        F.count_if(outperformed).alias("won_days"),
        F.max("length").alias("longest_streak"),
        F.max_by("start", F.struct("length", -F.col("row"))).alias("streak_start"),
        F.max_by("length", "date").alias("current_streak"),
    )


def is_comparison_asset(spec: MetricSpec) -> Column:
    return ~F.col("asset_symbol").isin(spec.benchmark, BASE_CURRENCY)
