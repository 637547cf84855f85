"""Pairwise return correlations for assets held in the same portfolio."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.risk import MIN_PAIRS
from quotemill.operators.tiles import TILE_KEY, with_tiles
from quotemill.sources.scratch import stage

HOLDINGS_PER_PART = 512
ASSETS_PER_BLOCK = 1_024
PAIRS_PER_BATCH = 16

# A centered sum of squares below this fraction of the raw sum of squares is floating-point noise,
# so the series is treated as constant.
ROUNDING_TOLERANCE = 1e-13


def co_held_pairs(
    plans: DataFrame, part_holdings: int = HOLDINGS_PER_PART
) -> DataFrame:
    """Return each pair of co-held symbols with the number of ``portfolios`` holding both.

    The output needs every pair, so none can be pruned. Large portfolios are split into tiles to
    distribute their pairs across tasks. ``tile`` identifies one of the tiles containing the pair.
    """
    holdings = plans.select("portfolio_id", "asset_symbol").dropna().distinct()
    tiled = with_tiles(holdings, ["portfolio_id"], "asset_symbol", part_holdings)
    join_keys = ["portfolio_id", *TILE_KEY]
    left, right = (
        tiled.where(F.col("part") == F.col(part_col)).select(
            *join_keys, F.col("asset_symbol").alias(name)
        )
        for part_col, name in zip(TILE_KEY, ["one", "other"])
    )
    pairs = left.join(right, join_keys).where("low_part != high_part OR one < other")
    return pairs.groupBy(
        F.least("one", "other").alias("asset_a"),
        F.greatest("one", "other").alias("asset_b"),
    ).agg(F.count("*").alias("portfolios"), F.min(F.xxhash64(*join_keys)).alias("tile"))


def with_pair_correlation(
    pairs: DataFrame,
    returns: DataFrame,
    min_days: int = MIN_PAIRS,
    block_assets: int = ASSETS_PER_BLOCK,
) -> DataFrame:
    """Add ``common_days`` and the daily return ``correlation`` between ``asset_a`` and ``asset_b``.

    Joining on date would shuffle one row per pair and day. Instead, ``merge_pair_tiles`` batches
    the pairs, and each batch gets one copy of the series it needs. A ``tile`` column, if present,
    is used for batching and then dropped.
    """
    pairs = stage(merge_pair_tiles(stage(pairs), block_assets))
    tile_symbols = stage(_distinct_tile_symbols(pairs))

    def correlate_tile(tile_pairs: pa.Table, series: pa.Table) -> pa.Table:
        days, correlation = _compute_correlations(tile_pairs, series, min_days)
        with_counts = tile_pairs.drop_columns("tile").append_column(
            "common_days", pa.array(days)
        )
        return with_counts.append_column(
            "correlation", pa.array(correlation, from_pandas=True)
        )

    history = F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return"))
    histories = (
        returns.join(tile_symbols, "asset_symbol", "left_semi")
        .groupBy("asset_symbol")
        .agg(history["day"].alias("days"), history["daily_return"].alias("returns"))
    )
    tile_histories = tile_symbols.join(histories, "asset_symbol")
    cogrouped = pairs.groupBy("tile").cogroup(tile_histories.groupBy("tile"))
    output_schema = (
        f"{pairs.drop('tile').schema.toDDL()}, common_days long, correlation double"
    )
    return cogrouped.applyInArrow(correlate_tile, output_schema)


def merge_pair_tiles(
    pairs: DataFrame, block_assets: int = ASSETS_PER_BLOCK
) -> DataFrame:
    """Merge pair tiles into batches that each need about ``2 * block_assets`` series.

    A portfolio's pairs stay colocated, so a series is replicated at most once per holding (once
    per part in a multi-part portfolio), regardless of the asset count. Without a ``tile`` column,
    each pair's tile is derived from the two blocks its assets hash into.
    """
    if "tile" not in pairs.columns:
        num_assets = _distinct_tile_symbols(pairs.withColumn("tile", F.lit(0))).count()
        num_blocks = F.lit(num_assets // block_assets + 1)
        block_ids = [
            F.pmod(F.xxhash64(name), num_blocks) for name in ("asset_a", "asset_b")
        ]
        pairs = pairs.withColumn(
            "tile", F.xxhash64(F.least(*block_ids), F.greatest(*block_ids))
        )
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_batches = max(
        math.ceil(_distinct_tile_symbols(pairs).count() / (2 * block_assets)),
        parallelism,
    )
    return pairs.withColumn("tile", F.pmod("tile", F.lit(num_batches)))


def _distinct_tile_symbols(pairs: DataFrame) -> DataFrame:
    symbol = F.explode(F.array("asset_a", "asset_b")).alias("asset_symbol")
    return pairs.select("tile", symbol).distinct()


def _compute_correlations(
    pairs: pa.Table, series: pa.Table, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's overlapping day count and correlation, or NaN if it is undefined."""
    values, present = _build_return_matrix(series)
    idx_a, idx_b = (
        pc.index_in(pairs[name], series["asset_symbol"])
        .fill_null(len(series))
        .to_numpy()
        for name in ("asset_a", "asset_b")
    )
    sums = np.zeros((6, len(pairs)))
    for start in range(0, len(pairs), PAIRS_PER_BATCH):
        batch = slice(start, start + PAIRS_PER_BATCH)
        overlap = present[idx_a[batch]] & present[idx_b[batch]]
        x = values[idx_a[batch]] * overlap
        y = values[idx_b[batch]] * overlap
        sums[:3, batch] = (
            np.count_nonzero(overlap, axis=1),
            x.sum(axis=1),
            y.sum(axis=1),
        )
        sums[3:, batch] = np.vecdot(x, x), np.vecdot(y, y), np.vecdot(x, y)

    days, x, y, xx, yy, xy = sums
    with np.errstate(invalid="ignore", divide="ignore"):
        centered_xx = xx - x * x / days
        centered_yy = yy - y * y / days
        correlation = ((xy - x * y / days) / np.sqrt(centered_xx * centered_yy)).clip(
            -1, 1
        )
    is_valid = (
        (days >= min_days)
        & (centered_xx > ROUNDING_TOLERANCE * xx)
        & (centered_yy > ROUNDING_TOLERANCE * yy)
    )
    return days.astype(np.int64), np.where(is_valid, correlation, np.nan)


def _build_return_matrix(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Build an asset-by-day return matrix and presence mask. The last row is for unpriced assets."""
    days, col_idx = np.unique(
        pc.list_flatten(series["days"]).to_numpy(), return_inverse=True
    )
    row_idx = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    values = np.zeros((len(series) + 1, len(days)))
    present = np.zeros(values.shape, bool)
    values[row_idx, col_idx] = pc.list_flatten(series["returns"]).to_numpy()
    present[row_idx, col_idx] = True
    return values, present
