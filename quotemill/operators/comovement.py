"""Find pairs and groups of assets with highly correlated weekly returns.

Assets are compared per tile by matrix multiplication, and pairs below the threshold are filtered
out within the task. There are two tiling strategies:

* Voronoi partitioning is exact and compares each pair at most once. It prunes most pairs when
  assets cluster into sectors, but the worst case is still quadratic in the number of assets.
* Random-hyperplane LSH (Charikar, "Similarity estimation techniques from rounding algorithms",
  2002) keeps buckets small at any scale, with a configurable false-negative rate. Each pair is
  emitted only by the first band in which it collides.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import as_matrix, find_component_roots
from quotemill.operators.cells import (
    candidate_pair_blocks,
    self_join_blocks,
    with_cell_tiles,
)
from quotemill.operators.components import connected_components
from quotemill.operators.joins import lookup_join
from quotemill.operators.tiles import TILE_KEY, with_tiles
from quotemill.sources.scratch import stage


@dataclass(frozen=True)
class PairSearchSpec:
    """Configuration for a correlated-pair search.

    A ``miss_rate`` of zero selects exact search. Any other value is the false-negative rate for a
    pair exactly at ``threshold``; more correlated pairs are missed less often, and results are
    deterministic. ``bucket_assets`` is the target hash bucket size, and each task compares about
    ``part_assets`` assets against the same number of others.
    """

    threshold: float = 0.9
    miss_rate: float = 0.0
    bucket_assets: int = 256
    part_assets: int = 2_048

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 <= self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def reach(self) -> float:
        """Maximum distance between unit vectors meeting the threshold, plus rounding tolerance."""
        return math.sqrt(2 * (1 - self.threshold)) + 1e-6


EXACT_SEARCH = PairSearchSpec()
HASHED_SEARCH = PairSearchSpec(miss_rate=0.005)


def correlated_pairs(
    vectors: DataFrame, spec: PairSearchSpec = HASHED_SEARCH
) -> DataFrame:
    """Return distinct pairs that meet the threshold, with their exact ``correlation``."""

    def list_pairs(tile: pa.Table) -> pa.Table:
        src, dst, correlation = _find_tile_pairs(tile, spec)
        asset_a, asset_b = (
            tile["asset_symbol"].take(idx) for idx in np.sort([src, dst], axis=0)
        )
        return pa.table(
            {"asset_a": asset_a, "asset_b": asset_b, "correlation": correlation}
        )

    schema = "asset_a string, asset_b string, correlation double"
    return _apply_per_tile(vectors, spec, list_pairs, schema)


def correlated_groups(
    vectors: DataFrame, spec: PairSearchSpec = EXACT_SEARCH
) -> DataFrame:
    """Group correlated assets into connected components, labelled by their smallest symbol.

    Each tile emits only an asset's degree and one edge to its local component root, so a large
    clique is never written out as a full edge list.
    """

    def summarise_tile(tile: pa.Table) -> pa.Table:
        src, dst, _ = _find_tile_pairs(tile, spec)
        degrees = np.bincount(np.concatenate([src, dst]), minlength=len(tile))
        peers = tile["asset_symbol"].take(find_component_roots(len(tile), src, dst))
        summary = pa.table(
            {"asset_symbol": tile["asset_symbol"], "peer": peers, "links": degrees}
        )
        return summary.filter(degrees > 0)

    schema = "asset_symbol string, peer string, links long"
    tile_summaries = stage(_apply_per_tile(vectors, spec, summarise_tile, schema))
    edges = tile_summaries.select("asset_symbol", "peer")
    roots = connected_components(edges).toDF("asset_symbol", "group_symbol")
    sizes = roots.groupBy("group_symbol").agg((F.count("*") + 1).alias("group_size"))
    degrees = tile_summaries.groupBy("asset_symbol").agg(F.sum("links").alias("links"))
    members = (
        vectors.select("asset_symbol")
        .join(degrees, "asset_symbol", "left")
        .join(roots, "asset_symbol", "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "asset_symbol"))
    )
    with_sizes = lookup_join(members, sizes, ["group_symbol"], "left")
    filled = with_sizes.fillna({"group_size": 1, "links": 0})
    return filled.select("asset_symbol", "group_symbol", "group_size", "links")


def count_comparisons(vectors: DataFrame, spec: PairSearchSpec = EXACT_SEARCH) -> int:
    """Count the candidate pairs a search would evaluate, to compare exact and LSH search cost."""

    def count_pairs(tile: pa.Table) -> pa.Table:
        num_pairs = sum(
            len(left) * len(right) for left, right in _comparison_blocks(tile, spec)
        )
        return pa.table({"pairs": [num_pairs]})

    return (
        _apply_per_tile(vectors, spec, count_pairs, "pairs long")
        .agg(F.sum("pairs"))
        .first()[0]
        or 0
    )


def _apply_per_tile(
    vectors: DataFrame,
    spec: PairSearchSpec,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile, with its rows sorted by symbol."""
    vectors = vectors.select("asset_symbol", "vector")
    if spec.miss_rate:
        group_keys = ["band", "bucket"]
        hashed = _with_hash_buckets(vectors, spec)
        exploded = hashed.select("*", F.posexplode("buckets").alias(*group_keys))
        tiles = with_tiles(exploded, group_keys, "asset_symbol", spec.part_assets)
    else:
        group_keys = []
        tiles = with_cell_tiles(vectors, "asset_symbol", spec.reach, spec.part_assets)
    return tiles.groupBy(*group_keys, *TILE_KEY).applyInArrow(
        lambda tile: func(tile.sort_by("asset_symbol")), schema
    )


def _with_hash_buckets(vectors: DataFrame, spec: PairSearchSpec) -> DataFrame:
    """Add ``buckets``, with one LSH bucket per band.

    Signature length grows with the asset count, and bands are added to maintain the miss rate.
    """
    bits = max(1, math.ceil(math.log2(max(vectors.count(), 1) / spec.bucket_assets)))
    collision_probability = (1 - math.acos(spec.threshold) / math.pi) ** bits
    bands = math.ceil(math.log(spec.miss_rate) / math.log(1 - collision_probability))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = as_matrix(batch["vector"])
            planes = np.random.default_rng(0).standard_normal(
                (bands, matrix.shape[1], bits)
            )
            buckets = np.column_stack(
                [(matrix @ band > 0) @ 2 ** np.arange(bits) for band in planes]
            )
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * bands
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    schema = "asset_symbol string, vector array<double>, buckets array<long>"
    return stage(vectors.mapInArrow(hash_batches, schema))


def _comparison_blocks(
    tile: pa.Table, spec: PairSearchSpec
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Return the ``(left, right)`` blocks of row indices to compare within a tile."""
    part, (low, high) = tile["part"].to_numpy(), (
        tile[name][0].as_py() for name in TILE_KEY
    )
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    if low == high:
        return self_join_blocks(left)
    if spec.miss_rate:
        return [(left, right)]
    return candidate_pair_blocks(left, right, tile["margin"].to_numpy(), spec.reach)


def _find_tile_pairs(
    tile: pa.Table, spec: PairSearchSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and correlation of each pair in the tile that meets the threshold.

    With LSH, pairs that already collided in an earlier band are dropped as duplicates.
    """
    matrix = as_matrix(tile["vector"])
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for left, right in _comparison_blocks(tile, spec):
        correlations = matrix[left] @ matrix[right].T
        i, j = np.nonzero(correlations >= spec.threshold)
        matches.append((left[i], right[j], correlations[i, j]))
    src, dst, correlation = map(np.concatenate, zip(*matches))
    keep_mask = np.ones(len(src), dtype=bool)
    if spec.miss_rate:
        for earlier_buckets in as_matrix(tile["buckets"]).T[: tile["band"][0].as_py()]:
            keep_mask &= earlier_buckets[src] != earlier_buckets[dst]
    return src[keep_mask], dst[keep_mask], correlation[keep_mask].clip(max=1)
