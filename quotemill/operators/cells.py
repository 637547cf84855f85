"""Exact pruning of candidate pairs of unit vectors using Voronoi partitioning.

Each vector is assigned to the cell of its nearest centre. Two cells are separated by the hyperplane
bisecting their centres, so the distance between a vector from each is at least the sum of their
distances to that hyperplane. A vector's distance to it is its ``margin`` to the other cell.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import as_matrix
from quotemill.operators.tiles import repartition_by_tile

MIN_CELLS, MAX_CELLS = 16, 1_024
ROWS_PER_BLOCK = 16


def with_cell_tiles(
    vectors: DataFrame, id_column: str, radius: float, part_rows: int
) -> DataFrame:
    """Replicate each ``vector`` and its ``margin`` to tiles that may hold a match within ``radius``.

    Cells are split into parts of about ``part_rows`` rows. Any two vectors share at most one tile.
    """
    num_cells = min(max(math.ceil(vectors.count() / part_rows), MIN_CELLS), MAX_CELLS)
    sample = vectors.select("vector").orderBy(F.xxhash64(id_column)).take(num_cells)
    centres = np.unique([row.vector for row in sample], axis=0)

    @F.arrow_udf("long")
    def assign_cell(column: pa.Array) -> pa.Array:
        return pa.array((as_matrix(column) @ centres.T).argmax(axis=1))

    sizes = dict(
        vectors.select(assign_cell("vector").alias("cell"))
        .groupBy("cell")
        .count()
        .collect()
    )
    num_parts = np.array(
        [1 + sizes.get(cell, 0) // part_rows for cell in range(len(centres))], int
    )
    part_offsets = num_parts.cumsum() - num_parts
    part_to_cell = np.repeat(np.arange(len(num_parts)), num_parts)

    @F.arrow_udf("part long, facing array<struct<other_part: long, margin: double>>")
    def assign_parts(column: pa.Array, hashes: pa.Array) -> pa.Array:
        cell_ids, margins = _compute_cell_margins(as_matrix(column), centres)
        row_idx, other_parts = np.nonzero((margins <= radius)[:, part_to_cell])
        candidate_fields = [other_parts, margins[row_idx, part_to_cell[other_parts]]]
        offsets = np.searchsorted(row_idx, np.arange(len(cell_ids) + 1)).astype(
            np.int32
        )
        candidates = pa.StructArray.from_arrays(
            candidate_fields, ["other_part", "margin"]
        )
        part = pa.array(
            part_offsets[cell_ids] + hashes.to_numpy() % num_parts[cell_ids]
        )
        fields = [part, pa.ListArray.from_arrays(offsets, candidates)]
        return pa.StructArray.from_arrays(fields, ["part", "facing"])

    assigned = vectors.withColumn("place", assign_parts("vector", F.hash(id_column)))
    return repartition_by_tile(
        assigned.select(*vectors.columns, "place.part", F.inline_outer("place.facing"))
    )


def candidate_pair_blocks(
    left: np.ndarray, right: np.ndarray, margins: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(left, right)`` index blocks covering all pairs with margin sum up to ``radius``."""
    left, right = (
        side[np.argsort(margins[side], kind="stable")] for side in (left, right)
    )
    for start in range(0, len(left), ROWS_PER_BLOCK):
        right_end = np.searchsorted(
            margins[right], radius - margins[left[start]], side="right"
        )
        yield left[start : start + ROWS_PER_BLOCK], right[:right_end]


def self_join_blocks(indices: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks that cover every unordered pair of ``indices`` exactly once."""
    if len(indices) > 1:
        left, right = np.array_split(indices, 2)
        yield left, right
        yield from self_join_blocks(left)
        yield from self_join_blocks(right)


def _compute_cell_margins(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cell and its margin to every cell.

    Margins are slightly underestimated so that rounding errors cannot prune a valid pair.
    """
    similarity = vectors @ centres.T
    cell_ids = similarity.argmax(axis=1)
    centre_distances = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0)) + 1e-6
    return (
        cell_ids,
        (similarity.max(axis=1, keepdims=True) - similarity)
        / centre_distances[cell_ids],
    )
