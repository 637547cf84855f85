"""Helpers for collecting numeric arrays in Spark and processing them with NumPy on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted(value_col: str, order_col: str) -> Column:
    """Collect values sorted by ``order_col``. Use only for groups of calendar-bounded size."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def find_component_roots(num_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given edges ``(src, dst)``.

    This lets a task emit one edge per row instead of one per pair.
    """
    roots = np.arange(num_rows)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
