"""Exact cosine nearest-neighbour search using a block matrix join on int8-quantised vectors.

A tile's integer dot products estimate each similarity within a known error bound. Only pairs whose
upper bound reaches a query's k-th best are rescored from the original vectors, with no recall loss.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    explode_range,
    deduplicate_by_id,
    repartition_for_compute,
)

QUANTISATION_LEVELS = 127
BLOCK_PAIR_KEYS = ["dimensions", "query_block", "candidate_block"]
RESCORE_BATCH_ELEMENTS = 1 << 21
# Allows for float32 rounding error in the estimates and bounds.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SearchSpec:
    """Search settings. A task multiplies two blocks of about ``block_numbers`` values in tiles."""

    k: int = 5
    block_numbers: int = 1 << 20
    tile_rows: int = 1024


@dataclass(frozen=True)
class Vectors:
    """Original vectors and their unit vectors, quantised as ``steps * codes`` within ``errors``."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "Vectors":
        # Power-of-two scaling preserves cosines and avoids overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        originals = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.sqrt((originals * originals).sum(axis=1))
        unit_vectors = originals / norms[:, None]
        steps = np.abs(unit_vectors).max(axis=1) / QUANTISATION_LEVELS
        codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
            + ROUNDING_TOLERANCE
        )
        return cls(ids, originals, norms, codes, np.float32(steps), np.float32(errors))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    spec: SearchSpec = SearchSpec(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top k as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken
    by smallest id. Self-matches are excluded, and only vectors of the same dimension are compared.
    Null or zero vectors, vectors with a null or non-finite element, and rows with a null id are
    dropped. Rows are deduplicated by id, and other columns are ignored.

    Blocks are assigned by id hash, so duplicate vectors cause no skew. Neither side is broadcast.
    """
    queries, num_query_blocks = _assign_blocks(queries, id_column, vector_column, spec)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, id_column, vector_column, spec
    )

    def replicate_blocks(
        df: DataFrame, block_key: str, other_block_key: str, num_other_blocks: int
    ) -> DataFrame:
        replicated = df.withColumn(
            other_block_key, explode_range(F.lit(num_other_blocks))
        )
        return repartition_for_compute(
            replicated.withColumnRenamed("block", block_key), *BLOCK_PAIR_KEYS
        )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_blocks(
            _build_quantised_tiles(query_rows, spec),
            _build_quantised_tiles(candidate_rows, spec),
            spec.k,
        )

    left = replicate_blocks(
        queries, "query_block", "candidate_block", num_candidate_blocks
    )
    right = replicate_blocks(
        candidates, "candidate_block", "query_block", num_query_blocks
    )
    block_pairs = left.groupBy(BLOCK_PAIR_KEYS).cogroup(right.groupBy(BLOCK_PAIR_KEYS))
    matches = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= spec.k)


def cosine_bounds(
    queries: Vectors, candidates: Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on each pairwise cosine similarity from the int8 codes.

    For unit vectors with errors ``a`` and ``b``, the dot product error is at most ``a + b + ab``.
    The codes are multiplied as floats wide enough to represent their sums exactly, because NumPy
    has no fast integer matrix multiplication.
    """
    exact_dtype = (
        np.float32
        if queries.codes.shape[1] * QUANTISATION_LEVELS**2 < 1 << 24
        else np.float64
    )
    estimates = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    estimates *= np.outer(queries.steps, candidates.steps)
    errors = np.outer(1 + queries.errors, 1 + candidates.errors) - 1
    return estimates - errors, estimates + errors


def _assign_blocks(
    df: DataFrame, id_column: str, vector_column: str, spec: SearchSpec
) -> tuple[DataFrame, int]:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    vector = F.col(vector_column)
    df = deduplicate_by_id(
        df.select(id_column, vector_column), id_column, vector_column
    )
    num_elements = df.agg(F.sum(F.array_size(vector))).first()[0] or 1
    num_blocks = math.ceil(num_elements / spec.block_numbers)
    valid_vectors = df.where(
        F.forall(vector, is_finite) & F.exists(vector, lambda x: x != 0)
    )
    with_blocks = valid_vectors.select(
        F.col(id_column).cast("long").alias("id"),
        vector.alias("vector"),
        F.array_size(vector).alias("dimensions"),
        F.pmod(F.xxhash64(id_column), F.lit(num_blocks)).alias("block"),
    )
    return with_blocks, num_blocks


def _build_quantised_tiles(table: pa.Table, spec: SearchSpec) -> list[Vectors]:
    return [
        Vectors.quantise(
            tile["id"].to_numpy(),
            tile["vector"].flatten().to_numpy().reshape(len(tile), -1),
        )
        for tile in table.combine_chunks().to_batches(spec.tile_rows)
        if len(tile)
    ]


def _search_blocks(
    query_tiles: list[Vectors], candidate_tiles: list[Vectors], k: int
) -> pa.Table:
    """Find each query's top ``k`` in one candidate block, using a min-heap per query."""
    matches = []
    for queries in query_tiles:
        heaps = [[(-math.inf, 0)] * k for _ in queries.ids]
        for candidates in candidate_tiles:
            thresholds = np.array([heap[0][0] for heap in heaps])
            for row, score, vec_id in _top_k_in_tile(
                queries, candidates, thresholds, k
            ):
                heapq.heappushpop(heaps[row], (score, -vec_id))
        matches += [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for query_id, heap in zip(queries.ids.tolist(), heaps)
            for score, negated_id in heap
            if score > -math.inf
        ]
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_pylist(matches, schema)


def _top_k_in_tile(
    queries: Vectors, candidates: Vectors, thresholds: np.ndarray, k: int
) -> list[tuple[int, float, int]]:
    """Return (query row, exact score, candidate id) for up to ``k`` heap candidates per query."""
    lower, upper = cosine_bounds(queries, candidates)
    non_self_mask = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) >= k:
        kth_lower_bounds = np.partition(
            np.where(non_self_mask, lower, -np.inf), -k, axis=1
        )[:, -k]
        thresholds = np.maximum(thresholds, kth_lower_bounds)
    rows, columns = np.nonzero(non_self_mask & (upper >= thresholds[:, None]))

    scores = np.empty(len(rows))
    batch_size = max(1, RESCORE_BATCH_ELEMENTS // queries.codes.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        products = queries.originals[rows[batch]] * candidates.originals[columns[batch]]
        scores[batch] = products.sum(axis=1)
    scores /= queries.norms[rows] * candidates.norms[columns]

    ids = candidates.ids[columns]
    rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_k = np.lexsort((ids, -scores, rows))[rank_in_row < k]
    return list(zip(rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()))
