"""Tests for nearest neighbours against brute-force cosine search. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm.neighbours import (
    SearchSpec,
    Vectors,
    cosine_bounds,
    nearest_neighbours,
)
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors[:, None] * unit_vectors).sum(axis=2)


@pytest.mark.parametrize("dimensions", [1, 64, 1_500])
def test_cosine_bounds_are_valid_and_tight(dimensions):
    vectors = np.random.default_rng(9).standard_t(5, (60, dimensions))
    quantised = Vectors.quantise(np.arange(60), vectors)
    lower, upper = cosine_bounds(quantised, quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= cosine_similarity_matrix(vectors)).all() and (
        cosine_similarity_matrix(vectors) <= upper
    ).all()
    assert np.median(upper - lower) < 0.1


@pytest.mark.parametrize(
    "spec", [SearchSpec(), SearchSpec(block_numbers=1_500, tile_rows=4)]
)
def test_neighbours_match_brute_force_with_exact_and_near_duplicates(spark, spec):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(300, 16))
    vectors[:100] = vectors[0]
    vectors[100:160] = vectors[100] + rng.normal(0, 1e-3, (60, 16))
    vectors = rng.permutation(vectors)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df.where("vec_id % 2 = 0"), vectors_df, spec)
    )

    scores = cosine_similarity_matrix(vectors) - 9 * np.eye(300)
    expected = [
        (query_id, rank, neighbour_id)
        for query_id in range(0, 300, 2)
        for rank, neighbour_id in enumerate(
            np.argsort(-scores[query_id], kind="stable")[:5], start=1
        )
    ]
    assert [row[:3] for row in actual] == expected
    expected_scores = [
        scores[query_id, neighbour_id] for query_id, _, neighbour_id in expected
    ]
    assert [row[3] for row in actual] == pytest.approx(expected_scores, abs=1e-14)


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [(10, [1e300, 0.0]), (11, [-3e-300, 4e-300]), (12, [1.0, 0.0, 0.0])]
    rows = [*enumerate(invalid_vectors), *valid_rows, *valid_rows, (None, [1.0, 0.0])]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["id", "block"], F.lit("mine"))
    )
    expected_score = pytest.approx(-0.6)
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df)) == [
        (10, 1, 11, expected_score),
        (11, 1, 10, expected_score),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
