import math
import random
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from quotemill.functions.arrays import find_component_roots
from quotemill.operators import comovement, vectors
from quotemill.operators.components import connected_components
from quotemill.queries import models
from quotemill.queries.inputs_sql import PRICES
from tests.support import make_df, make_price_df, collect_sorted_rows, run_sql


def weekly_correlations(data_dir):
    """Return the eligible symbols and the full correlation matrix of their weekly returns."""
    sql = f"""
        WITH {PRICES}, weeks AS (
            SELECT asset_symbol, date_trunc('week', date) AS week, arg_max(price, date) AS close
            FROM prices WHERE date BETWEEN '2024-03-04' AND '2025-03-09' GROUP BY ALL
        )
        SELECT asset_symbol, list(close ORDER BY week) AS closes
        FROM weeks GROUP BY ALL HAVING count(*) = 53 ORDER BY asset_symbol"""
    rows = run_sql(data_dir, sql).to_pylist()
    closes = {row["asset_symbol"]: np.array(row["closes"]) for row in rows}
    weekly_returns = {
        symbol: prices[1:] / prices[:-1] - 1 for symbol, prices in closes.items()
    }
    symbols = [
        symbol for symbol, returns in weekly_returns.items() if np.ptp(returns) > 0
    ]
    return symbols, (
        np.corrcoef([weekly_returns[s] for s in symbols])
        if symbols
        else np.zeros((0, 0))
    )


def expected_pairs(symbols, matrix):
    pair_indices = np.argwhere(np.triu(matrix, 1) >= 0.9)
    return {(symbols[i], symbols[j]): matrix[i, j] for i, j in pair_indices}


def expected_groups(symbols, matrix):
    adjacency = matrix >= 0.9
    reachability = adjacency.astype(float)
    for _ in range(len(symbols).bit_length()):
        reachability = np.sign(reachability @ reachability)
    return [
        (symbol, symbols[component.argmax()], component.sum(), neighbours.sum() - 1)
        for symbol, component, neighbours in zip(symbols, reachability, adjacency)
    ]


def assert_high_recall(actual, expected):
    pairs = {(a, b): correlation for a, b, correlation in actual}
    assert len(pairs) == len(actual) >= int(0.9 * len(expected))
    assert pairs == pytest.approx({pair: expected[pair] for pair in pairs})


@pytest.fixture(scope="module")
def market(spark):
    """Unit vectors: an AR(1) chain, noisy clusters, exact duplicates (a third), and pure noise."""
    rng = np.random.default_rng(6)
    chain = [rng.normal(size=52)]
    for _ in range(79):
        chain.append(0.94 * chain[-1] + 0.34 * rng.normal(size=52))
    clusters = np.repeat(rng.normal(size=(10, 52)), 8, axis=0) + rng.normal(
        0, 0.33, (80, 52)
    )
    rows = np.vstack(
        [chain, clusters, np.tile(chain[40], (100, 1)), rng.normal(size=(40, 52))]
    )
    rows = rng.permutation(rows - rows.mean(axis=1, keepdims=True))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    symbols = [f"S{n:03}" for n in range(len(rows))]
    vectors_df = make_df(
        spark, zip(symbols, rows.tolist()), "asset_symbol string, vector array<double>"
    )
    return vectors_df, symbols, rows @ rows.T


def test_correlated_groups_match_brute_force(spark, data_dir):
    actual = collect_sorted_rows(models.correlated_asset_groups(spark, data_dir))
    assert actual == expected_groups(*weekly_correlations(data_dir))


def test_approx_pairs_have_high_recall_and_no_false_positives(spark, data_dir):
    actual = collect_sorted_rows(models.approx_correlated_pairs(spark, data_dir))
    assert_high_recall(actual, expected_pairs(*weekly_correlations(data_dir)))


def test_factors_match_full_eigendecomposition(spark, data_dir):
    symbols, matrix = weekly_correlations(data_dir)
    actual = collect_sorted_rows(models.common_return_factors(spark, data_dir))
    eigvals, eigvecs = np.linalg.eigh(matrix)
    assert [row[:2] for row in actual] == [
        (s, factor) for s in symbols for factor in (1, 2, 3)
    ]
    for symbol, factor, loading, variance_ratio in actual:
        expected = (
            eigvecs[:, -factor]
            * np.sign(eigvecs[:, -factor].sum())
            * eigvals[-factor] ** 0.5
        )
        assert loading == pytest.approx(expected[symbols.index(symbol)], abs=1e-9)
        assert variance_ratio == pytest.approx(eigvals[-factor] / len(symbols))


@pytest.mark.parametrize("miss_rate", [0, 1e-9])
def test_edges_are_counted_once_across_tiles_and_bands(market, miss_rate):
    vectors_df, symbols, matrix = market
    spec = comovement.PairSearchSpec(
        miss_rate=miss_rate, bucket_assets=50, part_assets=40
    )
    assert collect_sorted_rows(
        comovement.correlated_groups(vectors_df, spec)
    ) == expected_groups(symbols, matrix)


def test_exact_search_skips_duplicate_and_cross_sector_comparisons(spark):
    def compute_comparison_ratio(rows):
        unit_vectors = enumerate(
            (rows / np.linalg.norm(rows, axis=1, keepdims=True)).tolist()
        )
        vectors_df = make_df(
            spark, unit_vectors, "asset_symbol long, vector array<double>"
        )
        num_comparisons = comovement.count_comparisons(
            vectors_df, comovement.PairSearchSpec(part_assets=100)
        )
        return num_comparisons / math.comb(len(rows), 2)

    rng = np.random.default_rng(7)
    sectors = np.repeat(rng.normal(size=(8, 52)), 50, axis=0)
    assert compute_comparison_ratio(np.tile(sectors[0], (400, 1))) == 1
    assert compute_comparison_ratio(sectors + rng.normal(0, 0.4, sectors.shape)) < 0.4


def test_search_with_long_signatures_has_high_recall_and_is_deterministic(market):
    vectors_df, symbols, matrix = market
    spec = replace(comovement.HASHED_SEARCH, bucket_assets=4)
    actual = collect_sorted_rows(
        comovement.correlated_pairs(vectors_df, replace(spec, part_assets=40))
    )
    expected = expected_pairs(symbols, matrix)
    assert_high_recall(actual, expected)
    borderline = {pair for pair, correlation in expected.items() if correlation < 0.92}
    assert len(borderline & {row[:2] for row in actual}) > 0.9 * len(borderline)
    rerun_df = comovement.correlated_pairs(vectors_df.repartition(5), spec)
    assert collect_sorted_rows(rerun_df, "asset_a", "asset_b") == [
        row[:2] for row in actual
    ]


def test_zero_variance_factors_are_dropped(spark):
    series = {
        "A": range(1, 30),
        "TWICE_A": range(2, 60, 2),
        "FLAT": [1] * 29,
        "BRIEF": [1] * 9,
    }
    vectors_df = vectors.build_weekly_return_vectors(
        make_price_df(spark, series), date(2024, 1, 28), weeks=3
    )
    loadings = collect_sorted_rows(vectors.compute_factor_loadings(vectors_df))
    assert [row[:2] for row in loadings] == [("A", 1), ("TWICE_A", 1)]
    assert loadings[0][2:] == pytest.approx((1, 1))


def test_connected_components_handles_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(200, 300)],
        (500, 500),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(make_df(spark, edges, "a long, b long"))
        )
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )


def test_find_component_roots_merges_permuted_path_into_one_component():
    path = np.random.default_rng(0).permutation(np.arange(1, 200))
    assert find_component_roots(200, path[:-1], path[1:]).tolist() == [0] + [1] * 199
