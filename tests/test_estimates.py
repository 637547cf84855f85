"""Error bounds for approximate queries: rank error for quantiles, relative error for counts."""

import math

import pytest

from quotemill.queries import performance, quality, ticks
from quotemill.queries.inputs_sql import CONFIGURED, RETURNS, TICKS
from tests.support import collect_sorted_rows, run_sql


def assert_close_in_rank(estimates, probabilities, sorted_values, tolerance):
    n = len(sorted_values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - tolerance) * n), 1)
        max_rank = min(math.ceil((probability + tolerance) * n) + 1, n)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_return_quantiles(spark, data_dir):
    sql = f"""
        WITH {RETURNS}, {CONFIGURED}
        SELECT coalesce(kind, 'unknown') AS kind, date_trunc('month', date)::DATE AS month,
            list(daily_return ORDER BY daily_return) AS sorted
        FROM returns LEFT JOIN configured USING (asset_symbol) GROUP BY ALL ORDER BY 1, 2"""
    actual = collect_sorted_rows(performance.approx_return_quantiles(spark, data_dir))
    for row, exact in zip(actual, run_sql(data_dir, sql).to_pylist(), strict=True):
        assert row[:3] == (exact["kind"], exact["month"], len(exact["sorted"]))
        assert_close_in_rank(
            row[3:], (0.01, 0.05, 0.5, 0.95, 0.99), exact["sorted"], 0.001
        )


def test_active_assets(spark, data_dir):
    sql = """
        WITH seen AS (
            SELECT DISTINCT date, asset_symbol FROM raw_prices
            WHERE asset_symbol IS NOT NULL AND isfinite(price) AND price > 0
        )
        SELECT today, count(DISTINCT asset_symbol) FILTER (date = today),
            count(DISTINCT asset_symbol) FILTER (date > today - 30), count(DISTINCT asset_symbol)
        FROM (SELECT DISTINCT date AS today FROM seen)
        JOIN seen ON date BETWEEN today - 364 AND today GROUP BY today ORDER BY today"""
    actual = collect_sorted_rows(quality.approx_active_assets(spark, data_dir))
    for row, exact in zip(actual, run_sql(data_dir, sql).to_pylist(), strict=True):
        as_of_date, *counts = exact.values()
        assert row[0] == as_of_date and row[1:] == pytest.approx(
            counts, rel=0.05, abs=2
        )


def test_tick_delays(spark, data_dir):
    sql = f"""
        WITH {TICKS}
        SELECT asset_symbol, list_sort(list(epoch_us(received_at) // 1000 - timestamp_ms)) AS sorted
        FROM ticks GROUP BY ALL ORDER BY 1"""
    actual = collect_sorted_rows(ticks.approx_tick_delay(spark, data_dir))
    for row, exact in zip(actual, run_sql(data_dir, sql).to_pylist(), strict=True):
        assert row[:3] == (
            exact["asset_symbol"],
            len(exact["sorted"]),
            exact["sorted"][-1],
        )
        assert_close_in_rank(row[3:], (0.5, 0.95, 0.99), exact["sorted"], 0.002)
