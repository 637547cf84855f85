from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill import MetricSpec
from quotemill.operators import performance, returns, risk
from quotemill.operators.ewma import with_ewma_volatility
from quotemill.operators.metrics import (
    build_metrics,
    get_latest_risk_metrics,
    on_latest_date,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    make_mixed_calendar_df,
    make_price_df,
    collect_sorted_rows,
)


def random_walk(rng, days, stddev):
    return 100 * np.exp(np.cumsum(rng.normal(0, stddev, days)))


def test_metrics_on_mixed_calendars(spark):
    metrics = build_metrics(make_mixed_calendar_df(spark))
    latest_by_symbol = {
        row.asset_symbol: row for row in metrics.orderBy("date").collect()
    }
    expected = {
        "BTC": (0.076923, 0.166667, 0, 0.112594, 1),
        "STOCK": (0.056604, 0.12, -0.046667, 0.059708, 0.936728),
        "EUR": (-0.017699, 0, -0.203704, 0.013945, -0.283775),
        "USD": (0, 0, -0.166667, 0, None),
    }
    for symbol, row in latest_by_symbol.items():
        actual = (row.daily_return, row.r7d, row.rel_r7d, row.vol_30d, row.corr_btc_30d)
        assert actual == pytest.approx(expected[symbol], abs=1e-6)
        assert (row.r30d, row.vol_90d, row.corr_btc_90d) == (None, None, None)


def test_metrics_are_null_until_minimum_observations(spark):
    prices = make_price_df(
        spark, {"BTC": random_walk(np.random.default_rng(0), 366, 0.02)}
    )
    columns = [
        "daily_return",
        "vol_30d",
        "vol_90d",
        "vol_365d",
        "corr_btc_365d",
        "r365d",
    ]
    first_non_null_dates = [
        F.min(F.when(F.isnotnull(name), F.col("date"))) for name in columns
    ]
    assert build_metrics(prices).agg(*first_non_null_dates).first() == tuple(
        map(day, (1, 5, 15, 60, 60, 365))
    )


def test_rolling_metrics_are_numerically_stable_after_large_spikes(spark):
    rng = np.random.default_rng(1)
    benchmark_prices = random_walk(rng, 200, 0.03)
    asset_prices = np.concatenate(
        [random_walk(rng, 60, 0.3), random_walk(rng, 90, 1e-6), np.full(50, 7.0)]
    )
    asset_prices[[10, 25]] *= 1e6
    metrics = build_metrics(
        make_price_df(spark, {"BTC": benchmark_prices, "A": asset_prices})
    )
    rows = collect_sorted_rows(
        metrics.where("asset_symbol = 'A'"), "date", "vol_30d", "corr_btc_30d"
    )

    x = asset_prices[1:] / asset_prices[:-1] - 1
    y = benchmark_prices[1:] / benchmark_prices[:-1] - 1
    for n in range(30, 180):
        frame_x, frame_y = x[n - 30 : n], y[n - 30 : n]
        assert rows[n][1] == pytest.approx(frame_x.std(ddof=1), rel=1e-7)
        assert rows[n][2] == pytest.approx(
            np.corrcoef(frame_x, frame_y)[0, 1], abs=1e-8
        )
    assert {row[1:] for row in rows[180:]} == {(0.0, None)}


@pytest.mark.parametrize(
    ("symbol", "factor"),
    [("A", 1e-11), ("A", 1e-12), ("A", 1e-15), ("A", 1e-160), ("BTC", 1e-160)],
)
def test_outliers_outside_window_frame_do_not_affect_metrics(spark, symbol, factor):
    rng = np.random.default_rng(5)
    series = {name: random_walk(rng, 400, 0.02) for name in ("A", "BTC")}
    series[symbol][[10, 20]] *= factor
    metrics = build_metrics(make_price_df(spark, series))
    latest_row = collect_by_key(metrics.where(F.col("date") == day(399)))["A"]
    for n in (30, 90, 365):
        x, y = (prices[-n:] / prices[-n - 1 : -1] - 1 for prices in series.values())
        assert latest_row[f"vol_{n}d"] == pytest.approx(x.std(ddof=1), abs=1e-14)
        assert latest_row[f"corr_btc_{n}d"] == pytest.approx(
            np.corrcoef(x, y)[0, 1], abs=1e-14
        )


def test_constant_return_has_zero_volatility_and_null_correlation(spark):
    series = {
        "BTC": random_walk(np.random.default_rng(2), 30, 0.03),
        "A": 1.5 ** np.arange(30),
    }
    metrics = build_metrics(make_price_df(spark, series)).where("asset_symbol = 'A'")
    assert set(collect_sorted_rows(metrics, "vol_30d", "corr_btc_30d")) == {
        (None, None),
        (0.0, None),
    }


def test_latest_risk_metrics_match_latest_rows_of_metrics_table(spark):
    rng = np.random.default_rng(3)
    series = {s: random_walk(rng, 420, 0.02).tolist() for s in ("BTC", "A", "B")}
    series["BTC"][400:405] = [None] * 5
    prices = make_price_df(spark, series)
    returns_df = returns.with_benchmark_return(returns.with_daily_return(prices))
    latest_df = get_latest_risk_metrics(returns.with_relative_returns(returns_df))
    assert_same_rows(on_latest_date(build_metrics(prices)), latest_df)


def test_custom_benchmark_determines_column_names(spark):
    spec = MetricSpec("BRK.B", horizons=(2,), frames=(12, 6))
    metrics = build_metrics(
        make_price_df(spark, {"BRK.B": [1, 2, 4], "A": [1, 1, 3]}), spec
    )
    assert metrics.columns[4:] == [
        "r2d",
        "vol_6d",
        "vol_12d",
        "brk_b_return",
        "corr_brk_b_6d",
        "corr_brk_b_12d",
        "rel_r2d",
    ]
    assert collect_sorted_rows(
        performance.find_best_and_worst_performers(metrics, spec)
    ) == [("2D", "A", -1.0, "A", -1.0)]


def test_best_and_worst_performers_use_latest_date_per_asset(spark):
    summary = performance.find_best_and_worst_performers(
        build_metrics(make_mixed_calendar_df(spark))
    )
    assert collect_sorted_rows(summary, "window", "best_asset", "worst_asset") == [
        ("7D", "STOCK", "EUR")
    ]


def test_best_and_worst_performers_break_ties_by_ascending_symbol(spark):
    prices = make_price_df(spark, dict.fromkeys(["BTC", "b", "B", "a"], range(1, 9)))
    summary = performance.find_best_and_worst_performers(
        returns.with_relative_returns(prices)
    )
    assert collect_sorted_rows(summary) == [("7D", "B", 0.0, "B", 0.0)]


def test_rankings_and_verdict_use_only_latest_date(spark):
    latest_df = on_latest_date(build_metrics(make_mixed_calendar_df(spark)))
    by_volatility = collect_sorted_rows(
        risk.rank_by_volatility(latest_df), "rank_no", "asset_symbol"
    )
    assert by_volatility == [(1, "BTC"), (2, "STOCK"), (3, "USD")]
    assert (
        collect_sorted_rows(
            risk.rank_by_correlation(latest_df), "rank_no", "asset_symbol"
        )
        == by_volatility[:2]
    )
    verdict = risk.compare_benchmark_to_fiat_volatility(latest_df)
    assert collect_sorted_rows(verdict, "date", "fiat_vol_30d", "verdict") == [
        (date(2024, 2, 5), 0, "Bitcoin")
    ]


def test_missing_benchmark_yields_null_relative_metrics_and_fiat_verdict(spark):
    metrics = build_metrics(
        make_mixed_calendar_df(spark).where("asset_symbol != 'BTC'")
    )
    assert set(
        collect_sorted_rows(metrics, "btc_return", "corr_btc_30d", "rel_r7d")
    ) == {(None, None, None)}
    assert performance.find_best_and_worst_performers(metrics).isEmpty()
    assert (
        risk.compare_benchmark_to_fiat_volatility(on_latest_date(metrics))
        .first()
        .verdict
        == risk.FIAT_VERDICT
    )


def test_drawdown_uses_earliest_peak_and_trough(spark):
    series = {"A": [8, 10, 10, 5, 9, 10, 5, 12], "B": [4, 3], "UP": [1, 1, 2]}
    assert collect_sorted_rows(risk.max_drawdown(make_price_df(spark, series))) == [
        ("A", -0.5, day(1), day(3), day(5)),
        ("B", -0.25, day(0), day(1), None),
        ("UP", 0.0, None, None, None),
    ]


def test_calendar_returns_forward_fill_benchmark_price(spark):
    spec = MetricSpec(horizons=(2,))
    prices = make_price_df(spark, {"BTC": [None, 1, 2], "A": [1] * 8})
    returns_df = returns.compute_calendar_returns(prices, spec).where(
        "asset_symbol = 'A'"
    )
    relative_returns = [
        row.rel_r2d for _, row in sorted(collect_by_key(returns_df, "date").items())
    ]
    assert relative_returns == [None, None, None, -1.0, 0.0, 0.0, 0.0, 0.0]


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_matches_recursive_formula_across_blocks(spark, decay):
    prices = random_walk(np.random.default_rng(4), 180, 0.05)
    prices[48:55] = prices[47]
    returns_df = returns.compute_daily_returns(make_price_df(spark, {"A": prices}))
    rows = collect_sorted_rows(
        with_ewma_volatility(returns_df, decay), "date", "daily_return", "ewma_vol"
    )
    variance = rows[0][1] ** 2
    for _, daily_return, ewma_vol in rows:
        variance = decay * variance + (1 - decay) * daily_return**2
        assert ewma_vol == pytest.approx(variance**0.5, rel=1e-12, abs=0)
