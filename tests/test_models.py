"""Validate fitted models against brute-force results or synthetic prices with known ground truth."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.models import regimes, risk_profiles, volatility_forecast
from quotemill.models.tick_anomalies import (
    estimate_deviations,
    score_ticks,
    with_expected_price,
)
from quotemill.operators.returns import compute_daily_returns, compute_paired_returns
from quotemill.queries import models
from quotemill.queries.inputs_sql import PRICES, RETURNS
from quotemill.queries.performance_sql import PAIRED_RETURNS
from quotemill.schemas import PRICE_TICKS
from quotemill.sources.scratch import stage
from tests.support import (
    assert_same_table,
    collect_by_key,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
    run_sql,
)

CUTOFF = date(2025, 3, 1)
POINTS_SCHEMA = "asset_symbol string, volatility double, correlation double"


def prices_from_log_returns(spark, log_returns):
    """Build prices from daily log returns, one row per asset with the benchmark first."""
    symbols = ["BTC", *[f"S{n}" for n in range(1, len(log_returns))]]
    return make_price_df(
        spark, dict(zip(symbols, np.exp(np.cumsum(log_returns, axis=1))))
    )


def garch_likelihood(returns, alpha, beta):
    long_run_variance = variance = np.mean(np.square(returns))
    log_likelihood = 0
    for daily_return in returns:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(variance) + daily_return**2 / variance
        )
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * daily_return**2
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_are_consistent_and_no_worse_than_grid_search(spark, data_dir):
    sql = f"""
        WITH {RETURNS}
        SELECT asset_symbol, list(daily_return ORDER BY date) AS changes FROM returns
        GROUP BY ALL HAVING count(*) >= 250 AND bool_or(daily_return <> 0)"""
    series = {
        row["asset_symbol"]: row["changes"]
        for row in run_sql(data_dir, sql).to_pylist()
    }
    fits = collect_by_key(models.garch_volatility_fit(spark, data_dir))
    grid = np.array([(a, b) for a in range(20) for b in range(20) if a + b < 20]).T / 20

    assert fits.keys() == series.keys()
    for symbol, fit in fits.items():
        assert fit.returns == len(series[symbol])
        assert min(fit.a, fit.b) >= 0 and fit.a + fit.b <= 0.999
        recomputed = garch_likelihood(series[symbol], fit.a, fit.b)
        assert (fit.log_likelihood, fit.next_vol) == pytest.approx(recomputed, rel=1e-9)
        assert (
            fit.log_likelihood
            >= garch_likelihood(series[symbol], *grid)[0].max() - 1e-6
        )


def test_forecasts_include_correct_trailing_and_realised_volatility(spark, data_dir):
    sql = f"""
        WITH {RETURNS}
        SELECT asset_symbol, date,
            stddev_samp(daily_return) OVER (history ROWS 29 PRECEDING) AS vol_30d,
            stddev_samp(daily_return) OVER (history ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)
                AS actual_vol
        FROM returns WINDOW history AS (PARTITION BY asset_symbol ORDER BY date)
        QUALIFY date >= '2024-07-01' AND row_number() OVER history >= 90
            AND lead(date, 30) OVER history IS NOT NULL
            AND date = max(date) OVER (PARTITION BY asset_symbol, date_trunc('month', date))"""
    forecasts = models.volatility_forecast(spark, data_dir)
    assert_same_table(forecasts.drop("forecast_vol").toArrow(), run_sql(data_dir, sql))
    assert all(
        0 <= value < math.inf
        for (value,) in collect_sorted_rows(forecasts, "forecast_vol")
    )
    errors = volatility_forecast.forecast_errors(forecasts).first()
    assert errors.outcomes < 500 or errors.model <= 0.95 * errors.carried


def test_forecast_beats_naive_baseline_without_lookahead_bias(spark, tmp_path):
    def train_and_forecast(log_returns, name):
        returns_df = compute_daily_returns(prices_from_log_returns(spark, log_returns))
        samples = stage(volatility_forecast.month_end_samples(returns_df))
        volatility_forecast.train(samples, CUTOFF, f"{tmp_path}/{name}")
        holdout_df = samples.where(F.col("date") >= CUTOFF)
        return volatility_forecast.forecast(holdout_df, f"{tmp_path}/{name}")

    rng = np.random.default_rng(7)
    vol_scales = np.repeat(rng.lognormal(0, 0.4, (60, 35)), 20, axis=1)
    log_returns = (
        rng.normal(size=vol_scales.shape)
        * vol_scales
        * rng.uniform(0.005, 0.05, (60, 1))
    )
    original_df = train_and_forecast(log_returns, "original")
    errors = volatility_forecast.forecast_errors(original_df).first()
    assert errors.outcomes > 400 and errors.model < 0.8 * errors.carried

    log_returns[:, 520:] *= 3
    pre_change_forecasts = [
        {row[:2]: row.forecast_vol for row in df.collect() if row.date < day(520)}
        for df in (original_df, train_and_forecast(log_returns, "altered"))
    ]
    assert len(pre_change_forecasts[0]) == 180
    assert pre_change_forecasts[1] == pytest.approx(pre_change_forecasts[0], rel=1e-9)


def test_outperformance_scores_cover_all_eligible_prices_from_training_cutoff(
    spark, data_dir
):
    sql = f"""
        WITH {PRICES} SELECT asset_symbol, date FROM prices
        WHERE date >= '{models.TRAINING_CUTOFF}' AND asset_symbol NOT IN ('BTC', 'USD')"""
    scores = models.outperformance_odds(spark, data_dir).toArrow()
    assert_same_table(scores.select(["asset_symbol", "date"]), run_sql(data_dir, sql))
    assert all(0 < probability < 1 for probability in scores["probability"].to_pylist())


def test_risk_clusters_are_compact_converged_and_ordered_by_volatility(spark, data_dir):
    sql = f"""
        WITH {PAIRED_RETURNS}
        SELECT asset_symbol, stddev_samp(y) AS volatility, corr(y, x) AS corr_btc FROM paired
        GROUP BY ALL HAVING count(*) >= 60 AND min(x) < max(x) AND min(y) < max(y)"""
    result = models.risk_profile_clusters(spark, data_dir).toArrow()
    assert_same_table(result.drop_columns("cluster"), run_sql(data_dir, sql))
    if len(result) == 0:
        return

    assets = result.to_pandas()
    points = np.column_stack([np.log(assets.volatility), assets.corr_btc])
    points /= points.std(axis=0)
    centroids = np.array(
        [points[assets.cluster == n].mean(axis=0) for n in range(1, 6)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == assets.cluster).mean() >= 0.98
    assert squared_distances.min(axis=1).mean() <= 0.35 * points.var(axis=0).sum()
    assert assets.groupby("cluster").volatility.mean().is_monotonic_increasing


@pytest.mark.parametrize("distinct", [1, 3])
def test_small_input_gets_one_cluster_per_point_and_new_assets_use_nearest(
    spark, tmp_path, distinct
):
    points = [("calm", 0.01, 0.5), ("close", 0.0101, 0.5), ("wild", 0.3, -0.2)][
        :distinct
    ]
    risk_profiles.train(make_df(spark, points * 4, POINTS_SCHEMA), f"{tmp_path}/model")
    assets = make_df(spark, [*points, ("new", 0.5, -0.3)], POINTS_SCHEMA)
    assignments = collect_sorted_rows(
        risk_profiles.assign_clusters(assets, f"{tmp_path}/model"),
        "volatility",
        "cluster",
    )
    assert [cluster for _, cluster in assignments] == [
        *range(1, distinct + 1),
        distinct,
    ]


def test_recovers_simulated_regimes_and_betas(spark):
    rng = np.random.default_rng(9)
    is_turbulent = np.repeat([False, True, False, True, False], [120, 50, 150, 70, 110])
    market_returns = rng.normal(0, np.where(is_turbulent, 0.03, 0.012))
    noise = rng.normal(0, np.where(is_turbulent, 0.02, 0.01), (20, 500))
    prices = prices_from_log_returns(
        spark,
        np.vstack(
            [market_returns, np.where(is_turbulent, 1.2, 0.4) * market_returns + noise]
        ),
    )
    regimes_df = regimes.daily_regimes(regimes.daily_stress(prices))

    predicted = np.array(
        [
            regime == "turbulent"
            for _, regime in collect_sorted_rows(regimes_df, "date", "regime")
        ]
    )
    assert (predicted == is_turbulent[1:]).mean() > 0.95
    exposure = regimes.exposure_by_regime(compute_paired_returns(prices), regimes_df)
    betas = dict(collect_sorted_rows(exposure.groupBy("regime").agg(F.median("beta"))))
    assert betas == pytest.approx({"calm": 0.4, "turbulent": 1.2}, abs=0.1)


def test_turbulent_regime_has_higher_mean_stress(spark, data_dir):
    regimes_df = models.market_regime_days(spark, data_dir)
    mean_stress = [
        level
        for _, level in collect_sorted_rows(
            regimes_df.groupBy("regime").agg(F.avg("stress"))
        )
    ]
    assert mean_stress == sorted(mean_stress)
    benchmark = models.market_regimes(spark, data_dir).where("asset_symbol = 'BTC'")
    assert collect_sorted_rows(benchmark, "beta", "corr_btc") == [
        pytest.approx((1, 1))
    ] * len(mean_stress)


def test_flags_bad_prints_using_per_asset_scale_and_ignores_level_shifts(spark):
    rng = np.random.default_rng(10)
    rows = []
    bad_tick_seqs = set()
    for symbol, stddev, error_factor in [("CALM", 1e-4, 1.01), ("WILD", 1e-2, 0.1)]:
        true_prices = np.exp(rng.normal(0, stddev, 600).cumsum())
        true_prices[300:] *= 2
        for n, true_price in enumerate(true_prices):
            if is_bad := n in (0, 100, 101, 450, 599):
                bad_tick_seqs.add(len(rows))
            price = true_price * error_factor if is_bad else true_price
            rows.append((len(rows), symbol, n * 600_000, price, datetime(2024, 1, 1)))
    invalid_rows = [
        (-1, None, 0, 1.0),
        (-2, "CALM", None, 1.0),
        (-3, "CALM", 0, math.nan),
    ]
    rows += [(*row, datetime(2024, 1, 1)) for row in invalid_rows]

    scores = collect_by_key(
        score_ticks(make_df(spark, rows + rows[:200], PRICE_TICKS)), "tick_seq"
    )
    assert len(scores) == len(rows)
    assert {seq for seq, row in scores.items() if row.is_bad_print} == bad_tick_seqs | {
        -1,
        -2,
        -3,
    }


def test_flags_trailing_bad_prints_but_not_level_shifts_or_post_outage_moves(spark):
    # Trailing ticks per symbol, as (minutes since previous tick, price, is bad print).
    trailing_ticks = {
        "ONE_LOW": [(10, 10, True)],
        "TWO_LOW": [(10, 10, True)] * 2,
        "ONE_HIGH": [(10, 1000, True)],
        "TWO_HIGH": [(10, 1000, True), (0.1, 1000, True)],
        "JUMP": [(10, 150, False)] * 3,
        "BUSY_JUMP": [(10, 150, False)] + [(0.1, 150, False)] * 6,
        "OUTAGE": [(180, 150, False)],
        "SHORT_STRETCH": [(180, 150, False), (10, 15, True), (10, 150, False)],
    }
    rng = np.random.default_rng(11)
    rows = []
    bad_tick_seqs = set()
    for symbol, ticks in trailing_ticks.items():
        timestamp_ms = 0
        for minutes, price, is_bad in [(10, 100, False)] * 50 + ticks:
            timestamp_ms += int(minutes * 60_000)
            if is_bad:
                bad_tick_seqs.add(len(rows))
            rows.append(
                (
                    len(rows),
                    symbol,
                    timestamp_ms,
                    rng.normal(price, 0.1),
                    datetime(2024, 1, 1),
                )
            )
    flagged_df = score_ticks(make_df(spark, rows, PRICE_TICKS)).where("is_bad_print")
    assert {row.tick_seq for row in flagged_df.collect()} == bad_tick_seqs


def test_new_ticks_are_scored_with_previously_fitted_deviations(spark):
    def make_ticks_df(symbol, prices):
        rows = [
            (n, symbol, n * 1000, p, datetime(2024, 1, 1)) for n, p in enumerate(prices)
        ]
        return make_df(spark, rows, PRICE_TICKS)

    deviations = estimate_deviations(
        with_expected_price(make_ticks_df("KNOWN", [100.0, 100.01] * 20))
    )
    new_ticks = make_ticks_df("KNOWN", [100.0, 105.0, 100.0]).union(
        make_ticks_df("NEW", [100.0, 105.0, 100.0])
    )
    flagged_df = score_ticks(new_ticks, deviations).where("is_bad_print")
    assert collect_sorted_rows(flagged_df, "asset_symbol", "price") == [
        ("KNOWN", 105.0)
    ]


def test_every_tick_is_scored_once(spark, data_dir):
    scores = models.tick_anomaly_scores(spark, data_dir).select("tick_seq")
    expected = run_sql(data_dir, "SELECT DISTINCT tick_seq FROM price_ticks")
    assert_same_table(scores.toArrow(), expected)
