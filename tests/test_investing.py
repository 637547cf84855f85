import math
from datetime import date, timedelta
from itertools import combinations, groupby

import numpy as np
import pytest

from quotemill.operators import currencies, holdings, portfolios, scenarios
from quotemill.operators.returns import compute_daily_returns
from quotemill.queries import investing
from quotemill.queries.investing_sql import PURCHASES
from quotemill.schemas import ASSET_UNIVERSE, INVESTMENT_PLANS
from tests.support import (
    collect_by_key,
    day,
    make_df,
    make_mixed_calendar_df,
    make_price_df,
    collect_sorted_rows,
    run_sql,
)


def test_buy_and_hold_uses_nearest_prices_within_range(spark):
    result_df = scenarios.buy_and_hold(
        make_mixed_calendar_df(spark), 1000, date(2024, 1, 27), date(2024, 2, 4)
    )
    values = dict(collect_sorted_rows(result_df, "asset_symbol", "final_value"))
    expected = {"BTC": 1313.131313, "STOCK": 981.481481, "EUR": 991.071429, "USD": 1000}
    assert values == pytest.approx(expected)


def test_range_within_price_gap_has_buy_date_after_sell_date(spark):
    weekend = date(2024, 1, 27), date(2024, 1, 28)
    rows = [
        (1, 1, "STOCK", "lump", 1000.0, *weekend),
        (2, 1, "STOCK", "monthly", 10.0, *weekend),
    ]
    plans = make_df(spark, rows, INVESTMENT_PLANS)
    prices = make_mixed_calendar_df(spark)
    lump_sum = portfolios.value_lump_sum_plans(plans, prices).first()
    assert (lump_sum.buy_price, lump_sum.sell_price) == (54, 51)
    assert lump_sum.final_value == pytest.approx(944.444444)
    assert collect_sorted_rows(portfolios.value_monthly_plans(plans, prices)) == [
        (2, 0, 0.0, None, None)
    ]
    assert portfolios.value_portfolios_at_month_end(plans, prices).isEmpty()


def test_dca_buys_in_every_calendar_month_in_range(spark):
    outcomes = collect_by_key(
        scenarios.compare_dca_to_lump_sum(make_mixed_calendar_df(spark))
    )
    assert outcomes["BTC"][1:] == pytest.approx((2, 200, 2, 280, 1680))
    assert outcomes["EUR"][3:5] == pytest.approx((180.194805, 200.016234))


def test_portfolio_valuation_forward_fills_halted_asset_price(spark):
    prices = make_price_df(spark, {"A": [10, 20], "B": [None] * 70 + [5]})
    rows = [
        (1, 7, "A", "monthly", 100.0, None, None),
        (2, 7, "B", "lump", 50.0, None, None),
    ]
    values = portfolios.value_portfolios_at_month_end(
        make_df(spark, rows, INVESTMENT_PLANS), prices
    )
    assert collect_sorted_rows(values, "month", "invested", "market_value") == [
        (date(2024, 1, 1), 100, 200),
        (date(2024, 2, 1), 100, 200),
        (date(2024, 3, 1), 150, 250),
    ]


def test_money_weighted_returns_match_bisection(spark, data_dir):
    sql = f"""
        WITH {PURCHASES}
        SELECT plan_id, date, last_price / price AS growth, amount, value_date
        FROM purchases WHERE style = 'monthly' ORDER BY ALL"""
    purchases_by_plan = groupby(
        run_sql(data_dir, sql).to_pylist(), key=lambda row: row["plan_id"]
    )
    plans = {plan_id: list(rows) for plan_id, rows in purchases_by_plan}
    plans = {
        plan_id: rows
        for plan_id, rows in plans.items()
        if rows[0]["date"] < rows[0]["value_date"]
    }
    results = collect_by_key(
        investing.money_weighted_return(spark, data_dir), "plan_id"
    )

    assert results.keys() == plans.keys()
    for plan_id, rows in plans.items():
        years = np.array([(row["value_date"] - row["date"]).days / 365 for row in rows])
        growth = sum(row["growth"] for row in rows)
        low, high = -1e5, 1e5
        for _ in range(80):
            mid = (low + high) / 2
            too_high = np.logaddexp.reduce(mid * years) > math.log(growth)
            low, high = (low, mid) if too_high else (mid, high)
        assert results[plan_id].value_date == rows[0]["value_date"]
        assert results[plan_id].final_value == pytest.approx(growth * rows[0]["amount"])
        assert results[plan_id].annual_log_rate == pytest.approx(low, abs=1e-9)


@pytest.mark.parametrize("last_price", [1e-30, 1.0, 1e30])
def test_money_weighted_return_is_unbounded(spark, last_price):
    prices = make_price_df(spark, {"A": [1.0] * 732 + [last_price]})
    plans = make_df(
        spark, [(1, None, "A", "monthly", 1.0, None, None)], INVESTMENT_PLANS
    )
    result = portfolios.compute_money_weighted_returns(plans, prices).first()
    buy_dates = [day(n) for n in range(732) if day(n).day == 1]
    years = np.array(
        [(result.value_date - buy_date) / timedelta(days=365) for buy_date in buy_dates]
    )
    log_future_value = np.logaddexp.reduce(result.annual_log_rate * years)
    assert log_future_value == pytest.approx(math.log(result.final_value), abs=1e-10)


@pytest.mark.usefixtures("no_broadcast")
def test_tiling_yields_unique_holding_pairs_with_exact_correlations(spark):
    rng = np.random.default_rng(5)
    series = {f"S{n:02}": np.exp(rng.normal(0, 0.02, 70).cumsum()) for n in range(14)}
    positions = [(1, symbol) for symbol in [*series, "S00", "UNPRICED", None]] + [
        (2, "S01"),
        (2, "S02"),
    ]
    rows = [
        (n, *position, "lump", 1.0, None, None) for n, position in enumerate(positions)
    ]
    pairs = holdings.co_held_pairs(
        make_df(spark, rows, INVESTMENT_PLANS), part_holdings=4
    )
    returns_df = compute_daily_returns(make_price_df(spark, series))
    actual = collect_sorted_rows(
        holdings.with_pair_correlation(pairs, returns_df, block_assets=2)
    )

    assert [row[:2] for row in actual] == list(combinations([*series, "UNPRICED"], 2))
    returns = {
        symbol: prices[1:] / prices[:-1] - 1 for symbol, prices in series.items()
    }
    for a, b, portfolio_count, *stats in actual:
        assert portfolio_count == (2 if (a, b) == ("S01", "S02") else 1)
        expected = (
            [69, np.corrcoef(returns[a], returns[b])[0, 1]]
            if b in series
            else [0, None]
        )
        assert stats == pytest.approx(expected)


def test_series_is_replicated_at_most_once_per_holding(spark):
    positions = [
        (portfolio, f"S{portfolio}-{n}") for portfolio in range(30) for n in range(8)
    ]
    plans = make_df(spark, positions, "portfolio_id long, asset_symbol string")
    tiled_pairs = holdings.merge_pair_tiles(
        holdings.co_held_pairs(plans), block_assets=8
    ).collect()
    replicas = {
        (pair.tile, symbol)
        for pair in tiled_pairs
        for symbol in (pair.asset_a, pair.asset_b)
    }
    assert (len(tiled_pairs), len(replicas)) == (30 * 28, len(positions))
    assert len({pair.tile for pair in tiled_pairs}) > 5


def test_pair_correlation_accepts_pairs_without_portfolio(spark):
    pairs = make_df(spark, [("A", "B")], "asset_a string, asset_b string")
    returns_df = compute_daily_returns(
        make_price_df(spark, {"A": [1, 2, 3, 9], "B": [2, 4, 6, 18]})
    )
    actual = collect_sorted_rows(
        holdings.with_pair_correlation(pairs, returns_df, min_days=3)
    )
    assert actual == [("A", "B", 3, pytest.approx(1))]


def test_resolves_long_quote_chains_and_detects_cycles(spark):
    chain = {f"C{n}": f"C{n - 1}" if n else None for n in range(40)}
    edges = chain | {
        "X": "Y",
        "Y": "Z",
        "Z": "X",
        "TAIL": "X",
        "LOST": "usd",
        "BLANK": "C3",
    }
    entries = [
        (n, symbol, "crypto", None, edges[symbol]) for n, symbol in enumerate(edges)
    ]
    prices = make_price_df(spark, dict.fromkeys(edges.keys() - {"BLANK"}, [9, 2]))
    resolved_df = currencies.resolve_quote_chains(
        prices, make_df(spark, entries, ASSET_UNIVERSE)
    )
    resolved = {row[0]: row[1:] for row in collect_sorted_rows(resolved_df)}
    assert [resolved[s] for s in chain] == [
        ("resolved", n, 2.0**n) for n in range(1, 41)
    ]
    assert {resolved[symbol] for symbol in ("X", "Y", "Z", "TAIL")} == {
        ("cycle", None, None)
    }
    assert resolved["LOST"] == ("unknown", None, None)
    assert resolved["BLANK"] == ("resolved", 5, None)
