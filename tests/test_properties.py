"""Property-based tests for invariants that must hold for any input."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill import MetricSpec
from quotemill.operators.cleaning import clean_prices
from quotemill.operators.metrics import build_metrics
from quotemill.schemas import DELIVERIES
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_price_df,
    collect_sorted_rows,
)

fast_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

deliveries_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", "A ", None]),
        st.sampled_from([day(0), day(1), None]),
        st.none() | st.floats(),
    ),
    min_size=5,
    max_size=40,
)
series = st.lists(st.none() | st.floats(1e-3, 1e3), min_size=25, max_size=40)


@fast_settings
@given(deliveries_strategy, st.randoms())
def test_cleaning_ignores_order_and_duplicates_and_is_idempotent(spark, records, rng):
    rows = [(*row, seq) for seq, row in enumerate(records)]
    latest_by_key = {row[:2]: row for row in rows if None not in row[:2]}
    expected = sorted(
        row for row in latest_by_key.values() if 0 < (row[2] or 0) < math.inf
    )
    cleaned_df = clean_prices(
        make_df(spark, rng.sample(rows * 2, 2 * len(rows)), DELIVERIES)
    )
    assert (
        collect_sorted_rows(cleaned_df)
        == collect_sorted_rows(clean_prices(cleaned_df))
        == expected
    )


@fast_settings
@given(series, series, st.sampled_from([2.0**-30, 4.0, 2.0**40]))
def test_metrics_are_invariant_to_price_scaling(
    spark, asset_prices, benchmark_prices, factor
):
    spec = MetricSpec(horizons=(3,), frames=(20,))
    prices = make_price_df(spark, {"A": asset_prices, "BTC": benchmark_prices})
    scaled_df = prices.withColumn("price", F.col("price") * factor).repartition(4)
    metrics = build_metrics(prices, spec).drop("price")
    assert_same_rows(metrics, build_metrics(scaled_df, spec))
    for row in metrics.collect():
        assert row.corr_btc_20d is None or -1 <= row.corr_btc_20d <= 1
        assert row.asset_symbol != "BTC" or row.rel_r3d in (0, None)
