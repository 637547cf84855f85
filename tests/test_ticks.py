"""Tests for intraday operators at time bucket boundaries. All ticks are synthetic."""

import math
from datetime import date, datetime

import pytest

from quotemill.functions.dates import DAY_MS, HOUR_MS, MINUTE_MS
from quotemill.operators import ticks
from quotemill.schemas import PRICE_TICKS
from quotemill.streaming.alerts import LAST_ACCEPTED_SCHEMA, detect_price_jumps
from tests.support import make_df, make_price_df, collect_sorted_rows

EPOCH = date(1970, 1, 1)


def make_duplicated_ticks_df(spark, *rows):
    """Build ticks from (symbol, epoch ms, price) tuples in arrival order, including each twice."""
    tick_rows = [
        (seq, *row, datetime(1970, 1, 2)) for seq, row in enumerate(rows, start=1)
    ]
    return make_df(spark, tick_rows * 2, PRICE_TICKS)


def test_last_arrival_can_differ_from_event_time_close(spark):
    ticks_df = make_duplicated_ticks_df(
        spark, ("A", 20, 100.4), ("A", 10, 7.0), ("A", DAY_MS, 9.0)
    )
    last_arrival_df = ticks.get_last_arrival_per_day(ticks_df)
    assert collect_sorted_rows(last_arrival_df, "tick_seq", "price", "ticks") == [
        (2, 7.0, 2),
        (3, 9.0, 1),
    ]
    reconciled_df = ticks.reconcile_closes(
        ticks_df, make_price_df(spark, {"A": [100]}, EPOCH)
    )
    assert collect_sorted_rows(reconciled_df, "status", "tick_close") == [
        ("match", 100.4),
        ("no_daily", 9.0),
    ]


def test_benchmark_quote_is_valid_for_exactly_one_hour_across_midnight(spark):
    quote_ms = DAY_MS - 1
    timestamps = [quote_ms - 1, quote_ms, quote_ms + HOUR_MS, quote_ms + HOUR_MS + 1]
    asset_ticks = [("A", ms, 6.0) for ms in timestamps]
    ticks_df = make_duplicated_ticks_df(
        spark, *asset_ticks, ("BTC", quote_ms, 2.0), ("BTC", quote_ms, 3.0)
    )
    converted_df = ticks.ticks_in_benchmark_units(ticks_df)
    assert collect_sorted_rows(
        converted_df, "tick_seq", "btc_tick_seq", "price_in_btc"
    ) == [
        (1, None, None),
        (2, 6, 2.0),
        (3, 6, 2.0),
        (4, None, None),
    ]


def test_out_of_range_timestamps_are_included_when_output_has_no_date(spark):
    epoch_micros = 1_740_000_000_000_000
    min_long = -(2**63)
    price_points = [(min_long, 5.0), (0, 6.0), (epoch_micros, 8.0)]
    ticks_df = make_duplicated_ticks_df(
        spark, *[("A", *point) for point in price_points], ("BTC", epoch_micros, 2.0)
    )
    delays_df = ticks.compute_arrival_delays(ticks_df)
    assert collect_sorted_rows(delays_df, "asset_symbol", "ticks") == [
        ("A", 3),
        ("BTC", 1),
    ]
    converted_df = ticks.ticks_in_benchmark_units(ticks_df)
    assert collect_sorted_rows(converted_df, "tick_seq", "price_in_btc") == [
        (1, None),
        (2, None),
        (3, 4.0),
    ]
    assert collect_sorted_rows(
        ticks.compute_realised_volatility(ticks_df), "date", "slots"
    ) == [(EPOCH, 1)]


def test_realised_volatility_skips_empty_buckets_and_resets_daily(spark):
    bucket_ms = 5 * MINUTE_MS
    prices = {
        0: 50.0,
        bucket_ms - 1: 1.0,
        bucket_ms: 2.0,
        9 * bucket_ms: 1.0,
        DAY_MS: 8.0,
    }
    volatility_df = ticks.compute_realised_volatility(
        make_duplicated_ticks_df(spark, *[("A", *point) for point in prices.items()])
    )
    single_bucket_day, multi_bucket_day = collect_sorted_rows(
        volatility_df, "slots", "realised_vol"
    )
    assert single_bucket_day == (1, None)
    assert multi_bucket_day == pytest.approx((3, math.sqrt(2) * math.log(2)))


@pytest.mark.parametrize("chunk_bits", [1, 20])
def test_out_of_order_tick_does_not_alert_or_update_reference_price(spark, chunk_bits):
    price_points = [
        (5, 500.0),
        (10, 104.0),
        (20, 110.0),
        (15, 1.0),
        (20, 100.0),
        (21, 105.0),
    ]
    batch_df = make_duplicated_ticks_df(
        spark, *[("A", *point) for point in price_points]
    ).distinct()
    last_accepted_df = make_df(spark, [("A", (10, 0, 100.0))], LAST_ACCEPTED_SCHEMA)
    alerts_df = detect_price_jumps(batch_df, last_accepted_df, 0.05, chunk_bits)
    assert collect_sorted_rows(alerts_df, "tick_seq", "previous_price", "price") == [
        (3, 104, 110),
        (5, 110, 100),
    ]
