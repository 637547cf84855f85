import math
import random
from datetime import date

import pytest

from quotemill.operators import calendars, coverage, quality
from quotemill.operators.cleaning import clean_prices, clean_prices_with_source
from quotemill.schemas import ASSET_UNIVERSE, RAW_PRICES, TRADING_CALENDAR
from tests.support import day, make_df, make_price_df, collect_sorted_rows


def make_raw_prices_df(spark, rows):
    """Build a raw prices DataFrame from (date, symbol, price) tuples in arrival order."""
    return make_df(
        spark, [(seq, *row, "bars", 1) for seq, row in enumerate(rows, 1)], RAW_PRICES
    )


@pytest.fixture
def raw(spark):
    rows = [
        (day(0), "A", 10.0),
        (day(0), "A", 11.0),
        (day(1), "A", 12.0),
        (day(1), "A", -1.0),
        (day(4), "A", 0.0),
        (day(0), "BTC", math.nan),
        (None, "BTC", 5.0),
        (day(0), None, 5.0),
    ]
    return make_raw_prices_df(spark, rows)


def test_quality_report_counts_raw_rows_in_fixed_order(raw):
    assert [tuple(row) for row in quality.build_quality_report(raw).collect()] == [
        ("null_date", 1),
        ("null_asset_symbol", 1),
        ("null_price", 1),
        ("duplicate_rows", 4),
        ("non_positive_prices", 2),
    ]


def test_day_is_dropped_when_latest_row_is_invalid(raw):
    assert collect_sorted_rows(clean_prices(raw), "seq") == [(2,)]
    assert collect_sorted_rows(
        quality.non_positive_prices(raw), "seq", "loses_day"
    ) == [(4, True), (5, True)]


def test_missing_days_are_counted_within_each_group_date_range(spark, raw):
    assert collect_sorted_rows(quality.missing_days(raw)) == [("A", 2), ("BTC", 0)]
    around_epoch = [
        ("x", date(1969, 9, 1)),
        ("x", date(1969, 12, 31)),
        ("x", date(1970, 3, 5)),
    ]
    events_df = make_df(spark, around_epoch * 2, "feed string, seen date")
    report_df = quality.missing_days(events_df, group="feed", day="seen")
    assert report_df.first().asDict() == {"feed": "x", "missing_days": 183}


@pytest.mark.usefixtures("no_broadcast")
def test_duplicate_rows_splits_hot_key_across_tasks_and_keeps_total_count(spark):
    rows = [(day(1), None, 1.0)] * 600 + [(day(n), "A", 2.0) for n in (2, 0, 2, 0, 3)]
    duplicates_df = quality.duplicate_rows(
        make_raw_prices_df(spark, rows), hot_rows=100
    )
    actual = duplicates_df.selectExpr(
        "date", "copies", "spark_partition_id() AS task"
    ).collect()
    expected = [(day(0), 2)] * 2 + [(day(1), 600)] * 600 + [(day(2), 2)] * 2
    assert [(row.date, row.copies) for row in actual] == expected
    assert len({row.task for row in actual if row.copies == 600}) > 1


def test_spikes_require_two_neighbours_and_frozen_prices_require_five_rows(spark):
    series = {
        "A": [50, 1, 2, 1, 2.1, 1, 0.4, None, 1],
        "B": [3, 3, 3, 3, 4, 4, 4, None, 4, 4],
        "USD": [1] * 9,
    }
    assert collect_sorted_rows(
        quality.find_suspect_prices(make_price_df(spark, series))
    ) == [
        ("A", day(4), day(4), "spike", 1, 2.1),
        ("A", day(6), day(6), "spike", 1, 0.4),
        ("B", day(4), day(9), "frozen", 5, 4.0),
    ]


def test_price_on_non_trading_day_does_not_end_gap(spark):
    weekdays = [(day(n), "stock") for n in range(14) if day(n).weekday() < 5]
    calendar_df = make_df(spark, weekdays, TRADING_CALENDAR)
    asset_rows = [(n, symbol, "stock", None, None) for n, symbol in enumerate("ABC")]
    universe_df = make_df(spark, asset_rows, ASSET_UNIVERSE)
    series = {"A": [1, 1, 1, None, None, 1, None, None, 1, 1], "B": [1, 1, 1, 1]}
    prices_df = make_price_df(spark, series)
    gaps_df = calendars.missing_trading_days(prices_df, universe_df, calendar_df)
    assert collect_sorted_rows(gaps_df) == [("A", day(3), day(7), 3)]
    stale_df = calendars.find_stale_assets(prices_df, universe_df, calendar_df)
    assert collect_sorted_rows(stale_df) == [
        ("B", "stock", day(3), 4),
        ("C", "stock", None, None),
    ]


def test_active_asset_estimates_are_within_tolerance_of_exact_counts(spark):
    rng = random.Random(3)
    offsets = [*rng.sample(range(800), 60), 900, 929, 930, 1264, 1265]
    symbols_by_day = {
        n: {f"S{n * 20 + rng.randrange(3000)}" for _ in range(400)} for n in offsets
    }
    rows = [
        (day(n), symbol, 1.0)
        for n, symbols in symbols_by_day.items()
        for symbol in symbols
    ]
    rows += [(day(-9), "BAD", math.nan), (None, "S1", 1.0), (day(900), None, 1.0)]
    estimates = collect_sorted_rows(
        coverage.estimate_active_assets(make_raw_prices_df(spark, rows))
    )

    assert [row[0] for row in estimates] == [day(n) for n in sorted(offsets)]
    for n, (_, *counts) in zip(sorted(offsets), estimates):
        windows = [
            [s for m, s in symbols_by_day.items() if n - days < m <= n]
            for days in (1, 30, 365)
        ]
        assert counts == pytest.approx(
            [len(set().union(*window)) for window in windows], rel=0.03
        )


@pytest.mark.parametrize("max_sources", [2, 3])
def test_latest_source_matches_for_string_and_integer_encoding(
    spark, capsys, max_sources
):
    sources = [
        (0, "bars"),
        (0, "ticks"),
        (1, "ticks"),
        (1, None),
        (2, None),
        (2, ""),
        (3, "bars"),
    ]
    rows = [
        (seq, day(n), "A", 6.0 - seq, source, 1)
        for seq, (n, source) in enumerate(sources)
    ]
    clean_df = clean_prices_with_source(
        make_df(spark, rows, RAW_PRICES), max_sources=max_sources
    )
    clean_df.explain()
    assert ("SortAggregate" in capsys.readouterr().out) == (max_sources == 2)
    actual = collect_sorted_rows(clean_df, "date", "price", "source")
    assert actual == [(day(0), 5, "ticks"), (day(1), 3, None), (day(2), 1, "")]
