"""Ingestion tests. All feed payloads, including malformed ones, are synthetic."""

from datetime import date, datetime

import pytest
from quotemill.operators import universe
from quotemill.schemas import ASSET_UNIVERSE, FEED_PAYLOADS
from tests.support import day, make_df, collect_sorted_rows

NEW_YEAR_MS = 1_704_067_200_000
SINGLE_BAR_PAYLOAD = f'{{"results":[{{"t":{NEW_YEAR_MS},"c":10.5}}]}}'


def make_payloads_df(spark, *responses):
    """Build one run's payloads from (feed, provider symbol, HTTP status, body) tuples."""
    rows = [
        (seq, *response, 1, datetime(2024, 1, 2))
        for seq, response in enumerate(responses)
    ]
    return make_df(spark, rows, FEED_PAYLOADS)


def test_configured_currency_pair_matches_with_or_without_prefix(spark):
    entries = [(1, "EUR", "fx", "EURUSD", None), (2, "EURO", "fx", "C:EURUSD", None)]
    payloads_df = make_payloads_df(
        spark,
        ("bars", "C:EURUSD", 200, SINGLE_BAR_PAYLOAD),
        ("bars", "EURUSD", 200, SINGLE_BAR_PAYLOAD),
    )
    matched_df = universe.with_asset_symbol(
        payloads_df, make_df(spark, entries, ASSET_UNIVERSE)
    )
    assert collect_sorted_rows(matched_df, "payload_seq", "asset_symbol") == [
        (0, "EUR"),
        (0, "EURO"),
        (1, None),
    ]
