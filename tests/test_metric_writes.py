"""Metric writes preserve the size-bounded partitions in which the metrics are computed."""

from pathlib import Path

import pytest
from quotemill.operators import metrics
from quotemill.queries import loads
from quotemill.queries.metrics import build_metrics
from tests.support import day, price_rows, write_tables

SYMBOLS = ["BTC", *(f"S{n}" for n in range(39))]
PRICE_ROWS = price_rows(dict.fromkeys(SYMBOLS, [1, 2, 3]))
RAW_ROWS = [(seq, *row, "bars", 1) for seq, row in enumerate(PRICE_ROWS)]
ASSETS = [
    (key, symbol, symbol, "stock", "USD") for key, symbol in enumerate(SYMBOLS, 1)
]


@pytest.fixture
def five_tasks(monkeypatch):
    monkeypatch.setattr(metrics, "MAX_TASK_PRICES", len(RAW_ROWS) // 5)


@pytest.mark.usefixtures("five_tasks", "no_broadcast")
def test_asset_key_lookup_preserves_metrics_partitioning(spark, tmp_path):
    input_dir = write_tables(tmp_path, raw_prices=RAW_ROWS, stored_assets=ASSETS)
    facts = loads.upsert_metrics(spark, input_dir)
    assert facts.count() == len(RAW_ROWS)
    assert len({Path(file).name.split("-")[1] for file in facts.inputFiles()}) == 5


def test_metrics_snapshot_uses_zstd_compression(spark, tmp_path):
    snapshot = build_metrics(spark, write_tables(tmp_path, raw_prices=RAW_ROWS))
    assert snapshot.count() == len(RAW_ROWS)
    assert all(file.endswith(".zstd.parquet") for file in snapshot.inputFiles())
