"""End-to-end tests for the batch jobs. All responses and prices are synthetic."""

import csv
import json
import math
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotemill import DateRange, JobConfig, MetricSpec, Storage, cli, load_config
from quotemill.operators.cleaning import clean_prices
from quotemill.operators.metrics import build_metrics, on_latest_date
from quotemill.plans import reporting
from quotemill.plans.replay import PriceReplay
from quotemill.queries import investing_sql, performance, performance_sql
from quotemill.schemas import RAW_PRICES
from quotemill.sources.keyed_table import AppendOnlyTable
from tests.support import (
    MIXED_SERIES,
    MIXED_START,
    day,
    make_df,
    make_price_df,
    price_rows,
    read_report_lines,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

LAST_DAY = date(2024, 2, 5)
SHORT_SPEC = MetricSpec(horizons=(3,), frames=(6,))


@pytest.fixture
def config(tmp_path):
    """Job config for 12 days of four assets (feed payloads and raw rows) and one failed request."""
    rows = price_rows(MIXED_SERIES, MIXED_START)

    def get_price_points(symbol):
        series = [
            (datetime(d.year, d.month, d.day, tzinfo=UTC), p)
            for d, s, p in rows
            if s == symbol
        ]
        return [
            (int(event_time.timestamp() * 1000), price) for event_time, price in series
        ]

    def make_bars_payload(symbol):
        return json.dumps(
            {"results": [{"t": t, "c": c} for t, c in get_price_points(symbol)]}
        )

    responses = [
        ("ticks", "bitcoin", 200, json.dumps({"prices": get_price_points("BTC")})),
        ("bars", "STOCK", 200, make_bars_payload("STOCK")),
        ("bars", "C:EURUSD", 200, make_bars_payload("EUR")),
        ("bars", "C:GBPUSD", 503, None),
    ]
    assets = [
        ("BTC", "crypto", "bitcoin"),
        ("STOCK", "stock", None),
        ("EUR", "fx", "EURUSD"),
    ]
    input_dir = write_tables(
        tmp_path / "input",
        feed_payloads=[
            (n, *response, 1, datetime(2024, 2, 6))
            for n, response in enumerate(responses)
        ],
        raw_prices=[(seq, *row, "bars", 1) for seq, row in enumerate(rows)],
        asset_universe=[(n, *asset, "USD") for n, asset in enumerate(assets)],
        asset_listings=[
            (n, symbol, None, None, "USD") for n, symbol in enumerate(MIXED_SERIES)
        ],
    )
    return JobConfig(input_dir, Storage.under(str(tmp_path / "store")), days=12)


def last_benchmark_return(warehouse):
    metrics = warehouse.read_metrics(DateRange(LAST_DAY, LAST_DAY))
    return metrics.where("asset_symbol = 'BTC'").first().r7d


def test_replay_handles_out_of_order_runs(spark, tmp_path):
    replay = PriceReplay(spark, str(tmp_path))
    for run in (2, 1):
        replay.load(
            make_df(
                spark, [(run, day(0), "A", 10.0 + run, f"from {run}", run)], RAW_PRICES
            )
        )
    assert collect_sorted_rows(replay.read()) == [
        ("A", day(0), 12.0, "from 2", 1, 2, 2)
    ]


def test_replay_is_idempotent_across_restarts(spark, tmp_path, monkeypatch):
    prices = {1: 10.0, 2: 11.0, 3: 12.0, 4: -1.0}
    rows = [
        (-run, day(0), "A", price, f"from {run}", run) for run, price in prices.items()
    ]
    raw_df = make_df(spark, rows, RAW_PRICES)
    replay_dir = str(tmp_path)
    assert (
        PriceReplay(spark, replay_dir).load(raw_df, runs_per_load=1, max_loads=1) == 1
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendOnlyTable, "append", lambda *_: 1 / 0)
        PriceReplay(spark, replay_dir).load(raw_df, runs_per_load=1)

    replay = PriceReplay(spark, replay_dir)
    assert replay.load(raw_df, runs_per_load=2) == 2
    assert replay.load(raw_df) == 0
    assert collect_sorted_rows(replay.read()) == [
        ("A", day(0), 12.0, "from 3", 1, 3, 3)
    ]


def test_analysis_report_matches_underlying_queries(spark, data_dir):
    def fetch_rows(sql):
        return run_sql(data_dir, sql).to_pylist()

    def fetch_benchmark_row(sql):
        return next(
            (row for row in fetch_rows(sql) if row["asset_symbol"] == "BTC"),
            {"months": 0},
        )

    (verdict,) = fetch_rows(performance_sql.VOLATILITY_VERDICT)
    expected = {(4, "BTC", "verdict", verdict["verdict"]): None}
    for section, row, names in [
        (2, fetch_benchmark_row(investing_sql.TRAILING_YEAR_VALUE), "final_value"),
        (
            3,
            fetch_benchmark_row(investing_sql.DCA_VS_LUMP_SUM),
            "months units dca_value lump_value",
        ),
        (4, verdict, "btc_vol_30d fiat_vol_30d"),
    ]:
        expected |= {
            (section, "BTC", name, None): row.get(name) for name in names.split()
        }
    for row in fetch_rows(performance_sql.BEST_WORST_VS_BENCHMARK):
        for label in ("best", "worst"):
            expected[1, row["window"], label, row[f"{label}_asset"]] = row[
                f"{label}_rel_vs_btc"
            ]
    for row in fetch_rows(performance_sql.CORRELATION_RANKING):
        for name in ("corr_btc_30d", "corr_btc_90d", "corr_btc_365d"):
            expected[5, row["asset_symbol"], name, None] = row[name]

    report_rows = performance.analysis_report(spark, data_dir).collect()
    assert len(report_rows) == len(expected)
    assert {row[:4]: row.value for row in report_rows} == pytest.approx(expected)
    assert all(row.line.startswith("- ") for row in report_rows)


def test_analysis_reports_insufficient_data(spark, tmp_path):
    metrics = build_metrics(make_price_df(spark, {"A*\nB": [1, 2]}))
    summary = reporting.write_summary(metrics, str(tmp_path))
    reporting.write_analysis(metrics, summary, on_latest_date(metrics), str(tmp_path))
    lines = read_report_lines(tmp_path / "written_analysis")
    assert "No window has enough prices for a comparison yet." in lines
    assert lines[-1].startswith(r"- A\* B: n/a")


@pytest.mark.parametrize(
    ("middle", "winner"), [(1, "monthly buying"), (4, "the lump sum")]
)
def test_analysis_reports_better_of_dca_and_lump_sum(spark, tmp_path, middle, winner):
    metrics = build_metrics(
        make_price_df(spark, {"BTC": [2, middle, 3]}, date(2024, 1, 31))
    )
    summary = reporting.write_summary(metrics, str(tmp_path))
    reporting.write_analysis(metrics, summary, on_latest_date(metrics), str(tmp_path))
    conclusion = f"- For each dollar paid in, **{winner}** came out ahead."
    assert conclusion in read_report_lines(tmp_path / "written_analysis")


def test_csv_reports_preserve_special_characters_in_symbols(spark, tmp_path):
    symbols = [" padded ", 'with "quotes", and comma', "two\nlines", "back\\slash", "Ξ"]
    reporting.write_gap_report(
        make_price_df(spark, dict.fromkeys(symbols, [1])), str(tmp_path)
    )
    (part_file,) = (tmp_path / "missing_days_by_asset").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as file:
        assert [row["asset_symbol"] for row in csv.DictReader(file)] == sorted(symbols)


def test_start_date_without_end_falls_back_to_trailing_range():
    config = load_config(str(Path(__file__).parents[1] / "job.example.toml"))
    trailing = DateRange(date(2024, 3, 16), date(2025, 3, 14))
    assert config.date_range(start=day(0), today=trailing.end) == trailing
    assert config.date_range(day(0), day(1)) == DateRange(day(0), day(1))
    assert config.metrics == MetricSpec()
    with pytest.raises(ValueError, match="positive integers"):
        MetricSpec(frames=(0,))


def test_cli_lists_and_runs_queries(spark, config, tmp_path, capsys):
    cli.main(["list"])
    assert "max_drawdown" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "max_drawdown",
            f"--data={config.input_dir}",
            f"--output={tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").where(F.col("max_drawdown") < 0).count()
        == 3
    )
