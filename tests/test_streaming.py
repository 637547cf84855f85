"""Tests for streaming jobs under failures and out-of-order input. All rows are synthetic."""

import math
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill import MetricSpec, cli
from quotemill.queries import streams_sql
from quotemill.schemas import PRICE_TICKS
from quotemill.streaming.alerts import PriceJumpAlerts
from quotemill.streaming.candles import HourlyCandles, HourlyRelativeReturns
from quotemill.streaming.closes import DailyCloses
from quotemill.streaming.prices import LatestMetrics, PayloadPrices
from quotemill.streaming.quality import QualityCounters
from quotemill.streaming.sessions import FeedSessions
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_same_table,
    day,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

HOUR_MS = 3_600_000
NEW_YEAR_MS = 1_704_067_200_000

JOBS = {
    PayloadPrices: ("feed_payloads", streams_sql.STREAM_PAYLOADS_TO_PRICES),
    LatestMetrics: ("raw_prices", streams_sql.STREAM_LATEST_METRICS),
    QualityCounters: ("raw_prices", streams_sql.STREAM_QUALITY_COUNTERS),
    DailyCloses: ("price_ticks", streams_sql.STREAM_DAILY_CLOSE),
    HourlyCandles: ("price_ticks", streams_sql.STREAM_HOURLY_CANDLES),
    HourlyRelativeReturns: ("price_ticks", streams_sql.STREAM_HOURLY_VS_BENCHMARK),
    PriceJumpAlerts: ("price_ticks", streams_sql.STREAM_PRICE_JUMP_ALERTS),
    FeedSessions: ("price_ticks", streams_sql.STREAM_FEED_SESSIONS),
}


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes rows to a new landing file and runs a job to completion."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, rows):
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, job.input_schema), landing_dir / file_name
        )
        job.start(str(landing_dir)).awaitTermination()

    return write_and_run


def make_tick(seq, hours, price=1.0, received_at=datetime(2024, 1, 1)):
    return (seq, "A", NEW_YEAR_MS + int(hours * HOUR_MS), price, received_at)


@pytest.mark.parametrize("job_class", JOBS)
def test_output_is_unaffected_by_out_of_order_empty_and_replayed_batches(
    spark, tmp_path, deliver, job_class
):
    class FailAfterPublishJob(job_class):
        def publish(self, batch, batch_id):
            super().publish(batch, batch_id)
            raise OSError("lost before the batch was committed")

    table_name, sql = JOBS[job_class]
    rows = odd_tables.generate_tables()[table_name]
    random.Random(1).shuffle(rows)
    if job_class is PriceJumpAlerts:
        rows.sort(key=lambda row: row[0])
        rows += rows[:50]
    job_dir = str(tmp_path / "job")
    midpoint = len(rows) // 2

    deliver(job_class(spark, job_dir), rows[:midpoint])
    deliver(job_class(spark, job_dir), [])
    with pytest.raises(StreamingQueryException, match="lost before"):
        deliver(FailAfterPublishJob(spark, job_dir), rows[midpoint:])
    restarted_job = job_class(spark, job_dir)
    restarted_job.start(str(tmp_path / "landing")).awaitTermination()

    expected = run_sql(write_tables(tmp_path / "input", **{table_name: rows}), sql)
    assert len(expected) > 0
    assert_same_table(restarted_job.read().toArrow(), expected)


def test_late_tick_merges_two_sessions(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    tick_counts = []
    for batch_id, rows in enumerate(
        [[make_tick(1, 0), make_tick(2, 2)], [make_tick(3, 1), make_tick(1, 0)]]
    ):
        pq.write_table(
            make_arrow_table(rows, PRICE_TICKS), landing_dir / f"{batch_id}.parquet"
        )
        cli.main(
            ["stream", "sessions", f"--landing={landing_dir}", f"--folder={job_dir}"]
        )
        tick_counts.append(
            collect_sorted_rows(FeedSessions(spark, job_dir).read(), "ticks")
        )
    assert tick_counts == [[(1,), (1,)], [(3,)]]


def test_extending_session_does_not_rewrite_earlier_partitions(
    spark, tmp_path, deliver
):
    job = FeedSessions(spark, str(tmp_path / "job"))
    first_partition = tmp_path / "job/sessions/day_key=20240101"

    def collect_sessions():
        columns = [f"(first_ms - {NEW_YEAR_MS}) div {HOUR_MS}", "ticks"]
        return collect_sorted_rows(job.read().selectExpr(*columns))

    deliver(job, [make_tick(hour, hour) for hour in range(120) if hour != 48])
    assert collect_sessions() == [(0, 48), (49, 71)]
    files_before = set(first_partition.iterdir())
    deliver(job, [make_tick(120, 120), make_tick(300, 300)])
    assert collect_sessions() == [(0, 48), (49, 72), (300, 1)]
    deliver(job, [make_tick(400, 48)])
    assert collect_sessions() == [(0, 121), (300, 1)]
    assert set(first_partition.iterdir()) == files_before


def test_late_and_invalid_ticks_are_quarantined(spark, tmp_path, deliver):
    deadline = datetime(2024, 1, 2, 1)
    late_tick = make_tick(2, 23.5, 11.0, deadline.replace(microsecond=1))
    job = DailyCloses(spark, str(tmp_path / "job"))
    deliver(
        job,
        [
            make_tick(1, 23, 10.0, deadline),
            late_tick,
            late_tick,
            make_tick(3, 23.9, None),
        ],
    )
    assert collect_sorted_rows(job.read()) == [("A", day(0), 10.0, 1, 1, True)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.folder}/late_ticks"), "tick_seq"
    ) == [(2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.folder}/invalid_ticks"), "tick_seq"
    ) == [(3,)]


def test_rejected_responses_are_quarantined_with_their_status(spark, tmp_path, deliver):
    job = PayloadPrices(spark, str(tmp_path / "job"))
    deliver(job, [(1, "bars", "A", 200, "<html>", 1, datetime(2024, 1, 1))])
    quarantine_df = spark.read.parquet(f"{job.folder}/quarantine")
    assert collect_sorted_rows(quarantine_df, "payload", "status") == [
        ("<html>", "malformed")
    ]


def test_retracting_all_recent_prices_falls_back_to_archive(spark, tmp_path, deliver):
    job = LatestMetrics(
        spark, str(tmp_path / "job"), MetricSpec(horizons=(2,), frames=(5,))
    )
    history = [(n, day(n), "A", n + 1.0, "bars", 1) for n in range(40)]
    deliver(job, [*history, (40, day(0), "GONE", 1.0, "bars", 1)])
    retractions = [(100 + n, day(n), "A", None, "bars", 2) for n in range(4, 40)]
    deliver(job, [*retractions, (200, day(0), "GONE", 0.0, "bars", 2)])
    assert collect_sorted_rows(job.read(), "asset_symbol", "date", "price", "r2d") == [
        ("A", day(3), 4.0, 1.0)
    ]


def test_archive_is_read_once_for_retractions_and_never_for_inactive_asset(
    spark, tmp_path, deliver
):
    class ArchiveReadSpy(LatestMetrics):
        def read_archive(self, assets):
            archive_reads.append(collect_sorted_rows(assets, "asset_symbol"))
            return super().read_archive(assets)

    def make_rows(base_seq, symbol, days, scale=1.0):
        return [
            (base_seq + n, day(n), symbol, scale * (n + 1), "bars", 1) for n in days
        ]

    archive_reads = []
    spec = MetricSpec(horizons=(2,), frames=(5,))
    job = ArchiveReadSpy(spark, str(tmp_path / "job"), spec)
    deliver(job, make_rows(0, "A", range(40)) + make_rows(100, "DEAD", range(40)))
    deliver(
        job,
        make_rows(200, "A", range(20, 40), 0.0)
        + make_rows(300, "DEAD", range(40, 90), 0.0),
    )
    deliver(job, make_rows(400, "A", [0, 40], 0.0) + make_rows(500, "DEAD", [90], 0.0))
    assert archive_reads == [[("A",)]]
    latest_metrics = collect_sorted_rows(job.read(), "asset_symbol", "price", "r2d")
    assert latest_metrics == [("A", 20, 20 / 18 - 1), ("DEAD", 40, 40 / 38 - 1)]


def test_late_benchmark_tick_updates_only_its_hour_partition(spark, tmp_path, deliver):
    def make_benchmark_tick(seq, hours, price):
        return (seq, "BTC", *make_tick(seq, hours, price)[2:])

    job = HourlyRelativeReturns(spark, str(tmp_path / "job"))
    first_hour = datetime(2024, 1, 1)
    second_hour = datetime(2024, 1, 1, 1)
    price_points = [(0.5, 12.0), (0, 8.0), (0.5, 10.0), (1, 4.0), (1.5, 2.0)]
    asset_ticks = [make_tick(seq, *point) for seq, point in enumerate(price_points)]
    deliver(job, [*asset_ticks, make_benchmark_tick(6, 0.5, 3.0)])
    assert collect_sorted_rows(job.read()) == [
        ("A", first_hour, 0.25, None, None),
        ("A", second_hour, -0.5, None, None),
    ]

    second_hour_glob = f"job/*/hour_key={NEW_YEAR_MS // HOUR_MS + 1}/*"
    files_before = set(tmp_path.glob(second_hour_glob))
    deliver(
        job, [make_benchmark_tick(7, 0.1, 2.0), make_tick(8, 0.2, 5.0), asset_ticks[0]]
    )
    assert collect_sorted_rows(job.read()) == [
        ("A", first_hour, 0.25, 0.5, -0.25),
        ("A", second_hour, -0.5, None, None),
    ]
    assert files_before and set(tmp_path.glob(second_hour_glob)) == files_before
    assert collect_sorted_rows(HourlyCandles(spark, job.folder).read()) == [
        ("A", first_hour, 8.0, 12.0, 5.0, 10.0, 4),
        ("A", second_hour, 4.0, 4.0, 2.0, 2.0, 2),
        ("BTC", first_hour, 2.0, 3.0, 2.0, 3.0, 2),
    ]


def test_response_rewrites_only_affected_day_partitions(spark, tmp_path, deliver):
    def make_response(seq, day_offset):
        body = f'{{"prices":[[{NEW_YEAR_MS + day_offset * 24 * HOUR_MS},{seq}]]}}'
        return (seq, "ticks", "coin", 200, body, 1, datetime(2024, 1, 3))

    job = PayloadPrices(spark, str(tmp_path / "job"))
    deliver(job, [make_response(1, 0), make_response(2, 1)])
    files_before = set((tmp_path / "job/prices/day_key=20240101").iterdir())
    deliver(job, [make_response(3, 1)])
    assert collect_sorted_rows(job.read(), "date", "price") == [
        (day(0), 1.0),
        (day(1), 3.0),
    ]
    assert set((tmp_path / "job/prices/day_key=20240101").iterdir()) == files_before


def test_counters_update_incrementally_without_reading_other_months(
    spark, tmp_path, deliver
):
    job = QualityCounters(spark, str(tmp_path / "job"))
    january_rows = [(day(0), "A", 0.0), (day(0), "A", math.nan), (day(0), "a", 1.0)]
    first_batch = [*january_rows, (day(40), "A", 1.0), (None, None, None)]
    deliver(job, [(seq, *row, "bars", 7) for seq, row in enumerate(first_batch)])
    assert collect_sorted_rows(job.read()) == [(7, 5, 1, 1, 2, 2, 1)]

    # Corrupt the January partition so that any attempt to read it again fails.
    (january_keys_file,) = tmp_path.glob("job/seen_keys/run_month=*202401/*/part-*")
    january_keys_file.write_text("not Parquet")
    second_batch = [
        (day(40), "A", -1.0, 7),
        (None, None, 1.0, 7),
        (day(40), "A", 1.0, 8),
    ]
    deliver(
        job,
        [
            (10 + seq, *row, "bars", run_id)
            for seq, (*row, run_id) in enumerate(second_batch)
        ],
    )
    assert collect_sorted_rows(job.read()) == [
        (7, 7, 2, 2, 2, 6, 2),
        (8, 1, 0, 0, 0, 0, 0),
    ]


def test_ticks_with_out_of_range_timestamps_produce_sessions_and_alerts(
    spark, tmp_path, deliver
):
    midnight_ms = 1_740_000_000_000_000 // (24 * HOUR_MS) * 24 * HOUR_MS
    timestamps = [-(2**63), NEW_YEAR_MS, midnight_ms - 1, midnight_ms + 1, 2**63 - 1]
    rows = [
        (seq, "A", ms, 2.0**seq, datetime(2024, 1, 1))
        for seq, ms in enumerate(timestamps)
    ]
    sessions_job = FeedSessions(spark, str(tmp_path / "sessions"))
    deliver(sessions_job, rows[:3])
    deliver(sessions_job, rows[2:])
    expected_sessions = [(0, 0, 1), (1, 1, 1), (2, 3, 2), (4, 4, 1)]
    assert collect_sorted_rows(sessions_job.read(), "first_ms", "last_ms", "ticks") == [
        (timestamps[first], timestamps[last], tick_count)
        for first, last, tick_count in expected_sessions
    ]
    alerts_job = PriceJumpAlerts(spark, str(tmp_path / "alerts"))
    deliver(alerts_job, [])
    assert collect_sorted_rows(alerts_job.read(), "tick_seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
