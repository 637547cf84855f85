"""Command-line interface: ``python -m quotemill`` or ``spark-submit quotemill/__main__.py``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from quotemill.config import load_config
from quotemill.plans import runs
from quotemill.plans.landing import RunRefusedError
from quotemill.plans.refresh import MetricStore
from quotemill.plans.replay import PriceReplay
from quotemill.queries.catalog import QUERIES
from quotemill.session import build_session
from quotemill.sources.tables import read_table
from quotemill.streaming.alerts import PriceJumpAlerts
from quotemill.streaming.candles import HourlyCandles, HourlyRelativeReturns
from quotemill.streaming.closes import DailyCloses
from quotemill.streaming.prices import LatestMetrics, PayloadPrices
from quotemill.streaming.quality import QualityCounters
from quotemill.streaming.sessions import FeedSessions

STREAM_JOBS = {
    "prices": PayloadPrices,
    "latest-metrics": LatestMetrics,
    "quality": QualityCounters,
    "closes": DailyCloses,
    "candles": HourlyCandles,
    "hourly-returns": HourlyRelativeReturns,
    "alerts": PriceJumpAlerts,
    "sessions": FeedSessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    try:
        options.run(build_session(options.master, spark_conf), options)
    except RunRefusedError as exc:
        raise SystemExit(str(exc)) from exc


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    config = load_config(options.config)
    runs.run_daily(spark, config, options.start, options.end, run_ids=options.run_ids)


def _run_sequential(spark: SparkSession, options: argparse.Namespace) -> None:
    runs.run_in_turn(spark, load_config(options.config), options.run_ids)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    config = load_config(options.config)
    runs.run_backfill(
        spark,
        config,
        options.start,
        options.end,
        options.history_start,
        options.from_snapshots,
    )


def _run_history_load(spark: SparkSession, options: argparse.Namespace) -> None:
    runs.run_history_load(spark, load_config(options.config), options.resume)


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    PriceReplay(spark, options.folder).load(
        read_table(spark, options.data, "raw_prices")
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    raw_df = read_table(spark, options.data, "raw_prices")
    MetricStore(spark, options.folder).apply(raw_df, options.batch)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.job](spark, options.folder)
    job.start(options.landing, options.every).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Price analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, NAME=VALUE"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    daily = subparsers.add_parser(
        "daily", help="landed responses to warehouse, metrics and reports"
    )
    daily.add_argument(
        "--start", help="with --end, replaces the trailing range", **date_kwargs
    )
    daily.add_argument("--end", **date_kwargs)
    daily.set_defaults(run=_run_daily)

    sequential = subparsers.add_parser(
        "runs", help="a daily run for each recorded run, in order"
    )
    sequential.set_defaults(run=_run_sequential)

    for subparser in (daily, sequential):
        subparser.add_argument(
            "--run-ids", type=int, nargs="+", help="only the responses of these runs"
        )

    backfill = subparsers.add_parser(
        "backfill", help="load a date range again from raw rows"
    )
    backfill.add_argument("--start", required=True, **date_kwargs)
    backfill.add_argument("--end", required=True, **date_kwargs)
    backfill.add_argument(
        "--history-start", help="let the metrics look back this far", **date_kwargs
    )
    backfill.add_argument(
        "--from-snapshots", action="store_true", help="use the daily runs' rows"
    )
    backfill.set_defaults(run=_run_backfill)

    history = subparsers.add_parser(
        "history", help="load all raw rows and their metrics"
    )
    history.add_argument(
        "--resume", action="store_true", help="prices are in; mend stale metrics"
    )
    history.set_defaults(run=_run_history_load)

    for subparser in (daily, sequential, backfill, history):
        subparser.add_argument(
            "--config", required=True, help="TOML file with the job's settings"
        )

    replay = subparsers.add_parser(
        "replay", help="rebuild a price table run by run, resumably"
    )
    replay.set_defaults(run=_run_replay)

    refresh = subparsers.add_parser(
        "refresh", help="merge a batch of raw rows into stored metrics"
    )
    refresh.add_argument("--batch", required=True, help="a name for the batch")
    refresh.set_defaults(run=_run_refresh)

    for subparser in (replay, refresh):
        subparser.add_argument(
            "--data", required=True, help="folder that holds raw_prices.parquet"
        )
        subparser.add_argument(
            "--folder", required=True, help="folder of the tables to keep"
        )

    stream = subparsers.add_parser(
        "stream", help="keep live tables current from a landing folder"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files land"
    )
    stream.add_argument(
        "--folder", required=True, help="folder for its tables and checkpoint"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; by default it catches up and stops"
    )
    stream.set_defaults(run=_run_stream)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--output", help="new folder for the result; by default a preview is shown"
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
