"""Queries that load, read and audit the warehouse. Each load uses an isolated warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.config import DEFAULT_SPEC, DateRange, JobConfig
from quotemill.functions.dates import utc_literal
from quotemill.functions.numbers import nan_to_null
from quotemill.operators import star
from quotemill.operators.cleaning import clean_prices
from quotemill.operators.metrics import build_metrics, repartition_by_asset
from quotemill.plans import runs
from quotemill.plans.replay import PriceReplay
from quotemill.plans.warehouse import Warehouse
from quotemill.queries.inputs import (
    RANGE_DAYS,
    TODAY,
    create_storage,
    read_prices,
    read_raw,
)
from quotemill.sources.scratch import stage, new_scratch_path
from quotemill.sources.tables import read_table

LOADED_AT = datetime(2025, 3, 15)
BACKFILL_RANGE = DateRange(date(2022, 9, 1), date(2024, 4, 30))
RERUN_RANGE = DateRange(date(2025, 1, 1), date(2025, 2, 28))
READ_RANGE = DateRange(date(2022, 10, 1), date(2024, 3, 31))


def full_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on an empty warehouse and return the metric facts."""
    config = JobConfig(data_dir, create_storage(spark, "daily"), days=RANGE_DAYS)
    run = runs.run_daily(spark, config, today=TODAY)
    base_cols = ["asset_symbol", "date", "asset_key", "price", "source"]
    return run.warehouse.read_metrics(run.days).select(
        *base_cols, *DEFAULT_SPEC.measures
    )


def load_runs_in_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each recorded run's responses in order and return the price facts with measures."""
    warehouse = runs.run_in_turn(
        spark, JobConfig(data_dir, create_storage(spark, "runs"))
    )
    facts = warehouse.read_metrics(unmeasured=True)
    base_cols = ["asset_symbol", "date", "price", "source", "ingested_at"]
    return facts.select(*base_cols, *DEFAULT_SPEC.measures)


def backfill_range_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored warehouse and return the metric facts, flagging reloaded prices."""
    config = JobConfig(data_dir, create_storage(spark, "backfill"))
    _load_stored_warehouse(spark, data_dir, config.storage.warehouse_dir)
    run = runs.run_backfill(spark, config, BACKFILL_RANGE.start, BACKFILL_RANGE.end)
    is_reloaded = (F.col("ingested_at") == utc_literal(run.loaded_at)).alias("reloaded")
    facts = run.warehouse.read_metrics(run.days)
    return facts.select(
        "asset_symbol", "date", "price", is_reloaded, *DEFAULT_SPEC.measures
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a history load interrupted before the metrics step and return the asset inventory."""
    config = JobConfig(data_dir, create_storage(spark, "history"))
    runs.load_price_history(runs.open_warehouse(spark, config), data_dir)
    warehouse = runs.run_history_load(spark, config, resume=True)
    stored_tables = (
        table.read()
        for table in (warehouse.assets, warehouse.prices, warehouse.metrics)
    )
    return star.asset_inventory(*stored_tables)


def replay_price_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load all past runs in order, with one restart, and return the price table."""
    raw = read_raw(spark, data_dir)
    replay_dir = new_scratch_path(spark, "replay")
    PriceReplay(spark, replay_dir).load(raw, runs_per_load=1, max_loads=1)
    resumed_replay = PriceReplay(spark, replay_dir)
    resumed_replay.load(raw)
    return resumed_replay.read()


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all cleaned prices into the stored price facts and return the result."""
    warehouse = _load_stored_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    runs.load_price_history(warehouse, data_dir, LOADED_AT)
    return warehouse.prices.read()


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric facts after a full load and an upsert over a narrower date range."""
    assets = read_table(spark, data_dir, "stored_assets")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).create()
    warehouse.assets.add_missing(assets)
    prices = stage(
        read_prices(spark, data_dir).join(assets, "asset_symbol", "left_semi")
    )
    warehouse.add_dates(prices)
    for batch in (prices, prices.where(RERUN_RANGE.contains())):
        warehouse.load_metrics(
            build_metrics(repartition_by_asset(batch, batch.count()))
        )
    return warehouse.metrics.read()


def init_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse and return its asset dimension, seeded from the listings."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).create()
    warehouse.add_assets(read_table(spark, data_dir, "asset_listings"))
    return warehouse.assets.read()


def upsert_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly listed assets into the stored asset dimension and flag the new rows."""
    stored_assets = read_table(spark, data_dir, "stored_assets")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).create()
    warehouse.assets.add_missing(stored_assets)
    warehouse.add_assets(read_table(spark, data_dir, "asset_listings"))
    return _flag_new_rows(warehouse.assets.read(), stored_assets, "asset_key")


def upsert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the raw data's dates into the stored facts' date dimension and flag the new rows."""
    stored_dates = star.fact_dates(read_table(spark, data_dir, "stored_prices"))
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).create()
    warehouse.add_dates(stored_dates)
    warehouse.add_dates(read_raw(spark, data_dir))
    return _flag_new_rows(warehouse.dates.read(), stored_dates, "date_key")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key and calendar attributes of every date in the raw data."""
    return star.date_dimension(read_raw(spark, data_dir))


def price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned prices of the stored assets with their surrogate keys."""
    assets = read_table(spark, data_dir, "stored_assets")
    return star.price_facts(clean_prices(read_raw(spark, data_dir)), assets, LOADED_AT)


def metric_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of the stored assets with their surrogate keys."""
    assets = read_table(spark, data_dir, "stored_assets")
    return star.metric_facts(build_metrics(read_prices(spark, data_dir)), assets)


def read_star_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a date range of the stored price facts with their natural keys (symbol and date)."""
    facts = read_table(spark, data_dir, "stored_prices")
    in_range = facts.where(F.col("date_key").between(*star.key_range(READ_RANGE)))
    assets = read_table(spark, data_dir, "stored_assets")
    prices = star.with_natural_keys(in_range, assets, star.fact_dates(in_range))
    return prices.select("date", "asset_symbol", nan_to_null("price").alias("price"))


def dropped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced symbols that a load would drop because they are neither stored nor listed."""
    stored_symbols, listed_symbols = (
        read_table(spark, data_dir, name).select("asset_symbol")
        for name in ("stored_assets", "asset_listings")
    )
    return star.dropped_symbols(
        read_prices(spark, data_dir), stored_symbols.union(listed_symbols)
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored facts for orphan keys, invalid prices and mismatches with the raw data."""
    facts = read_table(spark, data_dir, "stored_prices")
    assets = read_table(spark, data_dir, "stored_assets")
    return star.audit_price_facts(facts, assets, read_prices(spark, data_dir))


def _load_stored_warehouse(
    spark: SparkSession, data_dir: str, folder: str
) -> Warehouse:
    stored_tables = [
        read_table(spark, data_dir, name) for name in ("stored_assets", "stored_prices")
    ]
    return Warehouse(spark, folder).create().adopt(*stored_tables)


def _flag_new_rows(dimension: DataFrame, before: DataFrame, key: str) -> DataFrame:
    existing_keys = before.select(key, F.lit(False).alias("is_new"))
    return dimension.join(existing_keys, key, "left").fillna({"is_new": True})
