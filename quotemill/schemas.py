"""Explicit schemas for all inputs. Schemas are never inferred from files."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
UTC_TIME = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def double_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


RAW_PRICES = struct(
    seq=LONG, date=DATE, asset_symbol=STRING, price=DOUBLE, source=STRING, run_id=LONG
)
LANDED_PRICES = struct(
    date=DATE,
    asset_symbol=STRING,
    price=DOUBLE,
    source=STRING,
    payload_seq=LONG,
    pos=INT,
)
DELIVERIES = struct(asset_symbol=STRING, date=DATE, price=DOUBLE, seq=LONG)
FEED_PAYLOADS = struct(
    payload_seq=LONG,
    feed=STRING,
    provider_symbol=STRING,
    http_status=INT,
    payload=STRING,
    run_id=LONG,
    fetched_at=UTC_TIME,
)
PRICE_TICKS = struct(
    tick_seq=LONG,
    asset_symbol=STRING,
    timestamp_ms=LONG,
    price=DOUBLE,
    received_at=UTC_TIME,
)
ASSET_UNIVERSE = struct(
    entry_id=LONG, asset_symbol=STRING, kind=STRING, provider_id=STRING, currency=STRING
)
ASSET_LISTINGS = struct(
    listing_id=LONG,
    asset_symbol=STRING,
    asset_name=STRING,
    asset_type=STRING,
    currency=STRING,
)
INVESTMENT_PLANS = struct(
    plan_id=LONG,
    portfolio_id=LONG,
    asset_symbol=STRING,
    style=STRING,
    amount=DOUBLE,
    start_date=DATE,
    end_date=DATE,
)
LOAD_RUNS = struct(
    run_id=LONG, started_at=UTC_TIME, start_arg=STRING, end_arg=STRING, n_days=INT
)
TRADING_CALENDAR = struct(date=DATE, kind=STRING)
UNADJUSTED_PRICES = struct(seq=LONG, date=DATE, asset_symbol=STRING, price=DOUBLE)
CORPORATE_ACTIONS = struct(
    action_id=LONG,
    asset_symbol=STRING,
    ex_date=DATE,
    split_ratio=DOUBLE,
    cash_dividend=DOUBLE,
)

DIM_DATE = struct(
    date_key=INT, date=DATE, year=INT, month=INT, day=INT, iso_week=INT, quarter=INT
)
DIM_ASSET = struct(
    asset_key=LONG,
    asset_symbol=STRING,
    asset_name=STRING,
    asset_type=STRING,
    currency=STRING,
)
PRICE_FACTS = struct(
    date_key=INT, asset_key=LONG, price=DOUBLE, source=STRING, ingested_at=UTC_TIME
)

INPUT_TABLES = {
    "raw_prices": RAW_PRICES,
    "feed_payloads": FEED_PAYLOADS,
    "price_ticks": PRICE_TICKS,
    "asset_universe": ASSET_UNIVERSE,
    "asset_listings": ASSET_LISTINGS,
    "stored_assets": DIM_ASSET,
    "stored_prices": PRICE_FACTS,
    "investment_plans": INVESTMENT_PLANS,
    "load_runs": LOAD_RUNS,
    "trading_calendar": TRADING_CALENDAR,
    "unadjusted_prices": UNADJUSTED_PRICES,
    "corporate_actions": CORPORATE_ACTIONS,
}
