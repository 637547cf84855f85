"""Hourly candles from the tick stream, and hourly returns relative to the benchmark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.config import DEFAULT_SPEC, MetricSpec
from quotemill.functions.dates import HOUR_MS, time_bucket, utc_time
from quotemill.functions.numbers import relative_change
from quotemill.operators.returns import with_benchmark_columns
from quotemill.operators.ticks import TICK_SCHEMA, tick_struct
from quotemill.schemas import DOUBLE, LONG, STRING, UTC_TIME, double_fields, struct
from quotemill.sources.keyed_table import UpsertTable
from quotemill.sources.partitions import partition_by_hour
from quotemill.streaming.ticks import TickAggregationJob

HOUR_KEY_FIELDS = {"asset_symbol": STRING, "hour_start": UTC_TIME}
HOUR_PARTITIONING = partition_by_hour("hour_start")
CANDLE_STATE_SCHEMA = struct(
    **HOUR_KEY_FIELDS,
    first=TICK_SCHEMA,
    last=TICK_SCHEMA,
    high=DOUBLE,
    low=DOUBLE,
    ticks=LONG,
    batch_id=LONG
)


def compute_hourly_relative_returns(
    candles_df: DataFrame, spec: MetricSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute asset, benchmark and relative returns for hours with at least two ticks."""
    hour_return = relative_change("close", "open").alias("hour_return")
    returns_df = candles_df.where("ticks >= 2").select(*HOUR_KEY_FIELDS, hour_return)
    aliases = {"hour_return": spec.benchmark_return}
    joined_df = with_benchmark_columns(
        returns_df, spec.benchmark, aliases, on=["hour_start"]
    )
    non_benchmark_df = joined_df.where(F.col("asset_symbol") != spec.benchmark)
    return non_benchmark_df.withColumn(
        "rel_return", F.col("hour_return") - F.col(spec.benchmark_return)
    )


class HourlyCandles(TickAggregationJob):
    """Maintains an OHLC candle per asset and UTC hour.

    The candle state stores the full first and last ticks, so a late tick can replace either.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark,
            folder,
            "candles",
            CANDLE_STATE_SCHEMA,
            list(HOUR_KEY_FIELDS),
            HOUR_PARTITIONING,
        )
        self.table.create()

    def summarise(self, ticks_df: DataFrame) -> DataFrame:
        initial_state = {
            "hour_start": utc_time(time_bucket("timestamp_ms", HOUR_MS) * HOUR_MS),
            "first": tick_struct(),
            "last": tick_struct(),
            "high": F.col("price"),
            "low": F.col("price"),
            "ticks": F.lit(1),
        }
        return self.combine(ticks_df.withColumns(initial_state))

    def combine(self, partial_agg_df: DataFrame) -> DataFrame:
        return partial_agg_df.groupBy(*HOUR_KEY_FIELDS).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("ticks").alias("ticks"),
        )

    def read(self) -> DataFrame:
        return _state_to_candles(self.table.read())


class HourlyRelativeReturns(HourlyCandles):
    """Maintains each asset's hourly return relative to the benchmark.

    Hours affected by a batch are recomputed from the stored candles, so a late benchmark tick
    updates every asset's row for that hour.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: MetricSpec = DEFAULT_SPEC
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        schema = struct(
            **HOUR_KEY_FIELDS,
            **double_fields(["hour_return", spec.benchmark_return, "rel_return"])
        )
        self.returns = UpsertTable(
            spark, folder, "returns", schema, list(HOUR_KEY_FIELDS), HOUR_PARTITIONING
        )
        self.returns.create()

    def derive(self, updates_df: DataFrame) -> None:
        candles_df = _state_to_candles(self.table.read_around(updates_df))
        self.returns.replace_partitions(
            compute_hourly_relative_returns(candles_df, self.spec)
        )

    def read(self) -> DataFrame:
        return self.returns.read()


def _state_to_candles(state_df: DataFrame) -> DataFrame:
    candles_df = state_df.withColumns(
        {"open": F.col("first.price"), "close": F.col("last.price")}
    )
    return candles_df.select(*HOUR_KEY_FIELDS, "open", "high", "low", "close", "ticks")
