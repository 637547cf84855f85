"""Price jump alerts from the tick stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numbers import relative_change
from quotemill.operators.joins import lookup_join
from quotemill.operators.ordering import CHUNK_BITS, with_earlier_max
from quotemill.operators.ticks import TICK_SCHEMA, tick_struct, is_valid_tick
from quotemill.schemas import LONG, PRICE_TICKS, STRING, double_fields, struct
from quotemill.session import run_concurrently
from quotemill.sources.files import write_parquet
from quotemill.sources.scratch import checkpoint
from quotemill.sources.tables import create_empty_df
from quotemill.streaming.runner import StreamJob
from quotemill.streaming.sinks import write_batch

LAST_ACCEPTED_SCHEMA = struct(asset_symbol=STRING, accepted=TICK_SCHEMA)
ALERTS_SCHEMA = struct(
    tick_seq=LONG,
    asset_symbol=STRING,
    timestamp_ms=LONG,
    **double_fields(["previous_price", "price", "change"]),
)


def detect_price_jumps(
    ticks_df: DataFrame,
    last_accepted_df: DataFrame,
    threshold: float,
    chunk_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Return accepted ticks whose relative change from the previous one exceeds ``threshold``.

    A tick is skipped as out of order if an earlier arrival has a later event time. The previous
    accepted tick is therefore the running maximum by event time over earlier arrivals, which can
    be parallelised across tasks, unlike a sequential loop over an asset's ticks.
    """
    tick = tick_struct()
    running_max_df = with_earlier_max(
        ticks_df, ["asset_symbol"], "tick_seq", tick, "earlier", chunk_bits
    )
    joined_df = lookup_join(
        running_max_df, last_accepted_df, ["asset_symbol"], "left", spread_by="tick_seq"
    )
    with_previous_df = joined_df.withColumn(
        "previous", F.greatest("earlier", "accepted")
    )
    price = F.col("price")
    prev_price = F.col("previous.price")
    is_jump = (price > (1 + threshold) * prev_price) | (
        price < (1 - threshold) * prev_price
    )
    alerts_df = with_previous_df.where((tick > F.col("previous")) & is_jump)
    alert_cols = {
        "previous_price": prev_price,
        "change": relative_change(price, prev_price),
    }
    return alerts_df.withColumns(alert_cols).select(ALERTS_SCHEMA.names)


class PriceJumpAlerts(StreamJob):
    """Appends an alert per price jump to ``alerts``. Ticks must be ingested in arrival order.

    The state (each asset's last accepted tick) alternates between two directories, so a retried
    batch can still read the previous batch's state.
    """

    input_schema = PRICE_TICKS
    arrival_column = "tick_seq"

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = 0.05
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_valid_tick()).select(
            "asset_symbol", *TICK_SCHEMA.names
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_state_df = self._last_accepted(batch_id - 1)
        ticks_df = checkpoint(batch_df.distinct())
        alerts_df = detect_price_jumps(ticks_df, prev_state_df, self.threshold)
        combined_df = ticks_df.select(
            "asset_symbol", tick_struct().alias("accepted")
        ).union(prev_state_df)
        new_state_df = combined_df.groupBy("asset_symbol").agg(
            F.max("accepted").alias("accepted")
        )
        run_concurrently(
            self.spark,
            lambda: write_batch(alerts_df, f"{self.folder}/alerts", batch_id),
            lambda: write_parquet(new_state_df, self.folder, _state_dir_name(batch_id)),
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(ALERTS_SCHEMA)
            .parquet(f"{self.folder}/alerts")
            .select(ALERTS_SCHEMA.names)
        )

    def _last_accepted(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return create_empty_df(self.spark, LAST_ACCEPTED_SCHEMA)
        path = f"{self.folder}/{_state_dir_name(batch_id)}"
        return self.spark.read.schema(LAST_ACCEPTED_SCHEMA).parquet(path)


def _state_dir_name(batch_id: int) -> str:
    return f"last_accepted_{batch_id % 2}"
