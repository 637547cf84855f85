"""Base class for jobs that aggregate the tick stream."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import clamped_utc_date
from quotemill.operators.ticks import is_dated_tick
from quotemill.schemas import LONG, PRICE_TICKS, struct
from quotemill.session import run_concurrently
from quotemill.sources.keyed_table import UpsertTable
from quotemill.sources.partitions import partition_by_day
from quotemill.sources.scratch import checkpoint
from quotemill.streaming.runner import StreamJob
from quotemill.streaming.sinks import merge_batch_aggregates, write_batch

SEEN_TICKS_SCHEMA = struct(tick_seq=LONG, batch_id=LONG)
TICK_DAY_PARTITIONING = partition_by_day("date")


class TickAggregationJob(StreamJob):
    """Aggregates each valid tick into ``table`` exactly once, even if it is late or duplicated.

    A watermark would drop late ticks, and without one Spark's built-in deduplication would keep
    every tick in executor state indefinitely. Instead, processed ``tick_seq`` values are stored in
    daily partitions, and each batch is deduplicated only against the days it touches, starting
    from its minimum ``tick_seq``.
    """

    input_schema = PRICE_TICKS
    arrival_column = "tick_seq"

    table: UpsertTable

    def accepts(self) -> Column:
        """Return the filter for ticks to aggregate. Defaults to valid ticks that have a date."""
        return is_dated_tick()

    @abstractmethod
    def summarise(self, ticks_df: DataFrame) -> DataFrame:
        """Compute partial aggregates from deduplicated valid ticks."""

    @abstractmethod
    def combine(self, partial_df: DataFrame) -> DataFrame:
        """Merge any mix of existing rows and partial aggregates into table rows."""

    def set_aside(
        self, batch_df: DataFrame, new_ticks_df: DataFrame, batch_id: int
    ) -> None:
        """Write side outputs from the full batch or its new ticks. No-op by default."""

    def derive(self, delta_df: DataFrame) -> None:
        """Update outputs derived from ``table``, given the partial aggregates a batch added."""

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_path = f"{self.folder}/seen_ticks"
        ticks_df = batch_df.where(self.accepts()).withColumn(
            "date", clamped_utc_date("timestamp_ms")
        )
        min_seq_by_day = dict(
            ticks_df.groupBy(TICK_DAY_PARTITIONING.column()).min("tick_seq").collect()
        )
        min_seq = min(min_seq_by_day.values(), default=0)
        seen_df = TICK_DAY_PARTITIONING.read(
            self.spark, seen_path, SEEN_TICKS_SCHEMA, min_seq_by_day.keys()
        )
        prior_ticks_df = seen_df.where(
            (F.col("batch_id") < batch_id) & (F.col("tick_seq") >= min_seq)
        )
        new_ticks_df = checkpoint(
            ticks_df.distinct().join(prior_ticks_df, "tick_seq", "left_anti")
        )
        delta_df = self.summarise(new_ticks_df)
        new_keys_df = new_ticks_df.select("tick_seq", TICK_DAY_PARTITIONING.column())
        run_concurrently(
            self.spark,
            lambda: merge_batch_aggregates(
                self.table, delta_df, batch_id, self.combine
            ),
            lambda: write_batch(
                new_keys_df, seen_path, batch_id, TICK_DAY_PARTITIONING.name
            ),
            lambda: self.set_aside(batch_df, new_ticks_df, batch_id),
        )
        self.derive(delta_df)
