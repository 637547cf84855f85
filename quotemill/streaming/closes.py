"""Daily closes from the tick stream, with late ticks written separately for backfilling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import DAY_MS, HOUR_MS
from quotemill.operators.cleaning import PRICE_KEY
from quotemill.operators.ticks import TICK_SCHEMA, tick_struct
from quotemill.schemas import DATE, LONG, STRING, struct
from quotemill.session import run_concurrently
from quotemill.sources.keyed_table import UpsertTable
from quotemill.streaming.sinks import write_batch
from quotemill.streaming.ticks import TICK_DAY_PARTITIONING, TickAggregationJob

CLOSE_STATE_SCHEMA = struct(
    asset_symbol=STRING,
    date=DATE,
    last_on_time=TICK_SCHEMA,
    last=TICK_SCHEMA,
    on_time_ticks=LONG,
    late_ticks=LONG,
    batch_id=LONG,
)


class DailyCloses(TickAggregationJob):
    """Maintains each asset's daily close as of midnight UTC plus a grace period.

    A tick received later does not update the close. It is written to ``late_ticks`` and flags the
    day for a backfill if it would have been the close. Invalid ticks go to ``invalid_ticks``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace_ms: int = HOUR_MS
    ) -> None:
        super().__init__(spark, folder)
        self.grace_ms = grace_ms
        self.table = UpsertTable(
            spark,
            folder,
            "closes",
            CLOSE_STATE_SCHEMA,
            PRICE_KEY,
            TICK_DAY_PARTITIONING,
        )
        self.table.create()

    def summarise(self, ticks_df: DataFrame) -> DataFrame:
        is_late = self._is_late()
        initial_state = {
            "last_on_time": F.when(~is_late, tick_struct()),
            "last": tick_struct(),
            "on_time_ticks": (~is_late).cast("long"),
            "late_ticks": is_late.cast("long"),
        }
        return self.combine(ticks_df.withColumns(initial_state))

    def combine(self, partial_agg_df: DataFrame) -> DataFrame:
        return partial_agg_df.groupBy(*PRICE_KEY).agg(
            F.max("last_on_time").alias("last_on_time"),
            F.max("last").alias("last"),
            F.sum("on_time_ticks").alias("on_time_ticks"),
            F.sum("late_ticks").alias("late_ticks"),
        )

    def set_aside(
        self, batch_df: DataFrame, new_ticks_df: DataFrame, batch_id: int
    ) -> None:
        late_df = new_ticks_df.where(self._is_late())
        invalid_df = batch_df.where(~self.accepts().eqNullSafe(True))
        run_concurrently(
            self.spark,
            lambda: write_batch(late_df, f"{self.folder}/late_ticks", batch_id),
            lambda: write_batch(invalid_df, f"{self.folder}/invalid_ticks", batch_id),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *PRICE_KEY,
            F.col("last_on_time.price").alias("close"),
            "on_time_ticks",
            "late_ticks",
            (~F.col("last").eqNullSafe(F.col("last_on_time"))).alias("needs_backfill"),
        )

    def _is_late(self) -> Column:
        day_start = F.col("date").cast("timestamp_ntz")
        cutoff = F.timestamp_add(
            "MILLISECOND", F.lit(DAY_MS + self.grace_ms), day_start
        )
        return F.col("received_at") > cutoff
