"""Gap-based sessionization of each asset's tick feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import (
    DAY_MS,
    HOUR_MS,
    date_key,
    clamped_utc_date,
    time_bucket,
)
from quotemill.functions.windows import before, expanding_window
from quotemill.operators.ticks import is_valid_tick
from quotemill.schemas import BOOLEAN, LONG, STRING, struct
from quotemill.sources.keyed_table import UpsertTable
from quotemill.sources.partitions import Partitioning
from quotemill.streaming.ticks import TickAggregationJob

SPAN_FIELDS = {"asset_symbol": STRING, "first_ms": LONG, "last_ms": LONG, "ticks": LONG}
SPAN_KEY_COLUMNS = ["asset_symbol", "last_ms"]
SPAN_DAY_PARTITIONING = Partitioning(
    "day_key", lambda: date_key(clamped_utc_date("last_ms"))
)


class FeedSessions(TickAggregationJob):
    """Maintains each asset's sessions: runs of consecutive ticks at most ``gap_ms`` apart.

    A late tick can extend a session or merge two, and a session can last for years, but a batch
    only reprocesses the days from its earliest tick onward. The ``pieces`` table stores sessions
    split at midnight. For each piece, the ``sessions`` table stores the cumulative session so far
    and whether it ``continues``, so processing can resume from a single day's partition.

    Ticks are pre-aggregated to one span per ``gap_ms`` time bucket, so window sizes are bounded by
    the time range regardless of tick volume. Out-of-range timestamps are assigned to the first or
    last supported date.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_ms: int = HOUR_MS) -> None:
        if not 0 < gap_ms <= DAY_MS:
            raise ValueError(f"gap_ms must be positive and at most a day, got {gap_ms}")
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        pieces_schema = struct(**SPAN_FIELDS, batch_id=LONG)
        sessions_schema = struct(**SPAN_FIELDS, continues=BOOLEAN)
        self.table = UpsertTable(
            spark,
            folder,
            "pieces",
            pieces_schema,
            SPAN_KEY_COLUMNS,
            SPAN_DAY_PARTITIONING,
        ).create()
        self.sessions = UpsertTable(
            spark,
            folder,
            "sessions",
            sessions_schema,
            SPAN_KEY_COLUMNS,
            SPAN_DAY_PARTITIONING,
        )
        self.sessions.create()

    def accepts(self) -> Column:
        return is_valid_tick()

    def summarise(self, ticks_df: DataFrame) -> DataFrame:
        timestamp_ms = F.col("timestamp_ms")
        tick_spans_df = ticks_df.withColumns(
            {"first_ms": timestamp_ms, "last_ms": timestamp_ms, "ticks": F.lit(1)}
        )
        return _merge_spans_by_day(
            tick_spans_df, time_bucket(timestamp_ms, self.gap_ms)
        )

    def combine(self, partial_df: DataFrame) -> DataFrame:
        return _merge_spans_by_day(self._with_session(partial_df), F.col("session"))

    def derive(self, delta_df: DataFrame) -> None:
        """Rebuild sessions from the day before the batch's first, as its sessions may continue."""
        if not (affected_days := SPAN_DAY_PARTITIONING.touched_by(delta_df)):
            return
        stored_days = sorted(self.table.partitions())
        start_index = max(stored_days.index(min(affected_days)) - 1, 0)
        open_sessions_df = self.sessions.read_partitions(
            stored_days[:start_index][-1:]
        ).where("continues")
        pieces_df = self.table.read_partitions(stored_days[start_index:])
        spans_df = self._with_session(
            pieces_df.unionByName(open_sessions_df, allowMissingColumns=True)
        )

        session_window = Window.partitionBy("asset_symbol", "session").orderBy(
            "first_ms"
        )
        sessions_df = spans_df.withColumns(
            {
                "first_ms": F.min("first_ms").over(expanding_window(session_window)),
                "ticks": F.sum("ticks").over(expanding_window(session_window)),
                "continues": F.lead("last_ms").over(session_window).isNotNull(),
            }
        )
        self.sessions.replace_partitions(
            sessions_df.where(SPAN_DAY_PARTITIONING.value() >= stored_days[start_index])
        )

    def read(self) -> DataFrame:
        return self.sessions.read().where("NOT continues").select(*SPAN_FIELDS)

    def _with_session(self, spans_df: DataFrame) -> DataFrame:
        """Assign the same ``session`` ID to spans that overlap or are at most ``gap_ms`` apart."""
        asset_window = Window.partitionBy("asset_symbol").orderBy("first_ms")
        session_expiry_ms = F.try_add(
            F.max("last_ms").over(before(asset_window)), F.lit(self.gap_ms)
        )
        flagged_df = spans_df.withColumn(
            "after_gap", F.col("first_ms") > session_expiry_ms
        )
        return flagged_df.withColumn(
            "session", F.count_if("after_gap").over(expanding_window(asset_window))
        )


def _merge_spans_by_day(spans_df: DataFrame, group_key: Column) -> DataFrame:
    merged_df = spans_df.groupBy(
        "asset_symbol", SPAN_DAY_PARTITIONING.value(), group_key
    ).agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("ticks").alias("ticks"),
    )
    return merged_df.select(*SPAN_FIELDS)
