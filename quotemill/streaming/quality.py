"""Streaming data quality counts per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import month_key
from quotemill.operators.quality import (
    QUALITY_METRICS,
    compute_daily_quality_counts,
    aggregate_quality_counts,
)
from quotemill.schemas import DATE, LONG, RAW_PRICES, STRING, struct
from quotemill.session import run_concurrently
from quotemill.sources.keyed_table import UpsertTable
from quotemill.sources.partitions import Partitioning, partition_by_bucket
from quotemill.sources.scratch import checkpoint
from quotemill.streaming.runner import StreamJob
from quotemill.streaming.sinks import merge_batch_aggregates, write_batch

COUNT_COLUMNS = ["total_rows", *QUALITY_METRICS]
COUNTERS_SCHEMA = struct(**dict.fromkeys(["run_id", *COUNT_COLUMNS, "batch_id"], LONG))
DEDUP_KEY_FIELDS = {"run_id": LONG, "date": DATE, "asset_symbol": STRING}
SEEN_KEYS_SCHEMA = struct(**DEDUP_KEY_FIELDS, total_rows=LONG, batch_id=LONG)
RUN_BUCKET_PARTITIONING = partition_by_bucket("run_id", 1024)
RUN_MONTH_PARTITIONING = Partitioning(
    "run_month",
    lambda: RUN_BUCKET_PARTITIONING.value() * 1_000_000
    + F.zeroifnull(month_key("date")),
)


class QualityCounters(StreamJob):
    """Maintains per-run quality counts incrementally by adding each batch's delta.

    Only duplicate counts depend on earlier batches. Previously seen keys are therefore partitioned
    by run and month, so each batch looks up its keys only in the partitions it touches.
    """

    input_schema = RAW_PRICES
    arrival_column = "seq"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counters = UpsertTable(
            spark,
            folder,
            "counters",
            COUNTERS_SCHEMA,
            ["run_id"],
            RUN_BUCKET_PARTITIONING,
        )
        self.counters.create()

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_path = f"{self.folder}/seen_keys"
        join_key = F.struct(*DEDUP_KEY_FIELDS).alias("key")
        daily_df = checkpoint(compute_daily_quality_counts(batch_df, by=["run_id"]))
        seen_df = RUN_MONTH_PARTITIONING.read(
            self.spark,
            seen_path,
            SEEN_KEYS_SCHEMA,
            RUN_MONTH_PARTITIONING.touched_by(daily_df),
        )
        prior_counts_df = (
            seen_df.where(F.col("batch_id") < batch_id)
            .groupBy(join_key)
            .agg(F.sum("total_rows").alias("earlier_rows"))
        )
        joined_df = daily_df.select("*", join_key).join(prior_counts_df, "key", "left")
        delta_df = aggregate_quality_counts(
            joined_df, by=["run_id"], earlier_rows=F.zeroifnull("earlier_rows")
        )
        batch_keys_df = daily_df.select(
            *DEDUP_KEY_FIELDS, "total_rows", RUN_MONTH_PARTITIONING.column()
        )
        run_concurrently(
            self.spark,
            lambda: merge_batch_aggregates(
                self.counters, delta_df, batch_id, _sum_counts_by_run
            ),
            lambda: write_batch(
                batch_keys_df, seen_path, batch_id, RUN_MONTH_PARTITIONING.name
            ),
        )

    def read(self) -> DataFrame:
        return self.counters.read().drop("batch_id")


def _sum_counts_by_run(counts: DataFrame) -> DataFrame:
    return counts.groupBy("run_id").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )
