"""Idempotent sinks that are safe when Spark retries a micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.sources.keyed_table import UpsertTable


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_cols: str) -> None:
    """Write a batch to an append-only directory. A retry overwrites the previous attempt."""
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)
    writer = df.withColumn("batch_id", F.lit(batch_id)).write.partitionBy(
        *partition_cols, "batch_id"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def merge_batch_aggregates(
    table: UpsertTable,
    delta_df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's partial aggregates, such as counts, into ``table`` exactly once.

    ``combine`` receives the union of new and existing rows. Every row in a rewritten partition is
    tagged with the ``batch_id`` that wrote it, so a retry adds no rows to partitions that an
    earlier attempt already committed.
    """
    partition_col = table.partitioning.column()

    def merge_pending(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        committed_df = (
            existing_df.where(F.col("batch_id") == batch_id)
            .select(partition_col)
            .distinct()
        )
        pending_df = updates_df.select("*", partition_col).join(
            committed_df, committed_df.columns, "left_anti"
        )
        union_df = pending_df.select(updates_df.columns).unionByName(
            existing_df.select(updates_df.columns)
        )
        return combine(union_df).withColumn("batch_id", F.lit(batch_id))

    table.merge(delta_df, merge_pending)
