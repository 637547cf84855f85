"""Upserts into partitioned Parquet tables using dynamic partition overwrite."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.sources.files import parquet_options
from quotemill.sources.partitions import Partitioning, create_directory
from quotemill.sources.scratch import checkpoint
from quotemill.sources.tables import create_empty_df


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at ``folder/name`` with an explicit schema and one row per key."""

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    keys: Sequence[str]

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        create_directory(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def repeated_keys(self) -> DataFrame:
        """Return duplicate keys and their counts. A valid table has none."""
        return self.read().groupBy(*self.keys).count().where("count > 1")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)


@dataclass(frozen=True)
class AppendOnlyTable(ParquetTable):
    """A table whose rows are immutable once written, such as a dimension table."""

    def append(self, df: DataFrame) -> None:
        """Append ``df``. The caller must ensure its keys are not already in the table."""
        self._conform(df).hint("rebalance").write.mode("append").parquet(self.path)

    def add_missing(self, df: DataFrame) -> None:
        """Append only the rows of ``df`` whose keys are not already in the table."""
        self.append(df.join(self.read(), list(self.keys), "left_anti"))


@dataclass(frozen=True)
class UpsertTable(ParquetTable):
    """A table that supports upserts by key. The partition value must be derived from the key.

    A write replaces only the affected partitions. Spark commits them after every task succeeds, so
    executor loss and job failures leave the table unchanged. The commit itself is not atomic: only
    one writer at a time is supported, and a DataFrame read before a write is stale afterwards.

    With ``rebalance`` disabled, each task writes one file per table partition. This avoids a full
    shuffle and a sort by key for wide rows, and suits tables with few partitions.
    The ``plain`` columns are written without dictionary encoding.
    """

    partitioning: Partitioning
    rebalance: bool = True
    plain: Sequence[str] = ()

    def partitions(self) -> set[int]:
        return self.partitioning.stored_in(self.spark, self.path)

    def read_partitions(self, values: Collection[int]) -> DataFrame:
        return self.partitioning.read(self.spark, self.path, self.schema, values)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read all existing rows in the partitions affected by ``df``."""
        return self.read_partitions(
            self.partitioning.touched_by(df) if self.partitions() else ()
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the affected partitions with the rows of ``df``.

        Rebalancing splits a large partition across tasks and produces evenly sized files.
        """
        partition_col = self.partitioning.name
        output_df = self._conform(df).select("*", self.partitioning.column())
        if self.rebalance:
            output_df = output_df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *self.keys
            )
        writer = output_df.write.partitionBy(partition_col)
        writer = writer.options(
            partitionOverwriteMode="dynamic", **parquet_options(self.plain)
        )
        writer.mode("overwrite").parquet(self.path)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing rows, df)``."""
        df = self._frozen(df)
        self.replace_partitions(merge_fn(self.read_around(df), df))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Matching rows are replaced in full."""
        self.merge(
            self._conform(df), lambda old, new: self._without(old, new).unionByName(new)
        )

    def upsert_or_delete(self, changes_df: DataFrame, delete: Column) -> None:
        """Delete the keys of the rows in ``changes_df`` that match ``delete`` and upsert the rest.

        Dynamic overwrite skips partitions with no output rows, so those are cleared separately.
        """
        has_partitions = bool(self.partitions())
        changes_df = self._frozen(changes_df)
        delete = delete.eqNullSafe(True)
        upserts_df = self._conform(changes_df.where(~delete))
        emptied_partitions = (
            self._emptied_by(changes_df.where(delete), upserts_df)
            if has_partitions
            else set()
        )
        unchanged_df = self._without(self.read_around(changes_df), changes_df)
        self.replace_partitions(unchanged_df.unionByName(upserts_df))
        empty_writer = create_empty_df(self.spark, self.schema).write.mode("overwrite")
        for value in emptied_partitions:
            empty_writer.parquet(f"{self.path}/{self.partitioning.name}={value:d}")

    def _frozen(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` if the table has partitions, since merging reads it more than once."""
        return checkpoint(df) if self.partitions() else df

    def _without(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, list(self.keys), "left_anti")

    def _emptied_by(self, deletes_df: DataFrame, upserts_df: DataFrame) -> set[int]:
        get_partitions = self.partitioning.touched_by
        candidates = (get_partitions(deletes_df) & self.partitions()) - get_partitions(
            upserts_df
        )
        if not candidates:
            return candidates
        return candidates - get_partitions(
            self._without(self.read_partitions(candidates), deletes_df)
        )
