"""Parquet partitioning schemes, with reads that prune partitions before listing their files."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.dates import (
    HOUR_MS,
    date_key,
    epoch_ms,
    month_key,
    time_bucket,
)
from quotemill.sources.tables import create_empty_df


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the expression that derives it.

    Values are months, days, hours or a fixed number of buckets, so the set of partitions affected
    by a batch stays small regardless of batch size.
    """

    name: str
    value: Callable[[], Column]

    def column(self) -> Column:
        return self.value().alias(self.name)

    def touched_by(self, df: DataFrame) -> set[int]:
        return {value for (value,) in df.select(self.column()).distinct().collect()} - {
            None
        }

    def stored_in(self, spark: SparkSession, folder: str) -> set[int]:
        file_system, path = _resolve_hadoop_path(spark, folder)
        if not file_system.exists(path):
            return set()
        name_parts = [
            entry.getPath().getName().partition("=")
            for entry in file_system.listStatus(path)
        ]
        return {int(value) for name, _, value in name_parts if name == self.name}

    def read(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        values: Collection[int],
    ) -> DataFrame:
        """Read the given partitions, ignoring any that do not exist."""
        existing_values = sorted(self.stored_in(spark, folder).intersection(values))
        if not existing_values:
            return create_empty_df(spark, schema)
        paths = [f"{folder}/{self.name}={value}" for value in existing_values]
        reader = spark.read.schema(schema).option("basePath", folder)
        return reader.parquet(*paths).select(schema.names)


MONTH_PARTITIONING = Partitioning("month_key", lambda: month_key("date"))


def partition_by_day(column: str) -> Partitioning:
    return Partitioning("day_key", lambda: date_key(column))


def partition_by_hour(column: str) -> Partitioning:
    """Partition by the number of hours since the Unix epoch."""
    return Partitioning(
        "hour_key", lambda: time_bucket(epoch_ms(column), HOUR_MS).cast("int")
    )


def partition_by_bucket(column: str, num_buckets: int) -> Partitioning:
    return Partitioning(
        "bucket", lambda: F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")
    )


def create_directory(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def _resolve_hadoop_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path that Spark's readers would use for ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
