"""Base class for streaming jobs: file source, query startup and archive replay."""

from abc import ABC, abstractmethod
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


class StreamJob(ABC):
    """A job that streams Parquet files from a landing directory into tables under ``folder``.

    Spark may retry a batch after a failure, so ``publish`` must be idempotent. Together with the
    checkpoint in ``folder``, this ensures that a restart neither loses nor duplicates rows.
    """

    input_schema: ClassVar[StructType]
    arrival_column: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its batches reach ``publish``."""
        return stream_df

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_bytes_per_batch: int = 2**36,
    ) -> StreamingQuery:
        """Process the available files and stop, or poll every ``trigger_interval`` if set."""
        reader = self.spark.readStream.schema(self.input_schema)
        stream_df = reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            landing_dir
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.foreachBatch(self.publish)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def replay(self, archive_df: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Build the job's tables from archived rows and return its result.

        Rows are written to the landing directory unchanged and in arrival order, in chunks of
        roughly equal size. The job stops after each chunk and resumes from its checkpoint.
        """
        landing_dir = f"{self.folder}/landing"
        probabilities = [i / num_chunks for i in range(1, num_chunks)]
        quantiles = (
            archive_df.approxQuantile(self.arrival_column, probabilities, 0.05)
            if probabilities
            else []
        )
        bounds = [None, *sorted({int(quantile) for quantile in quantiles}), None]
        arrival_col = F.col(self.arrival_column)
        for lower, upper in pairwise(bounds):
            chunk_df = (
                archive_df if lower is None else archive_df.where(arrival_col > lower)
            )
            chunk_df = (
                chunk_df if upper is None else chunk_df.where(arrival_col <= upper)
            )
            chunk_df.write.mode("append").parquet(landing_dir)
            self.start(landing_dir).awaitTermination()
        return self.read()
