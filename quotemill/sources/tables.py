"""Input tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.schemas import INPUT_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1, numPartitions=1).select(columns).limit(0)
