"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quotemill.llm.columnar import text_slices
from quotemill.sources.scratch import checkpoint, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_IDS = 1_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextMetricsFn = Callable[[pa.Array], Mapping[str, object]]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, unless the session already configures a limit.

    Each text batch has several off-heap copies, and larger batches are no faster.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def compute_text_metrics(
    text_column: Column | str, metrics_fn: TextMetricsFn, schema_ddl: str
) -> dict[str, Column]:
    """Apply ``metrics_fn`` to batches of whole texts and return the ``schema_ddl`` columns by name.

    Only the text is sent to Python, and only once regardless of how many output columns are used.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], row_type)]
        for row_slice in text_slices(texts):
            values = metrics_fn(texts[row_slice])
            arrays = [pa.array(values[field.name], field.type) for field in row_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(row_type)))
        return pa.concat_arrays(chunks)

    metrics = compute_metrics(text_column)
    return {name: metrics[name] for name in schema.names}


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Keep the row with the greatest ``order_columns`` values for each id, dropping null ids.

    Ties are broken deterministically by a hash of the whole row. The id column is scanned first and
    only rows with duplicate ids are shuffled, so a single duplicate does not shuffle the corpus.
    """
    valid_rows = df.where(F.col(id_column).isNotNull())
    keyed_rows = valid_rows.select(
        F.col(id_column).alias("id"), F.struct("*").alias("row")
    )
    duplicate_ids = keyed_rows.groupBy("id").count().where("count > 1").select("id")
    if duplicate_ids.isEmpty():
        return valid_rows
    duplicate_ids = stage(duplicate_ids)
    row = F.col("row")
    sort_key = F.struct(
        *[row[name] for name in order_columns], F.xxhash64(row.cast("string"))
    )
    duplicate_rows = join_ids(keyed_rows, duplicate_ids, "id", "left_semi")
    deduplicated = checkpoint(
        duplicate_rows.groupBy("id").agg(F.max_by(row, sort_key).alias("row"))
    )
    unique_rows = join_ids(keyed_rows, duplicate_ids, "id", "left_anti")
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def join_ids(
    df: DataFrame, ids: DataFrame, id_column: str, how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame with a staged table of ids and a few numeric columns.

    Counts ``ids`` and broadcasts it if it has at most ``MAX_BROADCAST_IDS`` rows, which avoids
    shuffling the wide side. Larger tables use a shuffle join on the id.
    """
    return df.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, id_column, how
    )


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_range(count: Column | str) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be positive."""
    count = F.col(count) if isinstance(count, str) else count
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))
