"""Snapshot and report I/O. Each output is a named subdirectory of the given directory.

Writing the same name again overwrites only that output. Reports are globally sorted, so reading
the part files in filename order gives the full report. A small report has a single part file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.config import DateRange

# Snappy, Spark's default codec, achieves no compression on prices and metrics.
PARQUET_CODEC = "zstd"

# Symbols must round-trip exactly, so preserve whitespace and escape quotes per RFC 4180.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def parquet_options(plain_cols: Sequence[str] = ()) -> dict[str, str]:
    """Return writer options, disabling dictionary encoding for high-cardinality ``plain_cols``."""
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in plain_cols
    }
    return {"compression": PARQUET_CODEC, **dictionary_options}


def write_parquet(
    df: DataFrame, folder: str, name: str, plain_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back with the same schema."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").options(**parquet_options(plain_cols)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(
    df: DataFrame,
    folder: str,
    name: str,
    date_range: DateRange,
    plain_cols: Sequence[str] = (),
) -> DataFrame:
    """Write the Parquet snapshot ``{name}_{start}_{end}`` and read it back."""
    return write_parquet(df, folder, f"{name}_{date_range}", plain_cols)


def read_snapshots(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Read the snapshot for ``date_range``, or all snapshots if no range is given."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}_{date_range or '*'}")


def write_csv_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as CSV with a header, preserving row order, and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS)
    return reader.csv(path, multiLine=True)


def write_text_report(
    lines_df: DataFrame, folder: str, name: str, order: Sequence[Column | str]
) -> None:
    """Write the column ``line`` as UTF-8 text, sorted by ``order``."""
    lines_df.orderBy(*order).select("line").write.mode("overwrite").text(
        f"{folder}/{name}"
    )
