"""Test helpers for building small tables and comparing results."""

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.schemas import DATE, DOUBLE, INPUT_TABLES, STRING, struct

PRICES_SCHEMA = struct(date=DATE, asset_symbol=STRING, price=DOUBLE)
FIRST_DAY = date(2024, 1, 1)

# Twelve days (Thursday to Monday) of synthetic prices for four assets with different calendars.
MIXED_START = date(2024, 1, 25)
MIXED_SERIES = {
    "BTC": [100, 110, 99, 108, 120, 114, 125, 100, 105, 126, 130, 140],
    "STOCK": [50, 51, None, None, 54, 52, 55, 50, 53, None, None, 56],
    "EUR": [1.10, 1.11, None, 1.12, 1.10, 1.09, 1.10, 1.12, 1.13, None, 1.11, None],
    "USD": [1] * 12,
}

Series = Mapping[str, Iterable[float | None]]


def get_test_data_dir(name: str) -> str:
    """Return the path of the ``name`` subdirectory of ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def price_rows(series: Series, start: date = FIRST_DAY) -> list[tuple]:
    """Build clean price rows for consecutive days from ``start``, skipping ``None`` prices."""
    return [
        (start + timedelta(days=offset), symbol, float(price))
        for symbol, prices in series.items()
        for offset, price in enumerate(prices)
        if price is not None
    ]


def make_price_df(
    spark: SparkSession, series: Series, start: date = FIRST_DAY
) -> DataFrame:
    return make_df(spark, price_rows(series, start), PRICES_SCHEMA)


def make_mixed_calendar_df(spark: SparkSession) -> DataFrame:
    return make_price_df(spark, MIXED_SERIES, MIXED_START)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_by_key(df: DataFrame, key: str = "asset_symbol") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_writer_task_ids(folder: Path | str) -> set[str]:
    """Return the ids of the tasks that wrote the Parquet files under ``folder``."""
    return {file.name.split("-")[1] for file in Path(folder).rglob("part-*.parquet")}


def read_report_lines(folder: Path | str) -> list[str]:
    parts = sorted(Path(folder).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def write_tables(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small float differences."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
        )
        if name in float_columns:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-10, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.select(actual.columns).toArrow())
