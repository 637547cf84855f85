from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from quotemill.schemas import ASSET_LISTINGS, RAW_PRICES
from quotemill.sources.keyed_table import UpsertTable
from quotemill.sources.partitions import MONTH_PARTITIONING
from tests.support import PRICES_SCHEMA, day, make_df, collect_sorted_rows

LOADED_AT = datetime(2024, 3, 10, 2, 30)


def make_listings_df(spark, *symbols, name="first name"):
    rows = [(n, symbol, name, "stock", "USD") for n, symbol in enumerate(symbols)]
    return make_df(spark, rows, ASSET_LISTINGS)


def make_raw_prices_df(spark, *rows):
    return make_df(
        spark, [(seq, *row, "bars", 1) for seq, row in enumerate(rows)], RAW_PRICES
    )


def files(path):
    return set(Path(path).rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    key_columns = ["asset_symbol", "date"]
    prices_table = UpsertTable(
        spark, str(tmp_path), "prices", PRICES_SCHEMA, key_columns, MONTH_PARTITIONING
    ).create()
    prices_table.upsert(
        make_df(spark, [(day(n), "A", 1.0) for n in (0, 1, 40, 70)], PRICES_SCHEMA)
    )
    return prices_table


def test_deleting_last_row_empties_partition(spark, table):
    changes = [
        (day(0), "A", None),
        (day(40), "A", None),
        (day(70), "A", 2.0),
        (day(99), "A", None),
    ]
    for _ in range(2):
        table.upsert_or_delete(
            make_df(spark, changes, PRICES_SCHEMA), delete=F.isnull("price")
        )
        assert collect_sorted_rows(table.read()) == [
            (day(1), "A", 1.0),
            (day(70), "A", 2.0),
        ]


def test_failed_write_leaves_table_unchanged(table):
    rows_before = collect_sorted_rows(table.read())
    failing_expr = F.when(
        F.col("date") == day(70), F.raise_error("made to fail")
    ).otherwise(5.0)
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace_partitions(table.read().withColumn("price", failing_expr))
    assert collect_sorted_rows(table.read()) == rows_before
