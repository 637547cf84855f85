"""Price cleaning and sorting keep partition sizes bounded as the table grows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill.operators import cleaning
from quotemill.queries import inputs, performance, performance_sql
from tests.support import (
    assert_same_table,
    day,
    price_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

ROWS_PER_TASK = 500


@pytest.fixture
def tables(tmp_path, monkeypatch):
    """Synthetic prices for 60 assets, plus one skewed asset with 30 records per date."""
    series = {
        f"S{k}": [10 + math.sin(n * k) for n in range(39)] + [1 + k % 10]
        for k in range(60)
    }
    rows = price_rows(series)
    for k in range(30):
        rows += price_rows({"BTC": [10 + math.cos(n * k) for n in range(40)]})
    rows += [(day(3), "BTC", -1.0), (None, "BTC", 1.0), (day(3), None, 1.0)]
    monkeypatch.setattr(cleaning, "MAX_TASK_DELIVERIES", ROWS_PER_TASK)
    return write_tables(
        tmp_path, raw_prices=[(n, *row, "bars", 1) for n, row in enumerate(rows)]
    )


def test_partition_count_scales_with_input_size(spark, tables):
    sizes = Counter(
        collect_sorted_rows(
            inputs.read_prices(spark, tables).select(F.spark_partition_id())
        )
    )
    assert sizes.total() == 61 * 40 - 1
    assert len(sizes) == 8 and max(sizes.values()) < 1.5 * ROWS_PER_TASK


def test_var_backtest_matches_sql_and_sorts_once_after_repartition(
    spark, tables, capsys
):
    backtest_df = performance.value_at_risk_backtest(spark, tables)
    backtest_df.explain()
    final_stage, upstream_plan = capsys.readouterr().out.split("Exchange", 1)
    assert (
        final_stage.count("Sort [") == 1
        and "8), REPARTITION_BY_NUM" in upstream_plan.splitlines()[0]
    )
    assert_same_table(
        backtest_df.toArrow(), run_sql(tables, performance_sql.VALUE_AT_RISK_BACKTEST)
    )
