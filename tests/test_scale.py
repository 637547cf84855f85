"""Tests for the query plans and helpers that let jobs scale to large and skewed input."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from quotemill.operators.joins import filter_by_keys, lookup_join, salted_join
from quotemill.operators.performance import prefilter_top_n_candidates
from quotemill.queries.catalog import QUERIES
from quotemill.sources import scratch
from tests.support import assert_same_rows, get_test_data_dir, collect_sorted_rows

LAZY_QUERIES = [
    "asset_class_rollup",
    "calendar_relative_returns",
    "daily_leaderboard",
    "duplicate_rows",
    "ewma_volatility",
    "ingest_bars",
    "investment_value",
    "metric_facts",
    "missing_trading_days",
    "money_weighted_return",
    "portfolio_month_end_value",
    "run_range_coverage",
    "split_adjusted_prices",
    "ticks_in_benchmark_units",
    "total_returns",
    "trailing_year_value",
    "winner_rotation_backtest",
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        QUERIES[name](spark, get_test_data_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return 9,000 skewed rows: a third have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(9000, numPartitions=12).withColumn("key", key)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_global_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_metrics_share_one_sort_and_broadcast_benchmark_once(plan_of):
    plan = plan_of("metrics_vs_other_benchmark")
    asset_plan, benchmark_plan = plan.split("BroadcastExchange")
    assert (
        asset_plan.count("Exchange hashpartitioning"),
        asset_plan.count("Sort ["),
    ) == (2, 1)
    assert "EqualTo(asset_symbol,EUR)" in benchmark_plan
    assert "source" not in plan and "partial_max_by" in asset_plan


def test_ewma_volatility_reuses_returns_sort(plan_of):
    assert plan_of("ewma_volatility").count("Sort [") == 1


def test_value_at_risk_backtest_sorts_once(plan_of):
    assert plan_of("value_at_risk_backtest").count("Sort [") == 1


def test_top_n_prefilter_prunes_rows_and_keeps_ties(spark):
    columns = ["id < 2 AS date", "'best' AS side", "string(id) AS asset_symbol", "id"]
    standings_df = spark.range(5000).selectExpr(*columns, "id div 4 AS standing")
    candidate_ids = {
        row.id for row in prefilter_top_n_candidates(standings_df, places=5).collect()
    }
    assert set(range(8)) <= candidate_ids and len(candidate_ids) < 40


def test_dividend_reinvestment_stage_sorts_prices_once(plan_of):
    final_stage_plan = plan_of("total_returns").split("Exchange hashpartitioning")[0]
    assert final_stage_plan.count("Sort [") == 1


def test_payload_is_parsed_at_most_once_per_schema(plan_of):
    for name in ("ingest_bars", "ingest_ticks", "strict_run_gate"):
        assert plan_of(name).count("from_json(StructField(items,") == 2


@pytest.mark.usefixtures("no_broadcast")
def test_non_broadcast_lookup_joins_do_not_recompute_input(plan_of):
    conversion_plan = plan_of("prices_in_base_currency")
    assert (
        conversion_plan.count("FileScan"),
        conversion_plan.count("Exchange hashpartitioning"),
    ) == (3, 2)
    assert "raw_prices" not in conversion_plan
    assert plan_of("ticks_in_benchmark_units").count("FileScan") == 3


def test_filters_and_limits_are_pushed_below_shuffle(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date,", plan_of("trailing_range")
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("daily_leaderboard"))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_keys_and_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(600).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], how, rows_per_salt=250)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    partitions_per_key = Counter(
        key
        for key, _ in set(
            collect_sorted_rows(joined_df.select("key", F.spark_partition_id()))
        )
    )
    assert {key for key, count in partitions_per_key.items() if count > 1} == {
        0,
        None if how == "left" else 0,
    }


@pytest.mark.parametrize("max_listed", [4, 5])
def test_filter_by_keys_returns_same_rows_via_filter_or_join(spark, skewed, max_listed):
    filtered_df = filter_by_keys(skewed, spark.range(5).toDF("key"), "key", max_listed)
    assert_same_rows(filtered_df, skewed.where("key < 5"))


def test_salted_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        salted_join(skewed, skewed.select(F.col("key").cast("int")), ["key"])


def test_lookup_join_salts_only_with_large_lookup_and_hot_key(spark, skewed, capsys):
    for lookup_size, rows_per_salt, expect_salted in [
        (10, 250, False),
        (10**9, 250, True),
        (10**9, 9000, False),
    ]:
        lookup_df = spark.range(lookup_size).toDF("key")
        lookup_join(
            skewed, lookup_df, ["key"], "left", rows_per_salt=rows_per_salt
        ).explain()
        assert ("_salt" in capsys.readouterr().out) == expect_salted


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in scratch.stage(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
