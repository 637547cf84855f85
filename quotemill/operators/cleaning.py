"""Deduplicate and filter raw records to one valid price per asset and day."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotemill.functions.numbers import as_column, is_positive
from quotemill.operators.joins import collect_skewed_keys

PRICE_KEY = ("asset_symbol", "date")
MAX_NUMBERED_SOURCES = 64

# A task needs at most a few hundred MB to clean and sort this many raw records.
MAX_TASK_DELIVERIES = 500_000


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str] = PRICE_KEY, order: Column | str = "seq"
) -> DataFrame:
    """Keep the row with the highest ``order`` per key, dropping rows with a null key column.

    Rows that tie on ``order`` must be exact duplicates. Using an aggregate instead of a window
    allows partial aggregation before the shuffle, so hot keys add no extra cost.
    """
    non_null = df
    for key in keys:
        non_null = non_null.where(F.col(key).isNotNull())
    latest_values = [
        F.max_by(name, order).alias(name) for name in df.columns if name not in keys
    ]
    return non_null.groupBy(*keys).agg(*latest_values).select(df.columns)


def clean_prices(raw: DataFrame, order: Column | str = "seq") -> DataFrame:
    """Keep the latest record per asset and day, then drop invalid prices.

    If the latest record is invalid the whole day is dropped, since it supersedes earlier records.
    """
    return deduplicate_by_key(raw, PRICE_KEY, order).where(is_positive("price"))


def repartition_by_asset(raw: DataFrame, order: Column | str = "seq") -> DataFrame:
    """Repartition raw records by asset, keeping partition size bounded as the table grows.

    Spark sizes tasks by compressed bytes, up to a fixed number of partitions, but a price takes ten
    times its stored size in a hash table or a sort. This shuffle is reused by ``clean_prices`` and
    all downstream per-asset windows. Skewed assets, with at least a tenth of the target partition
    size, are first deduplicated across all tasks, which limits them to one row per day.
    """
    num_partitions = math.ceil(raw.count() / MAX_TASK_DELIVERIES)
    if num_partitions <= 1:
        return raw
    symbol = F.col("asset_symbol")
    df = raw.where(symbol.isNotNull())
    if skewed_keys := collect_skewed_keys(df, symbol, MAX_TASK_DELIVERIES // 10):
        deduplicated = deduplicate_by_key(
            df.where(symbol.isin(skewed_keys)), PRICE_KEY, order
        )
        df = df.where(~symbol.isin(skewed_keys)).unionByName(deduplicated)
    return df.repartition(
        max(num_partitions, raw.sparkSession.sparkContext.defaultParallelism), symbol
    )


def clean_prices_with_source(
    raw: DataFrame, order: Column | str = "seq", max_sources: int = MAX_NUMBERED_SOURCES
) -> DataFrame:
    """Apply ``clean_prices`` and return the key columns, ``price`` and ``source``.

    Aggregating a string column forces a sort both before and after the shuffle. Up to
    ``max_sources`` source names are therefore dictionary-encoded as integers, which lets Spark use
    hash aggregation as long as ``order`` is also numeric.
    """
    df = raw.select(*PRICE_KEY, "price", "source", as_column(order).alias("seq"))
    source_names = []
    if isinstance(df.schema["seq"].dataType, NumericType):
        sources = df.select("source").dropna().distinct()
        source_names = [name for (name,) in sources.take(max_sources + 1)]
    if not 0 < len(source_names) <= max_sources:
        return clean_prices(df).drop("seq")
    dictionary = F.lit(source_names)
    source = F.col("source")
    encoded = df.withColumn("source", F.array_position(dictionary, source).cast("int"))
    return (
        clean_prices(encoded)
        .withColumn("source", F.get(dictionary, source - 1))
        .drop("seq")
    )
