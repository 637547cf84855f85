"""Join helpers that handle skewed keys.

Broadcast hints are used only on data whose size does not grow with the input. All other price
joins are left to Spark, which broadcasts a side only if its estimated size is small enough.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 20_000
MAX_SALTS = 4_096
MAX_SKEWED_KEYS = 10_000
MAX_ISIN_VALUES = 1_000


def join_calendar(
    df: DataFrame,
    calendar_df: DataFrame,
    on: str | Sequence[str] = "date",
    how: str = "left",
) -> DataFrame:
    """Broadcast join a table with a few values per day or period, such as one asset's series.

    Such a table is bounded at 36,525 days per century regardless of the asset count, so it is safe
    to broadcast. ``df`` keeps its partitioning and sort order for downstream windows.
    """
    return df.join(
        F.broadcast(calendar_df), on if isinstance(on, str) else list(on), how
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_isin_values: int = MAX_ISIN_VALUES
) -> DataFrame:
    """Return the rows whose ``key`` appears in ``keys_df``.

    Up to ``max_isin_values`` values use an ``isin`` filter, which is pushed down past any cleaning
    to the scan. Larger key sets use a semi join.
    """
    key_values = [value for (value,) in keys_df.select(key).take(max_isin_values + 1)]
    if len(key_values) <= max_isin_values:
        return df.where(F.col(key).isin(key_values))
    return df.join(keys_df, key, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join ``df``, whose keys may be skewed, to a lookup table of any size.

    A lookup under the session's broadcast threshold needs no shuffle and is unaffected by skew.
    Larger lookups use a salted join.
    """
    if _fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    return salted_join(df, lookup, keys, how, spread_by, rows_per_salt)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join, salting the skewed keys of ``df`` (including null) across tasks.

    Keys are counted once, eagerly, using only the key columns. If none is skewed, this is a
    regular join. A skewed key gets one salt per ``rows_per_salt`` rows, and only its lookup rows
    are replicated. The salt is derived from ``spread_by``, a column that varies within a key, or
    otherwise from the partition ID, which also splits exact duplicates. Unlike a random salt, both
    are deterministic across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}")
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The keys {keys} need the same types on both sides to hash alike"
        )
    key_hash = F.xxhash64(*keys)
    skewed_keys = [
        row.asDict()
        for row in _get_most_frequent_keys(df, key_hash, rows_per_salt).collect()
    ]
    if not skewed_keys:
        return df.join(lookup, list(keys), how)
    parsed = F.from_json(
        F.lit(json.dumps(skewed_keys)), "array<struct<_key: long, _rows: long>>"
    )
    skewed_keys_df = F.broadcast(
        df.sparkSession.range(1, numPartitions=1).select(F.inline(parsed))
    )
    num_salts = F.least(
        F.ceil(F.coalesce("_rows", F.lit(1)) / rows_per_salt), F.lit(MAX_SALTS)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        with_counts = side.withColumn("_key", key_hash).join(
            skewed_keys_df, "_key", "left"
        )
        return with_counts.withColumn("_salts", num_salts.cast("int")).drop(
            "_key", "_rows"
        )

    salt_source = F.hash(spread_by) if spread_by else F.spark_partition_id()
    salted = with_salt_count(df).withColumn("_salt", F.pmod(salt_source, "_salts"))
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    joined = salted.drop("_salts").join(
        replicated_lookup.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def find_skewed_keys(
    df: DataFrame, key: Column, threshold: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the most frequent values of ``key`` as ``_key`` and ``_rows``, with a broadcast hint.

    The result is capped at ``MAX_SKEWED_KEYS``. Any key excluded by the cap accounts for under
    1/10,000 of the rows and is treated as non-skewed.
    """
    return F.broadcast(_get_most_frequent_keys(df, key, threshold))


def collect_skewed_keys(
    df: DataFrame, key: Column, threshold: int = ROWS_PER_SALT
) -> list:
    """Like ``find_skewed_keys``, but return a list small enough for an ``isin`` filter."""
    return [
        row["_key"]
        for row in _get_most_frequent_keys(df, key, threshold).take(MAX_ISIN_VALUES)
    ]


def _get_most_frequent_keys(df: DataFrame, key: Column, threshold: int) -> DataFrame:
    counts = df.groupBy(key.alias("_key")).agg(F.count("*").alias("_rows"))
    skewed_keys = counts.where(F.col("_rows") > threshold).orderBy(
        F.desc("_rows"), "_key"
    )
    return skewed_keys.limit(MAX_SKEWED_KEYS)


def _fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``lookup`` is within the auto-broadcast threshold."""
    execution = lookup._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold
