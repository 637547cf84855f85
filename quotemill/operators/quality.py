"""Data quality checks for raw rows and cleaned prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quotemill.config import BASE_CURRENCY
from quotemill.functions.windows import asset_history_window, expanding_window
from quotemill.operators.cleaning import deduplicate_by_key
from quotemill.operators.joins import ROWS_PER_SALT, find_skewed_keys, lookup_join

# Metrics in the quality report, in output order.
QUALITY_METRICS = (
    "null_date",
    "null_asset_symbol",
    "null_price",
    "duplicate_rows",
    "non_positive_prices",
)


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``total_rows`` and ``null_rows`` for each column, counting NaN as null."""
    column_names = list(columns or df.columns)
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(_is_missing(df, name)).alias("null_rows"),
        )
        for name in column_names
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def duplicate_rows(
    df: DataFrame,
    keys: Sequence[str] = ("date", "asset_symbol"),
    hot_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return all rows with a duplicate key, sorted by key, with the key's row count in ``copies``.

    Key comparison is null-safe. A single range shuffle serves both the count and the sort. Skewed
    keys with more than ``hot_rows`` rows are counted up front so they can be salted across tasks.
    """
    key = F.struct(*keys)
    partition_cols = [*keys, "_salt"]
    with_skew_counts = df.withColumn("_key", key).join(
        find_skewed_keys(df, key, hot_rows), "_key", "left"
    )
    salted = with_skew_counts.withColumn(
        "_salt", F.when(F.isnotnull("_rows"), F.spark_partition_id())
    )
    key_count = F.coalesce(
        "_rows", F.count("*").over(Window.partitionBy(partition_cols))
    )
    with_counts = (
        salted.drop("_key")
        .repartitionByRange(*partition_cols)
        .withColumn("copies", key_count)
    )
    return (
        with_counts.where("copies > 1")
        .orderBy(partition_cols)
        .select(*df.columns, "copies")
    )


def non_positive_prices(raw: DataFrame) -> DataFrame:
    """Return rows with a price <= 0. ``loses_day`` flags those that make cleaning drop the day."""
    deduplicated = deduplicate_by_key(
        raw.select("asset_symbol", "date", "price", "seq")
    )
    dropped_days = deduplicated.where("price <= 0").select(
        "seq", F.lit(True).alias("loses_day")
    )
    flagged = lookup_join(raw.where("price <= 0"), dropped_days, ["seq"], "left")
    return flagged.fillna({"loses_day": False})


def compute_daily_quality_counts(
    raw: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the quality counts and any ``extra_aggs`` per asset and date."""
    return raw.groupBy(*by, "date", "asset_symbol").agg(
        F.count("*").alias("total_rows"),
        F.count_if(_is_missing(raw, "price")).alias("null_price"),
        F.count_if(F.col("price") <= 0).alias("non_positive_prices"),
        *extra_aggs,
    )


def aggregate_quality_counts(
    daily_counts: DataFrame, by: Sequence[str] = (), earlier_rows: Column | int = 0
) -> DataFrame:
    """Aggregate ``compute_daily_quality_counts`` into ``total_rows`` and the five metric columns.

    If ``earlier_rows`` gives each key's previous row count, the results are increments to the
    previous totals. A key that previously had exactly one row also counts that row as a new
    duplicate.
    """
    row_count = F.col("total_rows")
    prior_count = F.lit(earlier_rows)
    metrics = {
        "total_rows": row_count,
        "null_date": F.when(F.col("date").isNull(), row_count),
        "null_asset_symbol": F.when(F.col("asset_symbol").isNull(), row_count),
        "null_price": F.col("null_price"),
        "duplicate_rows": F.when(prior_count == 1, row_count + 1).when(
            prior_count + row_count > 1, row_count
        ),
        "non_positive_prices": F.col("non_positive_prices"),
    }
    return daily_counts.groupBy(*by).agg(
        *[F.zeroifnull(F.sum(c)).alias(n) for n, c in metrics.items()]
    )


def build_quality_report(raw: DataFrame) -> DataFrame:
    """Return one row per quality metric, in report order. All rows of a duplicate key count."""
    return build_quality_report_from_counts(compute_daily_quality_counts(raw))


def build_quality_report_from_counts(daily_counts: DataFrame) -> DataFrame:
    return aggregate_quality_counts(daily_counts).unpivot(
        [], list(QUALITY_METRICS), "metric", "value"
    )


def missing_days(
    df: DataFrame, group: str = "asset_symbol", day: str = "date"
) -> DataFrame:
    """Count the missing calendar days between each group's first and last date.

    Dates are packed into 64-bit bitmaps, so the shuffle has one row per group and bitmap instead
    of one per group and day.
    """
    epoch_day = F.unix_date(day)
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, F.lit(64))
    )
    bitmaps = (
        df.where(F.col(group).isNotNull() & F.col(day).isNotNull())
        .groupBy(group, F.shiftright(epoch_day, 6))
        .agg(
            F.bit_or(day_bit).alias("days"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
    )
    expected_days = F.datediff(F.max("last"), F.min("first")) + 1
    return bitmaps.groupBy(group).agg(
        (expected_days - F.sum(F.bit_count("days"))).alias("missing_days")
    )


def find_suspect_prices(
    prices: DataFrame, spike_factor: float = 2.0, min_frozen_rows: int = 5
) -> DataFrame:
    """Find anomalous prices that pass cleaning but distort the metrics.

    A ``spike`` is above or below both adjacent prices by more than a factor of ``spike_factor``.
    A ``frozen`` quote is a run of at least ``min_frozen_rows`` equal prices. The base currency is
    excluded because its price is expected to be constant.
    """
    asset_window = asset_history_window()
    price = F.col("price")
    prev_price = F.col("before")
    next_price = F.col("after")
    with_neighbours = prices.where(F.col("asset_symbol") != BASE_CURRENCY).withColumns(
        {
            "before": F.lag(price).over(asset_window),
            "after": F.lead(price).over(asset_window),
            "row": F.row_number().over(asset_window),
        }
    )

    def value_at_run_start(col_name: str) -> Column:
        return F.max(F.when(~price.eqNullSafe(prev_price), F.col(col_name))).over(
            expanding_window(asset_window)
        )

    runs = with_neighbours.withColumns(
        {
            "first_date": value_at_run_start("date"),
            "price_rows": (F.col("row") - value_at_run_start("row") + 1).cast("long"),
        }
    )
    is_spike_up = (price > prev_price * spike_factor) & (
        price > next_price * spike_factor
    )
    is_spike_down = (price < prev_price / spike_factor) & (
        price < next_price / spike_factor
    )
    is_frozen = ~price.eqNullSafe(next_price) & (F.col("price_rows") >= min_frozen_rows)
    problem = (
        F.when(is_spike_up | is_spike_down, "spike")
        .when(is_frozen, "frozen")
        .alias("problem")
    )
    flagged = runs.select(
        "asset_symbol",
        "first_date",
        F.col("date").alias("last_date"),
        problem,
        "price_rows",
        price,
    )
    return flagged.where(F.col("problem").isNotNull())


def _is_missing(df: DataFrame, col_name: str) -> Column:
    is_float = isinstance(df.schema[col_name].dataType, (DoubleType, FloatType))
    return F.isnull(col_name) | F.isnan(col_name) if is_float else F.isnull(col_name)
