"""Streaming jobs for daily prices from feed responses and latest asset metrics from raw prices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.config import MetricSpec
from quotemill.functions.numbers import is_positive
from quotemill.functions.windows import expanding_window, whole
from quotemill.operators import ingest
from quotemill.operators.cleaning import PRICE_KEY, deduplicate_by_key
from quotemill.operators.metrics import get_latest_risk_metrics
from quotemill.operators.returns import with_returns
from quotemill.schemas import (
    DATE,
    DELIVERIES,
    DOUBLE,
    FEED_PAYLOADS,
    LONG,
    RAW_PRICES,
    STRING,
    double_fields,
    struct,
)
from quotemill.session import run_concurrently
from quotemill.sources.keyed_table import UpsertTable
from quotemill.sources.partitions import (
    Partitioning,
    partition_by_bucket,
    partition_by_day,
)
from quotemill.sources.scratch import checkpoint
from quotemill.streaming.runner import StreamJob
from quotemill.streaming.sinks import write_batch

STREAMING_METRIC_SPEC = MetricSpec(horizons=(7, 30), frames=(30,))
RECENT_PRICES_SCHEMA = struct(
    asset_symbol=STRING, date=DATE, price=DOUBLE, seq=LONG, kept_from=DATE
)


class PayloadPrices(StreamJob):
    """Validates feed responses and upserts the latest positive price per feed, symbol and day.

    The highest ``payload_seq`` takes precedence regardless of arrival order, and an invalid later
    response never overwrites an earlier price. Rejected responses are written to ``quarantine``.
    """

    input_schema = FEED_PAYLOADS
    arrival_column = "payload_seq"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partitioning: Partitioning = partition_by_day("date"),
    ) -> None:
        super().__init__(spark, folder)
        key_fields = {"feed": STRING, "provider_symbol": STRING, "date": DATE}
        schema = struct(**key_fields, price=DOUBLE, payload_seq=LONG)
        self.prices = UpsertTable(
            spark, folder, "prices", schema, list(key_fields), partitioning
        ).create()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return ingest.without_sound_bodies(ingest.judge_responses(stream_df))

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(batch_df)
        responses_df = validated_df.select(
            "payload_seq", "feed", "provider_symbol", "status", "points"
        )
        updates_df = ingest.last_point_per_day(ingest.price_points(responses_df)).where(
            "price > 0"
        )
        rejected_df = ingest.rejected_responses(validated_df)
        run_concurrently(
            self.spark,
            lambda: self.prices.merge(
                updates_df.select(self.prices.schema.names), self._latest
            ),
            lambda: write_batch(rejected_df, f"{self.folder}/quarantine", batch_id),
        )

    def read(self) -> DataFrame:
        return self.prices.read()

    def _latest(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            updates_df.unionByName(existing_df), self.prices.keys, "payload_seq"
        )


class LatestMetrics(StreamJob):
    """Maintains each asset's latest price, returns and volatility from raw rows and corrections.

    Late data is always accepted: a row can insert, correct or retract any past day's price. The
    metrics need only an asset's last few valid prices, so the ``recent`` table retains enough days
    to cover twice that many, and only the assets in a batch are recomputed. All rows are also
    archived. If retractions leave an asset with too few prices, it is backfilled from the archive
    in a single pass.
    """

    input_schema = RAW_PRICES
    arrival_column = "seq"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: MetricSpec = STREAMING_METRIC_SPEC,
        buckets: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self.spec = spec
        self.prices_needed = max(*spec.horizons, *spec.frames) + 1
        self.archive = f"{folder}/archive"
        self.buckets = partition_by_bucket("asset_symbol", buckets)
        metric_fields = double_fields(
            ["price", "daily_return", *spec.returns, *spec.volatilities]
        )
        schema = struct(asset_symbol=STRING, date=DATE, **metric_fields)
        make_table = partial(UpsertTable, spark, folder, partitioning=self.buckets)
        self.recent = make_table("recent", RECENT_PRICES_SCHEMA, PRICE_KEY).create()
        self.latest = make_table("latest", schema, ["asset_symbol"]).create()

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(deduplicate_by_key(batch_df.select(DELIVERIES.names)))
        existing_df = self.recent.read_around(updates_df).join(
            updates_df, "asset_symbol", "left_semi"
        )
        bucketed_df = updates_df.select("*", self.buckets.column())
        recent_df, _ = run_concurrently(
            self.spark,
            lambda: checkpoint(self._last_days(existing_df, updates_df)),
            lambda: write_batch(bucketed_df, self.archive, batch_id, self.buckets.name),
        )
        recent_df = self._with_reserves_refilled(recent_df)

        prices_df = recent_df.where(is_positive("price")).select(*PRICE_KEY, "price")
        metrics_df = get_latest_risk_metrics(
            with_returns(prices_df, self.spec), self.spec
        )
        assets_df = recent_df.select("asset_symbol").distinct()
        run_concurrently(
            self.spark,
            lambda: self.recent.merge(recent_df, _upsert_by_asset),
            lambda: self.latest.upsert(
                assets_df.join(metrics_df, "asset_symbol", "left")
            ),
        )

    def read(self) -> DataFrame:
        return self.latest.read().where(F.isnotnull("date"))

    def read_archive(self, assets_df: DataFrame) -> DataFrame:
        """Return all archived rows for the given assets, scanning only their buckets."""
        buckets = self.buckets.touched_by(assets_df)
        archive_df = self.buckets.read(self.spark, self.archive, DELIVERIES, buckets)
        return archive_df.join(assets_df, "asset_symbol", "left_semi")

    def _last_days(self, existing_df: DataFrame, new: DataFrame) -> DataFrame:
        """Merge in new rows and retain each asset's days from the ``kept_from`` cutoff onward.

        The cutoff is null until the asset has enough history to be trimmed.
        """
        daily_df = (
            new.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*PRICE_KEY)
            .agg(
                F.max_by("price", "seq").alias("price"),
                F.max("seq").alias("seq"),
                F.max("kept_from").alias("kept_from"),
            )
        )
        date_desc_window = Window.partitionBy("asset_symbol").orderBy(F.desc("date"))
        running_price_count = F.count_if(is_positive("price")).over(
            expanding_window(date_desc_window)
        )
        cutoff_date = F.when(
            running_price_count >= 2 * self.prices_needed, F.col("date")
        )
        return (
            daily_df.withColumn("kept_from", F.greatest("kept_from", cutoff_date))
            .withColumn("kept_from", F.max("kept_from").over(whole(date_desc_window)))
            .where("kept_from IS NULL OR date >= kept_from")
        )

    def _with_reserves_refilled(self, recent_df: DataFrame) -> DataFrame:
        trimmed_by_asset = recent_df.where(F.isnotnull("kept_from")).groupBy(
            "asset_symbol"
        )
        price_counts_df = trimmed_by_asset.agg(
            F.count_if(is_positive("price")).alias("prices")
        )
        backfill_assets_df = price_counts_df.where(F.col("prices") < self.prices_needed)
        if backfill_assets_df.isEmpty():
            return recent_df
        backfilled_df = self._last_days(
            recent_df.limit(0), self.read_archive(backfill_assets_df)
        )
        return checkpoint(_upsert_by_asset(recent_df, backfilled_df))


def _upsert_by_asset(rows: DataFrame, new: DataFrame) -> DataFrame:
    return rows.join(new, "asset_symbol", "left_anti").unionByName(new)
