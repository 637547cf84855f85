"""Rebuild the price table by replaying the raw snapshots of all past runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotemill.functions.numbers import is_positive
from quotemill.operators.cleaning import PRICE_KEY, deduplicate_by_key
from quotemill.schemas import DATE, DOUBLE, LONG, STRING, struct
from quotemill.sources.keyed_table import AppendOnlyTable, UpsertTable
from quotemill.sources.partitions import MONTH_PARTITIONING
from quotemill.sources.scratch import checkpoint

log = logging.getLogger(__name__)

LOADED_PRICES_SCHEMA = struct(
    asset_symbol=STRING, date=DATE, price=DOUBLE, source=STRING, run_ids=ArrayType(LONG)
)


class PriceReplay:
    """A price table built by replaying runs in order, with a ledger of the loaded runs.

    Each run is cleaned independently. Unlike cleaning all rows at once, if a later run's last row
    for a key is invalid, it is dropped and the earlier run's price is kept. Each stored row tracks
    the runs that loaded it, so late or repeated runs give the same result as in-order loading.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.prices = UpsertTable(
            spark, folder, "prices", LOADED_PRICES_SCHEMA, PRICE_KEY, MONTH_PARTITIONING
        )
        self.ledger = AppendOnlyTable(
            spark, folder, "loaded_runs", struct(run_id=LONG), ["run_id"]
        )

    def load(
        self, raw: DataFrame, runs_per_load: int = 16, max_loads: int | None = None
    ) -> int:
        """Load the runs not yet in the ledger, in order, and return the number of batches loaded.

        Runs in a batch share one rewrite of the affected month partitions. A run is recorded in
        the ledger after its prices are written; a failure between the two steps is safe to retry.
        """
        self.prices.create()
        runs = raw.select("run_id").distinct()
        pending = checkpoint(
            runs.join(self.ledger.create().read(), "run_id", "left_anti")
        )
        num_loads, remaining = 0, pending
        while num_loads != max_loads and (
            batch := remaining.orderBy("run_id").take(runs_per_load)
        ):
            in_batch = F.col("run_id").isin([run.run_id for run in batch])
            log.info("Loading runs %d to %d", batch[0].run_id, batch[-1].run_id)
            self.prices.merge(_clean_prices_per_run(raw.where(in_batch)), _upsert_runs)
            self.ledger.append(pending.where(in_batch))
            num_loads = num_loads + 1
            remaining = pending.where(F.col("run_id") > batch[-1].run_id)
        return num_loads

    def read(self) -> DataFrame:
        """Return the prices with each row's first run ID, last run ID and load count."""
        lineage_cols = {
            "first_run_id": F.array_min("run_ids"),
            "last_run_id": F.array_max("run_ids"),
            "loads": F.size("run_ids").cast("long"),
        }
        return self.prices.read().withColumns(lineage_cols).drop("run_ids")


def _clean_prices_per_run(raw: DataFrame) -> DataFrame:
    """Deduplicate prices within each run, then drop rows with an invalid price."""
    cleaned = deduplicate_by_key(raw, [*PRICE_KEY, "run_id"]).where(
        is_positive("price")
    )
    return cleaned.withColumn("run_ids", F.array("run_id")).select(
        LOADED_PRICES_SCHEMA.names
    )


def _upsert_runs(stored: DataFrame, runs: DataFrame) -> DataFrame:
    last_run_id = F.array_max("run_ids")
    return (
        stored.unionByName(runs)
        .groupBy(*PRICE_KEY)
        .agg(
            F.max_by("price", last_run_id).alias("price"),
            F.max_by("source", last_run_id).alias("source"),
            F.array_distinct(F.flatten(F.collect_list("run_ids"))).alias("run_ids"),
        )
    )
