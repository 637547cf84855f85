"""Tiling helpers that split pairwise computations within a group into bounded-size blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import lookup_join

TILE_KEY = ["low_part", "high_part"]


def with_tiles(
    df: DataFrame, group_cols: list[str], member_col: str, bucket_size: int
) -> DataFrame:
    """Hash each group into buckets of about ``bucket_size`` rows and replicate them to their tiles.

    A tile is a pair of buckets, ``low_part`` and ``high_part``, which may be the same bucket. Each
    pair of members in a group maps to exactly one tile, and a tile holds at most two buckets.
    Groups that fit in a single bucket are not replicated.
    """
    bucket_counts = df.groupBy(group_cols).agg(
        F.ceil(F.count("*") / bucket_size).alias("_parts")
    )
    with_counts = lookup_join(
        df, bucket_counts.where("_parts > 1"), group_cols, "left"
    ).fillna({"_parts": 1})
    replicated = with_counts.withColumn(
        "part", F.pmod(F.xxhash64(member_col), "_parts")
    ).withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return repartition_by_tile(replicated.drop("_parts"), group_cols)


def repartition_by_tile(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Repartition by ``group_cols`` and the tile key derived from ``part`` and ``other_part``.

    Tiles are compute-heavy relative to their size, so the partition count is set explicitly to
    stop Spark from coalescing small partitions.
    """
    tile_key_exprs = [F.least("part", "other_part"), F.greatest("part", "other_part")]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled = df.withColumns(dict(zip(TILE_KEY, tile_key_exprs))).drop("other_part")
    return tiled.repartition(num_partitions, *group_cols, *TILE_KEY)
