"""Count exact Jaccard links within candidate groups, tile by tile, without emitting pairs.

Sets ``A`` and ``B`` reach the threshold ``t`` when their symmetric difference has at most
``(1 - t) / (1 + t)`` times ``|A| + |B|`` shingles, so each set contributes an allowance proportional
to its size. This distance is unchanged if both sets are replaced by their symmetric difference with
any third set. Members of a large group are therefore diffed against its core, the shingles present
in a majority of members. Two kinds of member can then skip comparisons within their own kind:

* ``CLOSE`` members are within their allowance of the core, so they are all linked to each other.
  This handles large clusters of near-duplicates in linear time.
* ``APART`` members have more shingles unique to them than their allowance, so no two of them are
  linked. This prunes large clusters of texts that only share a long passage.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.arrays import find_component_roots
from quotemill.functions.windows import before, whole
from quotemill.llm.columnar import (
    RaggedArray,
    lengths_to_offsets,
    offsets_to_row_ids,
    align_batches_to_groups,
)
from quotemill.llm.frames import explode_range, repartition_for_compute
from quotemill.operators.joins import lookup_join
from quotemill.sources.scratch import stage

CLOSE, APART, UNDECIDED = range(3)
TILE = ["group", "low_block", "high_block"]
MEMBER = ["block", "doc_id", "copies", "size", "shingles"]
SHINGLES_PER_ROW = 1_024
MATRIX_COLUMNS = 2_048


def count_links(members: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Count the links of each set within its candidate group.

    ``members`` must be a staged table with ``group``, ``doc_id``, ``copies`` and ``shingles``.

    Each result row has a ``doc_id``, a ``root`` it is connected to, and a partial ``links`` count.
    Summing ``links`` for a set gives the total copies of the other sets in its group that reach the
    threshold. A task holds two blocks of about ``block_rows`` sets, or fewer if the sets are large.
    """
    exact_threshold = Fraction(str(threshold))
    allowance = (1 - exact_threshold) / (1 + exact_threshold)
    members = members.withColumn("size", F.size("shingles").cast("long"))
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("members"), _block_count(block_rows)
    )
    large_groups = stage(group_sizes.where("blocks > 1").select("group", "members"))
    with_group_size = lookup_join(
        members, large_groups, ["group"], "left", spread_by="doc_id"
    )

    single_tile_cols = dict.fromkeys(
        ["low_block", "high_block", "block"], F.lit(0).cast("long")
    )
    tiles = (
        with_group_size.where("members IS NULL")
        .withColumns(single_tile_cols)
        .select(*TILE, *MEMBER)
    )
    if large_groups.isEmpty():
        return _compare(tiles, allowance)
    core_diffs = stage(
        _diff_against_core(with_group_size.where("members IS NOT NULL"), allowance)
    )
    large_group_tiles, close_links = _split_by_kind(core_diffs, block_rows)
    return _compare(tiles.union(large_group_tiles), allowance).union(close_links)


def _block_count(block_rows: int) -> Column:
    row_weight = F.ceil((F.size("shingles") + 1) / SHINGLES_PER_ROW)
    return F.ceil(F.sum(row_weight) / block_rows).alias("blocks")


def _diff_against_core(members: DataFrame, allowance: Fraction) -> DataFrame:
    """Add ``kind`` and replace each member's shingles with their symmetric difference from the core.

    A core is at most twice the average set size in its group.
    """
    exploded = members.select(
        "group", "members", "doc_id", F.explode("shingles").alias("shingle")
    )
    shingle_counts = exploded.groupBy("group", "members", "shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_or_majority = stage(
        shingle_counts.where("holders = 1 OR 2 * holders > members")
    )
    unique_counts = (
        unique_or_majority.where("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("lone"))
    )
    majority_by_group = unique_or_majority.where("holders > 1").groupBy("group")
    cores = stage(majority_by_group.agg(F.collect_list("shingle").alias("core")))

    def is_within_allowance(num_shingles: Column) -> Column:
        return (
            num_shingles.cast("long") * allowance.denominator
            <= F.col("size") * allowance.numerator
        )

    core = F.coalesce("core", F.array())
    symmetric_diff = F.concat(
        F.array_except("shingles", core), F.array_except(core, "shingles")
    )
    kind = F.when(is_within_allowance(F.size("shingles")), CLOSE).when(
        ~is_within_allowance(F.col("lone")), APART
    )
    core_diffs = lookup_join(
        members, cores, ["group"], "left", spread_by="doc_id"
    ).select("group", "doc_id", "copies", "size", symmetric_diff.alias("shingles"))
    return core_diffs.join(unique_counts, "doc_id", "left").withColumn(
        "kind", kind.otherwise(UNDECIDED)
    )


def _split_by_kind(members: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return tiles covering each required comparison once, and the links among ``CLOSE`` members."""
    kind_stats = members.groupBy("group", "kind").agg(
        _block_count(block_rows),
        F.sum("copies").alias("all_copies"),
        F.min("doc_id").alias("root"),
    )
    group_window = Window.partitionBy("group").orderBy("kind")
    skipped_blocks = F.when(F.col("kind") == UNDECIDED, 0).otherwise(F.col("blocks"))
    layout = kind_stats.withColumns(
        {
            "first_block": F.zeroifnull(F.sum("blocks").over(before(group_window))),
            "faced_blocks": F.sum("blocks").over(whole(group_window)) - skipped_blocks,
        }
    )
    with_layout = lookup_join(
        members, stage(layout), ["group", "kind"], spread_by="doc_id"
    )
    first_block = F.col("first_block")
    other_index = F.col("faced")
    other_block = F.when(other_index < first_block, other_index).otherwise(
        other_index + skipped_blocks
    )
    tiles = (
        with_layout.where("faced_blocks > 0")
        .withColumn("block", first_block + F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("faced", explode_range("faced_blocks"))
        .withColumn("low_block", F.least("block", other_block))
        .withColumn("high_block", F.greatest("block", other_block))
    )
    link_count = (F.col("all_copies") - F.col("copies")).alias("links")
    close_members = with_layout.where(F.col("kind") == CLOSE)
    return tiles.select(*TILE, *MEMBER), close_members.select(
        "doc_id", "root", link_count
    )


def _compare(tiles: DataFrame, allowance: Fraction) -> DataFrame:
    sorted_tiles = repartition_for_compute(tiles, *TILE).sortWithinPartitions(
        *TILE, "doc_id"
    )
    link_fn = partial(_link_tiles, allowance=allowance)
    return sorted_tiles.mapInArrow(link_fn, "doc_id long, root long, links long")


def _link_tiles(
    batches: Iterator[pa.RecordBatch], allowance: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in align_batches_to_groups(batches, TILE):
        ids, copies, sizes, block, low_block, high_block = (
            batch[name].to_numpy()
            for name in ("doc_id", "copies", "size", "block", *TILE[1:])
        )
        shingles = batch["shingles"].flatten().to_numpy()
        offsets = lengths_to_offsets(batch["shingles"].value_lengths().to_numpy())
        roots = ids.copy()
        link_counts = np.zeros(len(ids), dtype=np.int64)
        for start, end in pairwise(tile_offsets):
            tile = slice(start, end)
            left, right = (
                np.flatnonzero(block[tile] == side[start])
                for side in (low_block, high_block)
            )
            tile_sets = RaggedArray(
                shingles[offsets[start] : offsets[end]], offsets[start : end + 1]
            )
            scaled_limits = (
                np.add.outer(sizes[tile][left], sizes[tile][right])
                * allowance.numerator
            )
            adjacency = (
                _symmetric_difference_sizes(tile_sets, left, right)
                * allowance.denominator
                <= scaled_limits
            )
            if low_block[start] == high_block[start]:
                adjacency = np.triu(adjacency, 1)
            link_counts[start + left] += adjacency @ copies[tile][right]
            link_counts[start + right] += copies[tile][left] @ adjacency
            rows, columns = np.nonzero(adjacency)
            roots[tile] = ids[tile][
                find_component_roots(end - start, left[rows], right[columns])
            ]
        yield pa.record_batch(
            {"doc_id": ids, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _symmetric_difference_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise symmetric difference sizes by multiplying shingle indicator matrices."""
    _, shingle_ids, shingle_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts > 1
    shared_mask = is_shared[shingle_ids]
    rows = offsets_to_row_ids(sets.offsets)[shared_mask]
    columns = lengths_to_offsets(is_shared)[shingle_ids[shared_mask]]
    lengths = np.diff(sets.offsets)
    num_shared = int(is_shared.sum())
    distances = np.add.outer(lengths[left], lengths[right])
    for chunk_start in range(0, num_shared, MATRIX_COLUMNS):
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(lengths), min(MATRIX_COLUMNS, num_shared - chunk_start)),
            dtype=np.float32,
        )
        matrix[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        distances -= 2 * (matrix[left] @ matrix[right].T).astype(np.int64)
    return distances
