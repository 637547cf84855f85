"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each set
is embedded as its MinHash tokens. A bucket samples ``1 / threshold`` token positions on average
and, for each position, partitions its sets into child buckets by token value. A pair at the
threshold therefore collides in one child bucket on average, while less similar pairs are quickly
separated.

Spark splits the buckets until each fits in a single task, which continues the recursion locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import as_matrix, find_component_roots
from quotemill.llm.columnar import (
    RaggedArray,
    lengths_to_offsets,
    offsets_to_row_ids,
    mix64,
    align_batches_to_groups,
)
from quotemill.llm.frames import join_ids, repartition_for_compute
from quotemill.llm.shingles import min_hashes
from quotemill.operators.joins import lookup_join
from quotemill.sources.scratch import stage

NUM_MINHASHES = 128
SKETCH_BITS = 64
EMBEDDING_SCHEMA = "tokens array<int>, bits long"
PLANNED_DEPTH = 4
SKETCH_MISS_FRACTION = 0.1
SAMPLING_RESOLUTION = 1 << 20


@dataclass(frozen=True)
class PathSpec:
    """Configuration for the Chosen Path search.

    A pair at ``threshold`` is found with probability ``recall``, and more similar pairs with higher
    probability. A task processes buckets of at most ``task_rows`` sets, and searches buckets of at
    most ``bucket_rows`` sets by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_rows: int = 512
    task_rows: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def agreement_odds(self) -> np.ndarray:
        """The binomial distribution of the number of matching tokens for a pair at the threshold."""
        hit, miss = self.threshold, 1 - self.threshold
        pmf = [
            math.comb(NUM_MINHASHES, n) * hit**n * miss ** (NUM_MINHASHES - n)
            for n in range(NUM_MINHASHES + 1)
        ]
        return np.array(pmf)

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching tokens for a pair to qualify for exact verification."""
        max_miss_prob = SKETCH_MISS_FRACTION * (1 - self.recall)
        return int(
            np.searchsorted(np.cumsum(self.agreement_odds), max_miss_prob, side="right")
        )

    def parting_odds(self, depth: int) -> np.ndarray:
        """Return the probability that one run separates a pair within ``depth`` splits.

        The result is indexed by the number of matching tokens.
        """
        similarity = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        miss_probs = np.zeros(NUM_MINHASHES + 1)
        for _ in range(depth):
            child_miss_probs = 1 - similarity * (1 - miss_probs)
            miss_probs = child_miss_probs**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * child_miss_probs
            )
        miss_probs[: self.min_agreement] = 1
        return miss_probs

    def runs_needed(self, miss_probs: np.ndarray, depth: int) -> int:
        """Return the number of additional runs needed at ``depth``.

        The target is a total miss probability of at most ``(1 - recall) / 2``.
        """
        run_miss_probs = self.parting_odds(depth)
        return next(
            num_runs
            for num_runs in count()
            if miss_probs @ run_miss_probs**num_runs <= (1 - self.recall) / 2
        )


def embed(sets: RaggedArray) -> dict[str, object]:
    """Compute the ``EMBEDDING_SCHEMA`` columns for each set.

    ``tokens`` is the MinHash signature, and ``bits`` packs one bit from each of its first
    ``SKETCH_BITS`` tokens.
    """
    tokens = min_hashes(sets, NUM_MINHASHES).view(np.int32)
    offsets = np.arange(len(tokens) + 1, dtype=np.int32) * NUM_MINHASHES
    return {
        "tokens": pa.ListArray.from_arrays(offsets, tokens.ravel()),
        "bits": np.packbits(_sketches(tokens[:, :SKETCH_BITS]) & 1, axis=1)
        .view(np.int64)
        .ravel(),
    }


def candidate_links(sets: DataFrame, spec: PathSpec) -> DataFrame:
    """Return candidate ``(doc_id, root)`` links between rows with ``EMBEDDING_SCHEMA`` columns.

    Links form star graphs rather than enumerating all pairs in a bucket. The initial runs execute
    in parallel and reach the target recall for pairs whose buckets need at most ``PLANNED_DEPTH``
    splits. Sets that were split further get additional runs until the target recall also holds at
    the observed depths.
    """
    miss_probs = spec.agreement_odds
    depth = PLANNED_DEPTH
    completed_runs = 0
    results = []
    while num_runs := spec.runs_needed(miss_probs, depth):
        if len(results) == 1:
            deep_ids = results[0].where(F.col("depth") > PLANNED_DEPTH).select("doc_id")
            sets = stage(join_ids(sets, deep_ids, "doc_id", "left_semi"))
        results.append(
            stage(
                _search_candidates(
                    sets, range(completed_runs, completed_runs + num_runs), spec
                )
            )
        )
        depth = max(PLANNED_DEPTH, results[-1].agg(F.max("depth")).first()[0] or 0)
        miss_probs = miss_probs * spec.parting_odds(depth) ** num_runs
        completed_runs += num_runs
    return reduce(DataFrame.union, results).select("doc_id", "root")


def _search_candidates(sets: DataFrame, run_ids: range, spec: PathSpec) -> DataFrame:
    """Run the search and return ``(doc_id, root)`` links with the split ``depth`` reached.

    Splitting cannot shrink a bucket of near-duplicates, so all members of a dense bucket are linked.
    """
    root_paths = F.array(
        *[F.xxhash64(F.lit(spec.seed), F.lit(run_id)) for run_id in run_ids]
    )
    parents = sets.withColumn("path", F.explode(root_paths)).withColumn(
        "children", _child_buckets(spec)
    )
    task_sized_nodes, results = [], []
    for depth in count(1):
        depth_col = F.lit(depth).alias("depth")
        nodes = stage(
            parents.select("doc_id", F.explode("children").alias("path"), depth_col)
        )
        oversized_buckets = stage(
            nodes.groupBy("path").count().where(F.col("count") > spec.task_rows)
        )
        if oversized_buckets.isEmpty():
            break
        with_counts = stage(
            lookup_join(nodes, oversized_buckets, ["path"], "left", spread_by="doc_id")
        )
        task_sized_nodes.append(
            with_counts.where("count IS NULL").select(nodes.columns)
        )
        embedded = with_counts.where("count IS NOT NULL").join(sets, "doc_id")
        members = stage(
            embedded.withColumn("children", _child_buckets(spec)).drop(
                "tokens", "count"
            )
        )
        with_density = lookup_join(
            members,
            stage(_estimate_bucket_density(members, spec)),
            ["path"],
            spread_by="doc_id",
        )
        parents = with_density.where("NOT dense")
        results.append(with_density.where("dense").select("doc_id", "root", "depth"))
        results.append(parents.select("doc_id", "doc_id", F.col("depth") + 1))
    task_results = _search_in_tasks(
        reduce(DataFrame.union, task_sized_nodes, nodes), sets, spec
    )
    return reduce(DataFrame.union, results, task_results)


def _child_buckets(spec: PathSpec) -> Column:
    """Return a row's child bucket keys. The sampled token positions depend only on its ``path``."""

    def child_path(branch: int) -> Column:
        position = F.pmod(F.xxhash64("path", F.lit(branch)), F.lit(NUM_MINHASHES))
        return F.xxhash64("path", F.lit(branch), F.get("tokens", position.cast("int")))

    extra_branch_prob, min_branches = math.modf(1 / spec.threshold)
    has_extra_branch = (
        F.pmod(F.xxhash64("path"), F.lit(SAMPLING_RESOLUTION))
        < extra_branch_prob * SAMPLING_RESOLUTION
    )
    return F.array_compact(
        F.array(
            *map(child_path, range(int(min_branches))),
            F.when(has_extra_branch, child_path(-1)),
        )
    )


def _estimate_bucket_density(members: DataFrame, spec: PathSpec) -> DataFrame:
    """Flag buckets whose mean pairwise similarity reaches the candidate cutoff as ``dense``.

    A sketch bit matches when two sets share the token, and with probability 0.5 otherwise. Mean
    similarity is therefore the mean squared bit bias, which can be aggregated without comparing
    pairs. Each bucket's ``root`` is its smallest ``doc_id``.
    """
    squared_bias_sql = " + ".join(
        f"pow(2 * avg(getbit(bits, {bit})) - 1, 2)" for bit in range(SKETCH_BITS)
    )
    is_dense = (
        F.expr(squared_bias_sql) / SKETCH_BITS >= spec.min_agreement / NUM_MINHASHES
    )
    return members.groupBy("path").agg(
        is_dense.alias("dense"), F.min("doc_id").alias("root")
    )


def _search_in_tasks(nodes: DataFrame, sets: DataFrame, spec: PathSpec) -> DataFrame:
    """Search each bucket within one task, deduplicating small buckets reached by multiple paths."""
    ids = F.sort_array(F.collect_list("doc_id"))
    buckets = nodes.groupBy("path", "depth").agg(ids.alias("ids"))
    large_bucket_path = F.when(F.size("ids") > spec.bucket_rows, F.col("path"))
    grouped_buckets = buckets.where(F.size("ids") > 1).groupBy(
        "ids", "depth", large_bucket_path
    )
    members = grouped_buckets.agg(F.min("path").alias("bucket")).select(
        "bucket", "depth", F.explode("ids").alias("doc_id")
    )
    embedded = repartition_for_compute(
        members.join(sets.select("doc_id", "tokens"), "doc_id"), "bucket"
    )
    return embedded.sortWithinPartitions("bucket", "doc_id").mapInArrow(
        partial(_search_buckets, spec=spec), "doc_id long, root long, depth int"
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], spec: PathSpec
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in align_batches_to_groups(batches, ["bucket"]):
        ids, paths, depths = (
            batch[name].to_numpy() for name in ("doc_id", "bucket", "depth")
        )
        splitter = _BucketSplitter(as_matrix(batch["tokens"]), depths.copy(), spec)
        for start, end in pairwise(offsets):
            splitter.descend(
                np.arange(start, end), abs(int(paths[start])), depths[start]
            )
        roots = ids[find_component_roots(len(ids), *splitter.linked_rows())]
        result = pa.record_batch(
            {"doc_id": ids, "root": roots, "depth": splitter.depths}
        )
        yield result.filter((ids != roots) | (splitter.depths > PLANNED_DEPTH))


class _BucketSplitter:
    """Recursively splits buckets until they are small or dense, tracking each row's maximum depth."""

    def __init__(self, tokens: np.ndarray, depths: np.ndarray, spec: PathSpec) -> None:
        self.depths = depths
        self._tokens = tokens
        self._sketches = _sketches(tokens)
        self._spec = spec
        self._small = [np.empty(0, np.int64)]
        self._dense: list[np.ndarray] = []

    def descend(self, rows: np.ndarray, path: int, depth: int) -> None:
        if len(rows) <= self._spec.bucket_rows:
            self._small.append(rows)
        elif self._is_dense(rows):
            self._dense.append(rows)
        else:
            self.depths[rows] = np.maximum(self.depths[rows], depth + 1)
            rng = np.random.default_rng(path)
            num_branches = int(1 / self._spec.threshold + rng.random())
            for position in rng.integers(NUM_MINHASHES, size=num_branches):
                for child in _group_by_token(rows, self._tokens[rows, position]):
                    self.descend(child, rng.integers(1 << 62), depth + 1)

    def linked_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate links as left and right row indices.

        Dense buckets link consecutive rows. Small buckets link every pair whose sketches match in
        at least ``min_agreement`` positions.
        """
        left = [rows[:-1] for rows in [self._small[0], *self._dense]]
        right = [rows[1:] for rows in [self._small[0], *self._dense]]
        sizes = np.array([len(rows) for rows in self._small])
        rows = np.concatenate(self._small)
        offsets = lengths_to_offsets(sizes)
        sketches = self._sketches[rows]
        bucket_end = offsets[1:][offsets_to_row_ids(offsets)]
        indices = np.arange(len(rows))
        for gap in range(1, sizes.max()):
            indices = indices[indices + gap < bucket_end[indices]]
            equal_mask = (sketches[indices] == sketches[indices + gap]).view(np.uint64)
            matches = indices[
                np.bitwise_count(equal_mask).sum(axis=1) >= self._spec.min_agreement
            ]
            left.append(rows[matches])
            right.append(rows[matches + gap])
        return np.concatenate(left), np.concatenate(right)

    def _is_dense(self, rows: np.ndarray) -> bool:
        biases = 2 * (self._sketches[rows] & 1).mean(axis=0) - 1
        return biases @ biases >= self._spec.min_agreement


def _group_by_token(rows: np.ndarray, tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each group of two or more rows with the same token."""
    order = np.argsort(tokens, kind="stable")
    _, starts, sizes = np.unique(tokens[order], return_index=True, return_counts=True)
    for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
        yield rows[order[start : start + size]]


def _sketches(tokens: np.ndarray) -> np.ndarray:
    """Hash each token to one byte, which is four times faster to compare."""
    return mix64(tokens.astype(np.uint64)).astype(np.uint8)
