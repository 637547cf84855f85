"""Mix sources to target weights on a golden-ratio schedule, using only DataFrame operations.

Each source's documents are reshuffled every epoch, concatenated up to the source's target, and
split into blocks with a fixed word count. A low-discrepancy schedule assigns each slot of the mix
to a source, and a source's n-th slot holds its n-th block. Any contiguous range of slots therefore
contains the sources in approximately their target proportions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import before
from quotemill.llm.frames import (
    WORD_PATTERN,
    explode_range,
    deduplicate_by_id,
    integer_divide,
)
from quotemill.operators.joins import lookup_join
from quotemill.sources.scratch import stage

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
STEP_SEARCH_RADIUS = 100


@dataclass(frozen=True)
class MixSpec:
    """Mix settings. ``budget`` multiplies the total word count; ``max_epochs`` caps each source."""

    budget: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """The tables that describe a mix.

    - ``documents``: the input, deduplicated by id.
    - ``sizes``: ``doc_id``, ``source_key`` and ``size`` (word count) of each document.
    - ``targets``: ``source``, ``source_key``, ``source_size`` and ``target`` of each source.
    - ``segments``: the mix layout. For a given ``epoch``, each row places ``words`` words of
      document ``doc_id``, beginning at word ``start``, at ``offset`` in the block of ``slot``.
    """

    documents: DataFrame
    sizes: DataFrame
    targets: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size and words ``taken``, with its source's size and target."""
        words_taken = self.segments.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        sources = self.targets.select("source_key", "source", "source_size", "target")
        enriched_sizes = lookup_join(
            self.sizes, sources, ["source_key"], spread_by="doc_id"
        )
        usage = enriched_sizes.join(words_taken, "doc_id", "left").fillna({"taken": 0})
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self) -> DataFrame:
        """Return the input rows in mix order, once for each epoch that includes them.

        A source's target truncates at most one document, which is kept if at least half is used.
        """
        epoch_usage = self.segments.groupBy("doc_id", "epoch", "size").agg(
            F.sum("words").alias("taken"),
            F.min(F.struct("slot", "offset")).alias("place"),
        )
        doc_structs = self.documents.select("doc_id", F.struct("*").alias("row"))
        mixed = doc_structs.join(epoch_usage.where("2 * taken >= size"), "doc_id")
        return mixed.orderBy("place.slot", "place.offset").select("row.*")


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Build a ``mix_sources`` weight expression that assigns ``weights`` to sources round-robin."""
    return F.get(F.lit(list(weights)), F.col("source_rank") % len(weights))


def mix_sources(docs: DataFrame, weight: Column, spec: MixSpec = MixSpec()) -> Mix:
    """Mix ``doc_id``, ``source`` and ``text`` rows, sized in words split on ASCII whitespace.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (the source's
    0-based rank in code point order, nulls last). The budget is allocated in proportion to weight.
    Any allocation beyond ``max_epochs`` of a source is redistributed to the others, and sources
    without a positive weight are excluded. Each source contributes its target, rounded to a word.

    The result depends only on the rows and the seed. Null text has no words and is never selected.
    Rows are deduplicated by id, and rows with a null id are dropped.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text", "source")
    # Unlike the source column, this join key is never null, and it sorts a null source last.
    source_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    sizes = stage(
        docs.select(
            "doc_id", "source", source_key.alias("source_key"), word_count.alias("size")
        )
    )
    targets = stage(_compute_targets(sizes, weight, spec))
    segments = _split_into_blocks(sizes, targets, spec).join(
        _build_schedule(targets), ["source_rank", "block"]
    )
    columns = ["slot", "offset", "doc_id", "size", "epoch", "start", "words"]
    return Mix(docs, sizes.drop("source"), targets, segments.select(columns))


def golden_ratio_step(num_slots: int) -> int:
    """Return a step near ``num_slots / GOLDEN_RATIO`` that visits every slot exactly once.

    Picks the nearby coprime with the smallest continued-fraction sum, for the most even spacing.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(num_slots / GOLDEN_RATIO)
    candidate_steps = range(
        max(1, ideal_step - STEP_SEARCH_RADIUS), ideal_step + STEP_SEARCH_RADIUS
    )
    coprime_steps = [step for step in candidate_steps if math.gcd(step, num_slots) == 1]
    return min(
        coprime_steps,
        key=lambda step: (sum_partial_quotients(step), abs(step - ideal_step)),
    )


def _compute_targets(sizes: DataFrame, weight: Column, spec: MixSpec) -> DataFrame:
    """Compute each source's target word count and the range of schedule points for its blocks.

    Uses water-filling: sources reach their caps in order of cap / weight. Each possible number of
    capped sources gives a candidate level (words per unit weight) for the rest, and the maximum is
    the solution. The windows are unpartitioned but process only one row per source.
    """
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_window = Window.orderBy("source_key")
    weighted = sources.withColumn(
        "source_rank", F.row_number().over(source_window) - 1
    ).withColumns(
        {
            "weight": F.when(weight > 0, weight.cast("double")),
            "cap": F.col("source_size") * float(spec.max_epochs),
        }
    )
    saturation_window = Window.orderBy(
        (F.col("cap") / F.col("weight")).asc_nulls_last(), "source_key"
    )
    global_window = Window.partitionBy()

    def sum_preceding(column: str) -> Column:
        return F.zeroifnull(F.sum(column).over(before(saturation_window)))

    remaining_words = spec.budget * F.sum("source_size").over(
        global_window
    ) - sum_preceding("cap")
    remaining_weight = F.sum("weight").over(global_window) - sum_preceding("weight")
    candidate_level = F.when(
        F.col("weight").isNotNull(), F.try_divide(remaining_words, remaining_weight)
    )
    allocation = F.zeroifnull(F.max("level").over(global_window) * F.col("weight"))
    return (
        weighted.withColumn("level", candidate_level)
        .withColumn("target", F.least("cap", allocation))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / spec.block_words))
        .withColumn(
            "first_point", F.zeroifnull(F.sum("blocks").over(before(source_window)))
        )
        .drop("cap", "level")
    )


def _build_schedule(targets: DataFrame) -> DataFrame:
    """Map each ``slot`` to the ``source_rank`` and ``block`` that fill it.

    Slot ``i`` maps to point ``i * step mod num_slots``, an integer golden-ratio sequence, so each
    source gets exactly one slot per block. The range join from points to source intervals runs as
    an equi-join on ``cell``, with as many cells as there are sources.
    """
    active_sources = targets.where("blocks > 0")
    num_slots, num_sources = active_sources.agg(
        F.zeroifnull(F.sum("blocks")), F.count("*")
    ).first()
    modulus = max(1, num_slots)
    cell_width = math.ceil(modulus / max(1, num_sources))
    point = (
        F.col("id").cast("decimal(19, 0)") * golden_ratio_step(modulus) % modulus
    ).cast("long")
    points = targets.sparkSession.range(num_slots).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        integer_divide(point, cell_width).alias("cell"),
    )
    first_point = F.col("first_point")
    last_point = F.col("first_point") + F.col("blocks") - 1
    cells = F.explode(
        F.sequence(
            integer_divide(first_point, cell_width),
            integer_divide(last_point, cell_width),
        )
    )
    intervals = active_sources.select(
        "source_rank", "first_point", "blocks", cells.alias("cell")
    )
    assignments = lookup_join(points, intervals, ["cell"], spread_by="slot")
    assignments = assignments.where(
        F.col("point").between(first_point, last_point)
    ).select(
        "slot",
        "source_rank",
        integer_divide(F.col("slot"), math.isqrt(modulus)).alias("chunk"),
    )
    return _with_prefix_sum(assignments, ["slot"], F.lit(1), "block").drop("chunk")


def _split_into_blocks(
    sizes: DataFrame, targets: DataFrame, spec: MixSpec
) -> DataFrame:
    """Split documents into the segments that make up each ``block`` of each source."""
    sources = targets.where("quota > 0").select(
        "source_key",
        "source_rank",
        "quota",
        F.ceil(F.col("quota") / F.col("source_size")).alias("epochs"),
        F.ceil(F.sqrt("documents")).alias("chunks"),
    )
    chunk = F.col("epoch") * F.col("chunks") + F.pmod("draw", "chunks")
    epoch_docs = (
        lookup_join(
            sizes.where("size > 0"), sources, ["source_key"], spread_by="doc_id"
        )
        .withColumn("epoch", explode_range("epochs"))
        .withColumn("draw", F.xxhash64(F.lit(spec.seed), "epoch", "doc_id"))
        .select(
            "source_rank",
            chunk.alias("chunk"),
            "draw",
            "doc_id",
            "epoch",
            "size",
            "quota",
        )
    )
    doc_offsets = _with_prefix_sum(
        epoch_docs, ["draw", "doc_id"], F.col("size"), "first_word"
    )

    block_size = spec.block_words
    doc_start = F.col("first_word")
    doc_end = F.least(doc_start + F.col("size"), "quota")
    blocks = F.explode(
        F.sequence(
            integer_divide(doc_start, block_size),
            integer_divide(doc_end - 1, block_size),
        )
    )
    block_start = F.col("block") * block_size
    segment_start = F.greatest(doc_start, block_start)
    return (
        doc_offsets.where(doc_start < F.col("quota"))
        .withColumn("block", blocks)
        .withColumn("offset", segment_start - block_start)
        .withColumn("start", segment_start - doc_start)
        .withColumn("words", F.least(doc_end, block_start + block_size) - segment_start)
    )


def _with_prefix_sum(
    df: DataFrame, order_by: list[str], value: Column, output_column: str
) -> DataFrame:
    """Add an exclusive prefix sum of ``value`` per source, ordered by ``chunk`` then ``order_by``.

    One window covers the rows of a chunk and the other the chunk totals of a source. Each holds
    about the square root of the source's row count, so a skewed source is spread over many tasks.
    """
    keys = ["source_rank", "chunk"]
    preceding_chunks = before(Window.partitionBy("source_rank").orderBy("chunk"))
    preceding_rows = before(Window.partitionBy(keys).orderBy(order_by))
    chunk_totals = df.groupBy(keys).agg(F.sum(value).alias("total"))
    chunk_offsets = chunk_totals.select(
        *keys, F.sum("total").over(preceding_chunks).alias("carried")
    )
    prefix_sum = F.zeroifnull("carried") + F.zeroifnull(
        F.sum(value).over(preceding_rows)
    )
    return (
        df.join(chunk_offsets, keys)
        .withColumn(output_column, prefix_sum)
        .drop("carried")
    )
