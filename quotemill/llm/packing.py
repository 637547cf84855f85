"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columnar import (
    RaggedArray,
    as_binary,
    as_bytes,
    concat_ranges,
    release_memory,
    row_sums,
    slice_by_weight,
    text_slices,
)
from quotemill.llm.frames import integer_divide, limit_arrow_batch_size
from quotemill.llm.tokenizing import TOKEN, Encoder, Vocabulary

PIECE_FIELDS = ["doc_id", "piece", "start", "length", "offset"]
SEQUENCES = (
    "sequence_id long, token_ids binary, "
    "pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>"
)
ENCODE_BYTES = 2 << 20
SEQUENCE_BITS = 36
TEXT_BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class PackingSpec:
    """Packing limits: ``capacity`` tokens per sequence and ``open_bins`` open sequences per task.

    A task buffers ``look_ahead`` pieces and places them longest first; 1 is strictly online.
    """

    capacity: int = 2048
    open_bins: int = 1024
    look_ahead: int = 2048


class OpenBins:
    """A pool of at most ``limit`` open bins, indexed by free space.

    Bit ``f`` of the bitset is set if a bin has exactly ``f`` tokens free. The best fit is the
    lowest set bit at or above the piece's length, and the fullest bin is the lowest set bit.
    """

    def __init__(self, capacity: int, limit: int, first_bin_id: int = 0) -> None:
        self._capacity = capacity
        self._limit = limit
        self._next_bin = first_bin_id
        self._bitset = 0
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its bin id and offset, evicting the fullest bin if needed."""
        if free_space := self._least_free(length):
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(self._least_free(1))
            bin_id = self._next_bin
            free_space = self._capacity
            self._next_bin += 1
        if remaining := free_space - length:
            self._by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def still_open(self) -> list[int]:
        return list(chain.from_iterable(self._by_free))

    def _least_free(self, min_free: int) -> int:
        eligible_bits = self._bitset >> min_free
        return (
            min_free + (eligible_bits & -eligible_bits).bit_length() - 1
            if eligible_bits
            else 0
        )

    def _take(self, free_space: int) -> int:
        if len(self._by_free[free_space]) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return self._by_free[free_space].pop()


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, spec: PackingSpec = PackingSpec()
) -> DataFrame:
    """Tokenise and pack ``doc_id`` and ``text`` rows, returning one row per sequence.

    ``token_ids`` holds the sequence as little-endian unsigned 32-bit ids, without padding.
    ``doc_ids`` lists its documents, and ``pieces`` records the span and offset of each. Only
    documents longer than a sequence are split, into full-length pieces plus a remainder. Null or
    empty text encodes to just the end token. All rows are packed, including duplicates and rows
    with a null id. Other columns are ignored, and invalid UTF-8 becomes replacement characters.

    Each task packs rows in input order, so pass a materialised table to keep task retries
    deterministic. Partitions too small to fill the look-ahead buffer are coalesced, because each
    partition ends with some partially filled sequences. Rows are shuffled only when documents are
    long and occupy so few partitions that half of the cores would be idle.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = Encoder(docs.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            pieces = _iter_pieces(chain([first_batch], batches), encoder, spec.capacity)
            yield from _pack_pieces(
                pieces, spec, first_batch["task"][0].as_py() << SEQUENCE_BITS
            )

    prepared_docs = _limit_partitions(docs.select("doc_id", "text"), spec).select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
        F.spark_partition_id().alias("task"),
    )
    return prepared_docs.mapInArrow(pack_partition, SEQUENCES).withColumn(
        "doc_ids", F.col("pieces.doc_id")
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its position and slice of ``token_ids``."""
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "token_ids")
    start_byte = F.col("offset") * TOKEN.itemsize + 1
    num_bytes = F.col("length") * TOKEN.itemsize
    return pieces.withColumn(
        "token_ids", F.substring("token_ids", start_byte, num_bytes)
    )


def _limit_partitions(docs: DataFrame, spec: PackingSpec) -> DataFrame:
    """Cap partitions at one per ``look_ahead`` pieces, estimating pieces from text byte length."""
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    estimated_pieces = 1 + integer_divide(
        text_bytes, TEXT_BYTES_PER_TOKEN * spec.capacity
    )
    piece_counts = docs.select(
        F.spark_partition_id().alias("part"), estimated_pieces.alias("pieces")
    )
    partition_stats = piece_counts.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("pieces").alias("pieces")
    )
    non_empty_partitions = partition_stats.collect()
    num_rows = sum(p.rows for p in non_empty_partitions)
    num_pieces = sum(p.pieces for p in non_empty_partitions)
    max_partitions = max(1, num_pieces // spec.look_ahead)
    parallelism = min(
        max_partitions, num_rows, docs.sparkSession.sparkContext.defaultParallelism
    )
    if num_pieces > 2 * num_rows and parallelism >= 2 * len(non_empty_partitions):
        # Row order after a shuffle is nondeterministic; sort so task retries see the same order.
        return docs.repartition(parallelism).sortWithinPartitions("doc_id", "text")
    return docs.coalesce(max_partitions)


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split texts in small batches, freeing memory from earlier batches and tasks."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], ENCODE_BYTES):
            release_memory()
            yield _tokenise_and_split(batch[row_slice], encoder, capacity)
    release_memory()


def _tokenise_and_split(
    docs: pa.RecordBatch, encoder: Encoder, capacity: int
) -> pa.RecordBatch:
    token_ids = encoder.encode(docs["text"])
    piece_counts = -(-np.diff(token_ids.offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    bounds = np.append(
        token_ids.offsets[doc_indices] + piece_indices * capacity, token_ids.offsets[-1]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(bounds),
            "token_ids": as_binary(RaggedArray(token_ids.values, bounds)),
        }
    )


def _pack_pieces(
    pieces: Iterable[pa.RecordBatch], spec: PackingSpec, first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of pieces, yielding closed sequences and buffering only the open ones."""
    bins = OpenBins(spec.capacity, spec.open_bins, first_sequence_id)
    pending = []
    for window in _rebatch(pieces, spec.look_ahead):
        assigned = pa.concat_batches(
            [*pending, *_assign_to_bins(window, bins).to_batches()]
        )
        is_open = np.isin(assigned["sequence_id"], bins.still_open())
        pending = [assigned.filter(is_open)]
        yield from _iter_sequence_batches(assigned, np.flatnonzero(~is_open))
        # Drop these references so their tokens are freed before the next window is encoded.
        del window, assigned
    for batch in pending:
        yield from _iter_sequence_batches(batch, np.arange(len(batch)))


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield zero-copy tables of ``size`` rows; the last may be shorter."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= size:
            yield pa.Table.from_batches(buffered)[:size]
            buffered = pa.Table.from_batches(buffered)[size:].to_batches()
    if any(buffered):
        yield pa.Table.from_batches(buffered)


def _assign_to_bins(window: pa.Table, bins: OpenBins) -> pa.Table:
    """Add ``sequence_id`` and ``offset``, placing pieces longest first but preserving row order."""
    lengths = window["length"].to_numpy()
    order = np.argsort(-lengths, kind="stable")
    sequence_ids, offsets = np.empty((2, len(window)), np.int64)
    sequence_ids[order], offsets[order] = zip(*map(bins.place, lengths[order].tolist()))
    return window.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )


def _iter_sequence_batches(
    pieces: pa.RecordBatch, indices: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assemble the pieces at ``indices`` into sequences and yield them in size-bounded batches."""
    sequence_ids, offsets = (
        pieces[name].to_numpy() for name in ("sequence_id", "offset")
    )
    indices = indices[np.lexsort((offsets[indices], sequence_ids[indices]))]
    bounds = np.append(
        np.unique(sequence_ids[indices], return_index=True)[1], len(indices)
    )
    for batch_slice in slice_by_weight(
        row_sums(pieces["length"].to_numpy()[indices], bounds) * TOKEN.itemsize
    ):
        yield _build_sequences(
            pieces.take(indices[bounds[batch_slice.start] : bounds[batch_slice.stop]])
        )


def _build_sequences(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Build one row per sequence. ``pieces`` must be sorted by sequence id and offset."""
    sequence_ids, start_indices = np.unique(pieces["sequence_id"], return_index=True)
    bounds = np.append(start_indices, len(pieces))
    tokens = as_bytes(pieces["token_ids"])
    piece_metadata = pieces.select(PIECE_FIELDS).to_struct_array()
    return pa.record_batch(
        {
            "sequence_id": sequence_ids,
            "token_ids": as_binary(RaggedArray(tokens.values, tokens.offsets[bounds])),
            "pieces": pa.ListArray.from_arrays(bounds.astype(np.int32), piece_metadata),
        }
    )
