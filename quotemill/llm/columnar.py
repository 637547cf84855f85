"""NumPy views of Arrow columns for vectorised text processing."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]


class Spans(NamedTuple):
    """Ordered byte ranges. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each ragged row, or 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def as_bytes(column: pa.Array) -> RaggedArray:
    """Convert a string or binary column to a ragged byte array. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def as_binary(rows: RaggedArray) -> pa.Array:
    """Convert a ragged array of any numeric dtype to a binary column."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(rows.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_terminated_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text as newline-terminated bytes, so that no word or line spans two texts.

    Nulls are treated as empty strings.
    """
    texts = texts.cast(pa.string()).fill_null("")
    return as_bytes(pc.binary_join_element_wise(texts, "", "\n"))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_at(is_separator: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the byte spans between separators. Each text must end with a separator."""
    boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * SPLITMIX_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    chunk_sizes = np.minimum(
        np.repeat(lengths[long_spans], tail_counts) - tail_offsets, 8
    )
    tail_chunks = (
        chunks[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
        & LOW_BYTE_MASKS[chunk_sizes]
    )
    tail_hashes = mix64(
        mix64(tail_chunks) + tail_offsets.astype(np.uint64) * SPLITMIX_GAMMA
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes)


def slice_by_weight(weights: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total weight, excluding the last row, is at most ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch whole texts into slices of about ``limit`` bytes to bound a task's memory use."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def release_memory() -> None:
    """Release unused memory to the operating system.

    The Arrow allocator and the C allocator used by NumPy both retain freed memory. Python workers
    are reused across tasks, so a worker would otherwise hold the peak allocation of both.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[RaggedArray]:
    """Rebatch input sorted by integer ``keys`` so that no group is split across batches.

    Yields each batch with the offsets of its groups. Groups must be of bounded size.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        key_changed = np.any(
            [np.diff(buffer[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(offsets) > 1:
            yield RaggedArray(buffer[: offsets[-1]], offsets)
            buffer = buffer[offsets[-1] :]
    if buffer:
        yield RaggedArray(buffer, np.array([0, len(buffer)]))
