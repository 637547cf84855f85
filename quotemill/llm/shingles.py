"""Hashed word n-gram (shingle) sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa

from quotemill.llm.columnar import (
    SPLITMIX_GAMMA,
    RaggedArray,
    hash_spans,
    is_whitespace,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    mix64,
    split_at,
    to_terminated_bytes,
)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace and are case-sensitive. A text with fewer than ``width``
    words yields a single shingle, so no set is empty and all texts without words get the same set.
    """
    data, offsets = to_terminated_bytes(texts)
    words = split_at(is_whitespace(data), offsets)
    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    padded = np.zeros(len(words.starts) + width * len(texts), dtype=np.uint64)
    positions = np.arange(len(words.starts)) + width * offsets_to_row_ids(words.offsets)
    padded[positions] = hash_spans(data, words.starts, words.ends)
    rolling = np.zeros(len(padded) - width + 1, dtype=np.uint64)
    for shift in range(width):
        rolling = rolling * SPLITMIX_GAMMA + padded[shift : shift + len(rolling)]

    counts = np.maximum(np.diff(words.offsets) - width + 1, 1)
    shingles = mix64(
        rolling[
            concat_ranges(words.offsets[:-1] + width * np.arange(len(texts)), counts)
        ]
    )
    row_offsets = lengths_to_offsets(counts)
    for start, end in zip(row_offsets[:-1].tolist(), row_offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_first[row_offsets[:-1]] = True
    return RaggedArray(shingles[is_first], lengths_to_offsets(is_first)[row_offsets])


def min_hashes(sets: RaggedArray, num_hashes: int) -> np.ndarray:
    """Return each set's MinHash signature: its 32-bit minima under ``num_hashes`` fixed permutations.

    The probability that two signatures match in a column is the Jaccard similarity of their sets.
    """
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * SPLITMIX_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    shingles = sets.values.astype(np.uint32)
    minima = [
        np.minimum.reduceat(shingles * factor, sets.offsets[:-1])
        for factor in multipliers
    ]
    return np.column_stack(minima)
