"""Term extraction: 64-bit hashes of lowercased words and of their prefixes, used as crude stems."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.columnar import (
    hash_spans,
    is_whitespace,
    offsets_to_row_ids,
    split_at,
    to_terminated_bytes,
)

STEM_BYTES = (4, 5, 6, 7)
FILTER_BITS = 20
IS_SEPARATOR = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)


class TermMatrix(NamedTuple):
    """A sparse document-term matrix, sorted by row and then by term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "TermMatrix":
        return TermMatrix(self.rows[mask], self.terms[mask], self.values[mask])

    def unit_tf_idf(
        self, idf: np.ndarray, word_counts: np.ndarray
    ) -> tuple["TermMatrix", np.ndarray]:
        """Return the L2-normalised TF-IDF weights and each row's pooled term weight.

        Terms with zero ``idf`` are dropped. The pooled term represents all words of a text. It
        occurs in every text, so its ``idf`` is one, and its frequency is the log-scaled word count.
        """
        rows, terms, counts = self.where(idf[self.terms] > 0)
        weights = counts * idf[terms]
        pooled = 1 + np.log(np.maximum(word_counts, 1))
        norms = np.sqrt(np.bincount(rows, weights**2, len(word_counts)) + pooled**2)
        return TermMatrix(rows, terms, weights / norms[rows]), pooled / norms


def term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    data, offsets = to_terminated_bytes(pc.utf8_lower(texts))
    words = split_at(_separator_mask(data), offsets)
    row_ids = offsets_to_row_ids(words.offsets)
    lengths = words.ends - words.starts
    rows = [row_ids]
    hashes = [hash_spans(data, words.starts, words.ends)]
    for size in STEM_BYTES:
        stemmable = np.flatnonzero(lengths > size)
        rows.append(row_ids[stemmable])
        hashes.append(
            ~hash_spans(data, words.starts[stemmable], words.starts[stemmable] + size)
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> TermMatrix:
    """Return each text's term frequencies over ``vocabulary``, a sorted array of term hashes."""
    rows, hashes = term_occurrences(texts)
    mask = (1 << FILTER_BITS) - 1
    prefilter = np.zeros(mask + 1, dtype=bool)
    prefilter[vocabulary & mask] = True
    candidates = np.flatnonzero(prefilter[hashes & mask])
    terms = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    in_vocabulary = vocabulary[terms] == hashes[candidates]
    return build_term_matrix(
        rows[candidates[in_vocabulary]], terms[in_vocabulary], len(vocabulary)
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = to_terminated_bytes(texts)
    return np.diff(split_at(is_whitespace(data), offsets).offsets)


def build_term_matrix(rows: np.ndarray, terms: np.ndarray, width: int) -> TermMatrix:
    """Build a count matrix from (row, term) index pairs. Term indices must be below ``width``."""
    cells, counts = np.unique(rows * width + terms, return_counts=True)
    return TermMatrix(*np.divmod(cells, width), counts)


def _separator_mask(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of non-alphanumeric ASCII, U+0080 to U+00BF, and U+2000 to U+207F."""
    is_separator = IS_SEPARATOR[data]
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    punctuation = punctuation[data[punctuation + 1] <= 0x81]
    is_separator[symbols[:, None] + np.arange(2)] = True
    is_separator[punctuation[:, None] + np.arange(3)] = True
    return is_separator
