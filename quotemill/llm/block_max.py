"""An inverted index for exact top-k dot product search with block-level pruning.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011),
with blocks that cover the same rows in every posting list.
"""

import numpy as np

from quotemill.llm.columnar import concat_ranges

INITIAL_BLOCKS = 4
GROWTH_FACTOR = 4


class BlockMaxIndex:
    """Index of ``(row, term, weight)`` postings with the maximum weight per term and block.

    Weights must be positive. Rows are sorted by their highest-weighted term, so similar rows share
    a block and the block maxima give tight upper bounds.

    ``pooled_weights`` holds each row's weight for an extra term common to all rows. This term has
    no posting list and only contributes to the scores of rows matched by other terms.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        pooled_weights: np.ndarray,
        block_rows: int = 32,
    ) -> None:
        weight_order = np.lexsort((-weights, rows))
        unique_rows, first_indices = np.unique(rows[weight_order], return_index=True)
        top_postings = weight_order[first_indices]
        row_order = np.lexsort((weights[top_postings], terms[top_postings]))
        positions = np.argsort(row_order)[np.searchsorted(unique_rows, rows)]
        posting_order = np.lexsort((positions, terms))

        self._row_at = unique_rows[row_order]
        self._block_count = len(unique_rows) // block_rows + 1
        self._places = positions[posting_order]
        self._weights = weights[posting_order]
        # A run is the slice of a term's posting list that falls within one block.
        run_keys = (
            terms[posting_order].astype(np.int64) * self._block_count
            + self._places // block_rows
        )
        run_keys, self._run_starts, self._run_lengths = np.unique(
            run_keys, True, return_counts=True
        )
        self._run_terms, self._run_blocks = np.divmod(run_keys, self._block_count)
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._pooled = pooled_weights
        self._pooled_maxima = np.zeros(self._block_count)
        np.maximum.at(
            self._pooled_maxima, positions // block_rows, pooled_weights[rows]
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, pooled_weight: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows matching any of ``terms``, and their dot product scores.

        Ties are broken by the smaller row id. Blocks are scored in descending order of upper bound,
        stopping once all remaining bounds are below the k-th best score.
        """
        starts, ends = (
            np.searchsorted(self._run_terms, terms, side) for side in ("left", "right")
        )
        runs = concat_ranges(starts, ends - starts)
        query_weights = np.repeat(weights, ends - starts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._block_count
        )
        upper_bounds = np.where(
            upper_bounds > 0, upper_bounds + pooled_weight * self._pooled_maxima, 0
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = INITIAL_BLOCKS
        while len(pending_blocks):
            block_mask = np.zeros(self._block_count, dtype=bool)
            block_mask[pending_blocks[:batch_size]] = True
            run_mask = block_mask[blocks]
            new_rows, new_scores = self._score(runs[run_mask], query_weights[run_mask])
            new_scores += pooled_weight * self._pooled[new_rows]
            rows, scores = _top_k(
                np.append(rows, new_rows), np.append(scores, new_scores), k
            )
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * GROWTH_FACTOR
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return rows, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._run_lengths[runs]
        postings = concat_ranges(self._run_starts[runs], lengths)
        partial_scores = np.repeat(query_weights, lengths) * self._weights[postings]
        scores = np.bincount(self._places[postings], partial_scores)
        positions = np.flatnonzero(scores > 0)
        return self._row_at[positions], scores[positions]


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
