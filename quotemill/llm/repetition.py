"""Quality rules based on the fraction of a text covered by duplicate word n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.columnar import (
    SPLITMIX_GAMMA,
    RaggedArray,
    Spans,
    hash_spans,
    is_whitespace,
    offsets_to_row_ids,
    row_sums,
    mix64,
    split_at,
    to_terminated_bytes,
)
from quotemill.llm.frames import compute_text_metrics

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to be kept. Shares are fractions of the characters in its words.

    The limits for lines and for n-grams with n >= 5 follow Rae et al., "Scaling language models"
    (2021). The n-gram limits are doubled because the first occurrence is also counted here.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.5, 5: 0.3, 7: 0.26, 10: 0.2}
    )


def apply_rules(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add metrics over each full text, the names of its ``failed_rules``, and a ``kept`` flag.

    Words are delimited by ASCII whitespace, and characters are counted as code points.

    - ``n_words``, ``word_chars`` and ``n_symbols`` (occurrences of any of ``#*$%&|<>``).
    - ``n_dup_lines`` and ``dup_line_chars``: non-blank lines that duplicate an earlier line, and
      the characters in their words.
    - ``n_repeat_words``: words covered by any trigram that occurs more than once.
    - ``dup_<n>gram_chars``: characters in the words covered by repeated n-grams, for each ``n``.
    - ``base_failed``: whether the text has too few words or too many repeated words.

    Each row, including duplicates, is evaluated independently without a shuffle. Null text has no
    words and therefore fails. Existing columns with these names are overwritten.
    """
    lengths = tuple(sorted(rules.max_ngram_shares))
    metric_columns = [*COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in lengths)]
    schema = ", ".join(f"{name} long" for name in metric_columns)
    with_metrics = docs.withColumns(
        compute_text_metrics(
            text_column, partial(_compute_text_counts, lengths=lengths), schema
        )
    )

    def exceeds_share(name: str, max_share: float) -> Column:
        return F.col(f"{name}_chars") > max_share * F.col("word_chars")

    word_count = F.col("n_words")
    max_shares = {f"dup_{n}gram": rules.max_ngram_shares[n] for n in lengths}
    failures = {
        "few_words": word_count < rules.min_words,
        "repeat_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_word_percent * word_count,
        "dup_line": exceeds_share("dup_line", rules.max_line_share),
        **{
            name: exceeds_share(name, max_share)
            for name, max_share in max_shares.items()
        },
    }
    failed_rules = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in failures.items()])
    )
    return with_metrics.withColumns(
        {
            "base_failed": failures["few_words"] | failures["repeat_words"],
            "failed_rules": failed_rules,
            "kept": F.size(failed_rules) == 0,
        }
    )


def _compute_text_counts(
    texts: pa.Array, lengths: tuple[int, ...]
) -> dict[str, np.ndarray]:
    text_bytes = to_terminated_bytes(texts)
    words = split_at(is_whitespace(text_bytes.values), text_bytes.offsets)
    continuation_positions = np.flatnonzero((text_bytes.values & 0xC0) == 0x80)
    continuation_word_ids = np.searchsorted(
        words.ends, continuation_positions, side="right"
    )
    word_lengths = (
        words.ends
        - words.starts
        - np.bincount(continuation_word_ids, minlength=len(words.ends))
    )
    symbol_positions = np.flatnonzero(IS_SYMBOL[text_bytes.values])
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(word_lengths, words.offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, text_bytes.offsets)),
        **_count_duplicate_lines(text_bytes, words, word_lengths),
    }
    word_hashes = RaggedArray(
        hash_spans(text_bytes.values, words.starts, words.ends), words.offsets
    )
    for n, starts in _find_repeated_ngrams(word_hashes, max((REPEAT_WINDOW, *lengths))):
        if n in lengths:
            is_covered = _coverage_mask(starts, n, len(word_lengths))
            counts[f"dup_{n}gram_chars"] = row_sums(
                word_lengths * is_covered, words.offsets
            )
        if n == REPEAT_WINDOW:
            counts["n_repeat_words"] = row_sums(
                _coverage_mask(starts, n, len(word_lengths)), words.offsets
            )
    return counts


def _find_repeated_ngrams(
    word_hashes: RaggedArray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 1 to ``max_n`` with the start indices of n-grams repeated within a text.

    An n-gram's rolling hash extends that of its prefix and is seeded with the text's row id. Only
    a repeated n-gram can extend to a longer repeated one, so each iteration has fewer to sort.
    """
    row_ids = offsets_to_row_ids(word_hashes.offsets)
    row_ends = word_hashes.offsets[1:][row_ids]
    starts = np.arange(len(row_ids))
    rolling_hashes = row_ids.astype(np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= row_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = mix64(
            rolling_hashes[in_bounds] * SPLITMIX_GAMMA
            + word_hashes.values[starts + n - 1]
        )
        _, ngram_ids, occurrences = np.unique(
            rolling_hashes, return_inverse=True, return_counts=True
        )
        is_repeated = occurrences[ngram_ids] > 1
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield n, starts


def _coverage_mask(starts: np.ndarray, length: int, num_words: int) -> np.ndarray:
    is_covered = np.zeros(num_words, dtype=bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return is_covered


def _count_duplicate_lines(
    text_bytes: RaggedArray, words: Spans, word_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    line_bounds = np.concatenate(
        [[0], np.flatnonzero(text_bytes.values == ord("\n")) + 1]
    )
    row_offsets = np.searchsorted(line_bounds, text_bytes.offsets)
    line_chars = row_sums(word_lengths, np.searchsorted(words.starts, line_bounds))
    line_hashes = hash_spans(text_bytes.values, line_bounds[:-1], line_bounds[1:])
    line_hashes += offsets_to_row_ids(row_offsets).astype(np.uint64) * SPLITMIX_GAMMA
    is_duplicate = line_chars > 0
    is_duplicate[np.unique(line_hashes, return_index=True)[1]] = False
    return {
        "n_dup_lines": row_sums(is_duplicate, row_offsets),
        "dup_line_chars": row_sums(line_chars * is_duplicate, row_offsets),
    }
