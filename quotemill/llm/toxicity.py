"""Toxicity scoring by k-nearest-neighbour voting with exact TF-IDF cosine similarity.

A few words can make a text toxic while barely affecting cosine similarity over all its words. The
vectors therefore have separate dimensions only for terms whose association with the label is both
significant and strong. One extra, pooled term represents the total word count. It distinguishes a
borderline word used once in a long text from the same word used repeatedly.

A language with few toxic examples has no significant terms. Any text that the significant terms do
not flag is therefore queried again with all toxic-leaning terms, down-weighted by their uncertainty.
"""

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.block_max import BlockMaxIndex
from quotemill.llm.columnar import text_slices
from quotemill.llm.frames import WORD_PATTERN, compute_text_metrics
from quotemill.llm.labelled import Calibration, assign_fold, sample_examples
from quotemill.llm.shingles import min_hashes, shingle_sets
from quotemill.llm.terms import (
    TermMatrix,
    count_terms,
    count_words,
    build_term_matrix,
    term_occurrences,
)
from quotemill.sources.scratch import stage

VOTES_SCHEMA = (
    "vote double, evidence array<struct<doc_id: long, label: int, cosine: double>>"
)
EVIDENCE_ROWS = 3
DISTANCE_FLOOR = 0.1
DOUBT = 1.0
MAJORITY_THRESHOLD = 0.5
# A weak term gets full weight once its G statistic reaches this fraction of ``min_association``.
TRUSTED_SHARE = 0.5
SHRINKAGE_POWER = 3
COPY_BANDS = 6
COPY_BAND_HASHES = 2
COPY_SHINGLE_WORDS = 5
NEAR_DUPLICATE_THRESHOLD = 0.8

Counts = Column | np.ndarray


@dataclass(frozen=True)
class NeighbourSpec:
    """Settings for example sampling, term selection and neighbour search.

    The index holds at most ``examples_per_class`` documents per label, with all their informative
    terms, which bounds the data collected and sent to executors. A term is significant if its G
    statistic against the label reaches ``min_association``; 1 in 130,000 terms reaches 20 by chance.
    In a large sample even slight associations of common words are significant, so a term must also
    be at least ``min_lift`` times as frequent in one class as in the other.
    """

    examples_per_class: int = 8_000
    min_association: float = 20.0
    min_lift: float = 2.0
    neighbours: int = 15
    folds: int = 5


@dataclass(frozen=True)
class DocumentFrequencies:
    """Per-term document frequencies in the toxic examples and in all examples, with both totals."""

    toxic: Counts
    texts: Counts
    all_toxic: Counts
    all_texts: Counts

    def g_statistic(self, log: Callable[[Counts], Counts]) -> Counts:
        """Return the likelihood-ratio (G-test) statistic for independence of term and label."""

        def sum_xlogx(*counts: Counts) -> Counts:
            return sum(count * log(count + 1e-12) for count in counts)

        absent = self.all_texts - self.texts
        absent_toxic = self.all_toxic - self.toxic
        cells = sum_xlogx(
            self.toxic, self.texts - self.toxic, absent_toxic, absent - absent_toxic
        )
        margins = sum_xlogx(
            self.texts, absent, self.all_toxic, self.all_texts - self.all_toxic
        )
        return 2 * (cells - margins + sum_xlogx(self.all_texts))

    def leans(self, lift: float) -> Counts:
        """Return whether a term is at least ``lift`` times as frequent in one class as in the other."""
        toxic, clean = self._shares()
        return (toxic >= lift * clean) | (clean >= lift * toxic)

    def leans_toxic(self, lift: float) -> Counts:
        toxic, clean = self._shares()
        return (toxic >= lift * clean) & (toxic > 0)

    def _shares(self) -> tuple[Counts, Counts]:
        """Return a term's rates in the toxic and clean examples, scaled to a common denominator."""
        all_clean = self.all_texts - self.all_toxic
        return self.toxic * all_clean, (self.texts - self.toxic) * self.all_toxic


@dataclass(frozen=True)
class NeighbourIndex:
    """Indexed examples with their ids and labels. ``idf`` is zero for excluded terms.

    ``plain`` maps the rows that can match on the pooled term alone to their pooled term weights.
    """

    index: BlockMaxIndex
    idf: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    plain: dict[int, float]

    def vote(self, counts: TermMatrix, word_counts: np.ndarray) -> dict[str, object]:
        """Return each text's weighted share of toxic votes and its nearest examples.

        Neighbours are weighted by cosine similarity over distance. ``DOUBT`` is a clean pseudo-count
        that limits the influence of a few distant neighbours. A text with only the pooled term gets 0.
        """
        (rows, terms, weights), pooled = counts.unit_tf_idf(self.idf, word_counts)
        row_offsets = np.searchsorted(rows, np.arange(len(word_counts) + 1))
        votes = np.zeros(len(word_counts))
        evidence = [[]] * len(word_counts)
        for row in np.unique(rows):
            row_slice = slice(row_offsets[row], row_offsets[row + 1])
            vector = terms[row_slice], weights[row_slice], pooled[row]
            nearest, cosines = self._nearest(*vector)
            vote_weights = cosines / (1 - cosines + DISTANCE_FLOOR)
            votes[row] = (vote_weights * self.labels[nearest]).sum() / (
                vote_weights.sum() + DOUBT
            )
            evidence_columns = self.doc_ids[nearest], self.labels[nearest], cosines
            evidence[row] = list(
                zip(*(column[:EVIDENCE_ROWS].tolist() for column in evidence_columns))
            )
        return {"vote": votes, "evidence": evidence}

    def _nearest(
        self, terms: np.ndarray, weights: np.ndarray, pooled: float
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, dot_products = self.index.top(terms, weights, pooled, self.neighbours)
        cosines = {row: pooled * weight for row, weight in self.plain.items()}
        cosines.update(zip(rows.tolist(), dot_products.tolist()))
        top_rows = sorted(cosines, key=lambda row: (-cosines[row], row))[
            : self.neighbours
        ]
        return np.array(top_rows, dtype=np.int64), np.array(
            [cosines[row] for row in top_rows]
        )


@dataclass(frozen=True)
class NeighbourEnsemble:
    """A primary index on significant terms and a fallback that adds all toxic-leaning terms."""

    sure: NeighbourIndex
    leaning: NeighbourIndex

    def vote(self, counts: TermMatrix, word_counts: np.ndarray) -> dict[str, object]:
        """Return the primary vote if it is a toxic majority, otherwise the higher of the two votes."""
        primary = self.sure.vote(counts, word_counts)
        fallback = self.leaning.vote(
            counts.where(primary["vote"][counts.rows] <= MAJORITY_THRESHOLD),
            word_counts,
        )
        choices = zip(
            fallback["vote"] > primary["vote"],
            primary["evidence"],
            fallback["evidence"],
        )
        evidence = [
            fallback_hits if is_higher else hits or fallback_hits
            for is_higher, hits, fallback_hits in choices
        ]
        return {
            "vote": np.maximum(primary["vote"], fallback["vote"]),
            "evidence": evidence,
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted term hashes, a neighbour ensemble and the calibration of its votes."""

    vocabulary: np.ndarray
    voters: NeighbourEnsemble
    calibration: Calibration

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the toxicity probability as ``score`` and the nearest examples as ``evidence``.

        The score depends only on the full text, so duplicate rows get the same score. A text that
        shares no term with any example, such as a null or empty one, has no evidence and is scored
        as a clean vote. Ties between examples are broken by id. Existing columns with these names
        are replaced.
        """
        votes = compute_text_metrics(
            F.make_valid_utf8(text_col), self._vote, VOTES_SCHEMA
        )
        score = self.calibration.probability(votes["vote"])
        return docs.withColumns({"score": score, "evidence": votes["evidence"]})

    def _vote(self, texts: pa.Array) -> dict[str, object]:
        return self.voters.vote(count_terms(texts, self.vocabulary), count_words(texts))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, spec: NeighbourSpec = NeighbourSpec()
) -> ToxicityModel:
    """Train on the ``docs`` whose ``doc_id`` has a ``label``: 1 for toxic and 0 for clean.

    IDF is computed over all ``docs``. Calibration uses out-of-fold votes, with each fold held out
    of both term selection and neighbour search. With no examples, every score is 0.5. Warns if
    the examples yield no significant terms, or no informative terms at all.
    """
    docs = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    sample = sample_examples(docs, labels, spec.examples_per_class)
    examples = _deduplicate_examples(sample.rows)
    word_count_col = F.regexp_count("text", F.lit(WORD_PATTERN))
    metadata = examples.select(
        "doc_id", "label", assign_fold("text", spec.folds), word_count_col
    ).toArrow()
    doc_ids, label, fold, word_counts = (
        column.to_numpy() for column in metadata.sort_by("doc_id").columns
    )

    vocabulary = _candidate_terms(examples, label, fold, spec)
    idf = _compute_idf(docs, vocabulary)
    counts = _count_example_terms(examples, doc_ids, vocabulary)

    def build_index(
        train: TermMatrix, weights: np.ndarray, pooled_rows: np.ndarray
    ) -> NeighbourIndex:
        postings, pooled = train.unit_tf_idf(weights, word_counts)
        index = BlockMaxIndex(*postings, pooled)
        # No row that matches a text on the pooled term alone can be nearer than these.
        top_rows = pooled_rows[
            np.argsort(-pooled[pooled_rows], kind="stable")[: spec.neighbours]
        ]
        weight_by_row = dict(zip(top_rows.tolist(), pooled[top_rows].tolist()))
        return NeighbourIndex(
            index, weights, doc_ids, label, spec.neighbours, weight_by_row
        )

    def fit_ensemble(train_mask: np.ndarray) -> NeighbourEnsemble:
        train = counts.where(train_mask[counts.rows])
        toxic_freqs = np.bincount(train.terms, label[train.rows], len(vocabulary))
        doc_freqs = np.bincount(train.terms, minlength=len(vocabulary))
        stats = DocumentFrequencies(
            toxic_freqs, doc_freqs, label[train_mask].sum(), train_mask.sum()
        )
        association = stats.g_statistic(np.log)
        significant = (association >= spec.min_association) & stats.leans(spec.min_lift)
        shrinkage = np.clip(association / (TRUSTED_SHARE * spec.min_association), 0, 1)
        scale = np.where(
            significant,
            1,
            stats.leans_toxic(spec.min_lift) * shrinkage**SHRINKAGE_POWER,
        )
        # Examples containing a weak term may be toxic by chance, so all examples are candidates.
        rows = np.flatnonzero(train_mask)
        return NeighbourEnsemble(
            build_index(train, idf * significant, rows[:0]),
            build_index(train, idf * scale, rows),
        )

    votes = np.zeros(len(label))
    for held_out in (fold == fold_id for fold_id in range(spec.folds)):
        votes += fit_ensemble(~held_out).vote(
            counts.where(held_out[counts.rows]), word_counts
        )["vote"]
    ensemble = fit_ensemble(np.ones(len(label), dtype=bool))
    if not ensemble.leaning.idf.any():
        warnings.warn(
            "The toxicity index is empty, so all texts score alike", stacklevel=2
        )
    elif not ensemble.sure.idf.any():
        warnings.warn(
            "The toxicity index of sure terms is empty: label more texts", stacklevel=2
        )
    return ToxicityModel(
        vocabulary, ensemble, Calibration.fit(votes, label, sample.population)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples, which would make all their words look predictive of the label.

    Each example is compared with the lowest-id example with the same label in each MinHash bucket.
    It is dropped only if their exact shingle Jaccard similarity reaches ``NEAR_DUPLICATE_THRESHOLD``.
    """

    def compute_band_keys(texts: pa.Array) -> dict[str, list]:
        sets = shingle_sets(texts, COPY_SHINGLE_WORDS)
        return {
            "keys": min_hashes(sets, COPY_BANDS * COPY_BAND_HASHES)
            .view(np.int64)
            .tolist()
        }

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = []
        for row in range(len(left)):
            pair = pa.concat_arrays([left[row : row + 1], right[row : row + 1]])
            sets = shingle_sets(pair, COPY_SHINGLE_WORDS)
            intersection_size = len(
                np.intersect1d(sets.row(0), sets.row(1), assume_unique=True)
            )
            similarities.append(
                intersection_size / (len(sets.values) - intersection_size)
            )
        return pa.array(similarities, pa.float64())

    keys = compute_text_metrics("text", compute_band_keys, "keys array<long>")["keys"]
    bands = stage(
        examples.select("doc_id", "label", F.posexplode(keys).alias("band", "key"))
    )
    min_ids = bands.groupBy("label", "band", "key").agg(F.min("doc_id").alias("first"))
    matches = bands.join(F.broadcast(min_ids), ["label", "band", "key"]).where(
        "doc_id != first"
    )
    candidate_pairs = matches.select("first", F.col("doc_id").alias("later")).distinct()
    pair_members = candidate_pairs.withColumn(
        "doc_id", F.explode(F.array("first", "later"))
    )
    grouped_by_pair = examples.join(F.broadcast(pair_members), "doc_id").groupBy(
        "first", "later"
    )
    pair_texts = grouped_by_pair.agg(F.collect_list("text").alias("texts"))
    confirmed = pair_texts.where(
        jaccard(F.col("texts")[0], F.col("texts")[1]) >= NEAR_DUPLICATE_THRESHOLD
    )
    duplicate_ids = stage(confirmed.select(F.col("later").alias("doc_id")))
    return examples.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")


def _candidate_terms(
    examples: DataFrame, label: np.ndarray, fold: np.ndarray, spec: NeighbourSpec
) -> np.ndarray:
    """Return the sorted hashes of terms that qualify in the full sample or in any training split."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            rows, hashes = term_occurrences(batch["text"])
            distinct, terms = np.unique(hashes, return_inverse=True)
            matrix = build_term_matrix(rows, terms, len(distinct))
            cells = matrix.terms * spec.folds + batch["fold"].to_numpy()[matrix.rows]
            doc_freqs = np.bincount(cells)
            is_toxic = batch["label"].to_numpy()[matrix.rows] == 1
            toxic_freqs = np.bincount(cells[is_toxic], minlength=len(doc_freqs))
            seen = np.flatnonzero(doc_freqs)
            columns = (
                distinct[seen // spec.folds],
                seen % spec.folds,
                toxic_freqs[seen],
                doc_freqs[seen],
            )
            yield pa.record_batch(list(columns), ["term", "fold", "toxic", "texts"])

    def aggregate_excluding_fold(fold_id: int) -> DocumentFrequencies:
        is_train = F.col("fold") != fold_id
        train_labels = label[fold != fold_id]
        sums = (
            F.sum(F.when(is_train, F.col(name)).otherwise(0))
            for name in ("toxic", "texts")
        )
        return DocumentFrequencies(
            *sums, F.lit(int(train_labels.sum())), F.lit(len(train_labels))
        )

    def is_informative(stats: DocumentFrequencies) -> Column:
        significant = stats.leans(spec.min_lift) & (
            stats.g_statistic(F.log) >= spec.min_association
        )
        return stats.leans_toxic(spec.min_lift) | significant

    with_folds = examples.withColumn("fold", assign_fold("text", spec.folds))
    partial_counts = with_folds.mapInArrow(
        count_doc_freqs, "term long, fold long, toxic long, texts long"
    )
    # The last id matches no fold, so the last entry covers the full sample.
    split_stats = [
        aggregate_excluding_fold(fold_id) for fold_id in range(spec.folds + 1)
    ]
    term_flags = partial_counts.groupBy("term").agg(
        reduce(or_, map(is_informative, split_stats)).alias("tells")
    )
    return np.sort(
        term_flags.where("tells").select("term").toArrow()["term"].to_numpy()
    )


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in _slice_batches(batches):
            counts += np.bincount(
                count_terms(batch["text"], vocabulary).terms, minlength=len(counts)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term long, texts long"
    )
    doc_freqs = np.zeros(len(vocabulary))
    for term, doc_count in partial_counts.groupBy("term").agg(F.sum("texts")).collect():
        doc_freqs[term] = doc_count
    return 1 + np.log((1 + docs.count()) / (1 + doc_freqs))


def _count_example_terms(
    examples: DataFrame, doc_ids: np.ndarray, vocabulary: np.ndarray
) -> TermMatrix:
    def count_term_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            rows, terms, counts = count_terms(batch["text"], vocabulary)
            ids = batch["doc_id"].cast(pa.int64()).take(rows)
            yield pa.record_batch({"doc_id": ids, "term": terms, "count": counts})

    cells = examples.mapInArrow(
        count_term_freqs, "doc_id long, term long, count long"
    ).toArrow()
    sorted_cells = cells.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    ids, terms, counts = (column.to_numpy() for column in sorted_cells.columns)
    return TermMatrix(np.searchsorted(doc_ids, ids), terms, counts)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))
