"""Bounded sampling of labelled texts for classifier training, and score calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.sources.scratch import stage

LABELS = (0, 1)
RIDGE = 1e-3
NEWTON_TOLERANCE = 1e-9
MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class LabelledSample:
    """Staged ``doc_id``, ``label`` and ``text`` rows, with the class counts before sampling."""

    rows: DataFrame
    population: tuple[int, int]


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters that map a raw margin to the probability of label 1."""

    slope: float = 0.0
    intercept: float = 0.0

    def probability(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, population: tuple[int, int]
    ) -> "Calibration":
        """Fit on out-of-fold margins, reweighting each class to its ``population`` count.

        Targets are Laplace-smoothed so that the slope stays finite for perfectly separable
        classes. With no examples, the calibration always predicts 0.5.
        """
        if not len(margins):
            return cls()
        sample_counts = np.bincount(labels, minlength=2)[labels]
        weights = np.array(population)[labels] / sample_counts
        targets = (labels * sample_counts + 1) / (sample_counts + 2)
        mean = margins.mean()
        std = max(margins.std(), NEWTON_TOLERANCE)
        features = np.column_stack([(margins - mean) / std, np.ones(len(margins))])
        coefficients = np.zeros(2)
        for _ in range(MAX_NEWTON_STEPS):
            predicted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
            gradient = (
                features.T @ (weights * (predicted - targets)) + RIDGE * coefficients
            )
            hessian = (features.T * weights * predicted * (1 - predicted)) @ features
            step = np.linalg.solve(hessian + RIDGE * np.eye(2), gradient)
            coefficients -= step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < NEWTON_TOLERANCE:
                slope = float(coefficients[0] / std)
                return cls(slope, float(coefficients[1] - slope * mean))
        raise ArithmeticError("The calibration did not converge")


def sample_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> LabelledSample:
    """Sample up to ``per_class`` whole documents per label, selected by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, conflicting labels
    and labels with no matching document are ignored. Null text is treated as empty, and documents
    with the same id are deduplicated by keeping the lexicographically greatest text.
    """
    valid_labels = (
        labels.where(F.col("label").isin(*LABELS))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
    )
    matched_labels = stage(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id").select(
            "doc_id", "label"
        )
    )
    class_counts = dict(matched_labels.groupBy("label").count().collect())
    hash_ordered = [
        matched_labels.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"))
        for y in LABELS
    ]
    sampled_labels = (
        hash_ordered[0].limit(per_class).union(hash_ordered[1].limit(per_class))
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = sampled_docs.groupBy("doc_id", "label").agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text")
    )
    return LabelledSample(
        stage(examples), (class_counts.get(0, 0), class_counts.get(1, 0))
    )


def assign_fold(text: Column | str, num_folds: int) -> Column:
    """Assign a cross-validation fold by text hash. Duplicates share a fold to prevent leakage."""
    return F.pmod(F.xxhash64(text), F.lit(num_folds))
