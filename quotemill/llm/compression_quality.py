"""A text quality classifier that compares compressed sizes under two zstandard dictionaries."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotemill.llm.columnar import as_bytes
from quotemill.llm.frames import explode_range, compute_text_metrics
from quotemill.llm.labelled import LABELS, Calibration, assign_fold, sample_examples

# Dictionary training parameters: segment size (k) and the match size used to score segments (d).
SEGMENT_BYTES, MATCH_BYTES = 200, 8


@dataclass(frozen=True)
class CompressionSpec:
    """Training and scoring configuration for the classifier.

    Training reads at most ``examples_per_class`` documents per label, and builds each dictionary
    from at most ``passages_per_class`` passages sampled across them. Texts are compressed in
    windows, because back-references within a long text would outweigh the dictionary. Scores are
    smoothed with ``prior_bytes`` of average text, so that a difference of a byte or two does not
    dominate the score of a very short text.
    """

    examples_per_class: int = 4_000
    passages_per_class: int = 4_000
    passage_bytes: int = 1_024
    dictionary_bytes: int = 64 << 10
    window_bytes: int = 512
    level: int = 3
    prior_bytes: int = 256
    folds: int = 5


@dataclass(frozen=True)
class Dictionaries:
    """Compression dictionaries trained on bad and good text."""

    bad: bytes
    good: bytes
    spec: CompressionSpec

    @classmethod
    def train(cls, passages: Sequence[Row], spec: CompressionSpec) -> "Dictionaries":
        samples_by_label = [
            [bytes(row.passage) for row in passages if row.label == y] for y in LABELS
        ]
        return cls(
            *(_train_dictionary(samples, spec) for samples in samples_by_label), spec
        )

    def saved_bytes(self, text_column: Column | str) -> Column:
        """Return the total bytes saved by using the good dictionary instead of the bad one."""
        return compute_text_metrics(text_column, self._compress, "saved long")["saved"]

    def _compress(self, texts: pa.Array) -> dict[str, np.ndarray]:
        bad_compressor, good_compressor = (
            _build_compressor(data, self.spec.level) for data in (self.bad, self.good)
        )
        rows = as_bytes(texts.fill_null(""))
        saved_bytes = np.zeros(len(texts), dtype=np.int64)
        for index in np.flatnonzero(np.diff(rows.offsets)):
            text = memoryview(rows.row(index))
            num_windows = -(-len(text) // self.spec.window_bytes)
            boundaries = [len(text) * i // num_windows for i in range(num_windows + 1)]
            for window in (text[start:end] for start, end in pairwise(boundaries)):
                saved_bytes[index] += len(bad_compressor.compress(window)) - len(
                    good_compressor.compress(window)
                )
        return {"saved": saved_bytes}


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: dictionaries, mean bytes saved per input byte, and calibration."""

    dictionaries: Dictionaries
    usual_saving: float
    calibration: Calibration

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``margin``, the bytes saved per byte, and ``score``, the probability of good text.

        The score depends only on the full text, so duplicate rows get the same score. Null and
        empty texts get the score of average text. Input columns with these names are replaced.
        """
        prior_bytes = self.dictionaries.spec.prior_bytes
        smoothed_saving = (
            self.dictionaries.saved_bytes(text_column) + prior_bytes * self.usual_saving
        )
        margin = smoothed_saving / (
            F.zeroifnull(F.octet_length(text_column)) + prior_bytes
        )
        return docs.withColumns(
            {"margin": margin, "score": self.calibration.probability(margin)}
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, spec: CompressionSpec = CompressionSpec()
) -> QualityModel:
    """Train on the ``docs`` whose ``doc_id`` has a ``label``: 1 for good text and 0 for bad.

    Calibration uses out-of-fold margins to avoid leakage: a text compresses unrealistically well
    with a dictionary trained on parts of it. A label with no examples gets an empty dictionary,
    and with no examples at all every score is 0.5.
    """
    sample = sample_examples(docs, labels, spec.examples_per_class)
    examples = sample.rows.withColumn("fold", assign_fold("text", spec.folds))
    passages = _sample_passages(examples, spec)

    def evaluate_fold(fold: int) -> DataFrame:
        dictionaries = Dictionaries.train(
            [row for row in passages if row.fold != fold], spec
        )
        saved_bytes = dictionaries.saved_bytes("text")
        size = F.octet_length("text")
        holdout = examples.where(F.col("fold") == fold)
        return holdout.select(
            "doc_id", "label", saved_bytes.alias("saved"), size.alias("size")
        )

    out_of_fold = (
        reduce(DataFrame.union, map(evaluate_fold, range(spec.folds)))
        .toArrow()
        .sort_by("doc_id")
    )
    label, saved_bytes, size = (
        out_of_fold[name].to_numpy() for name in ("label", "saved", "size")
    )
    weight = np.array(sample.population)[label] / np.bincount(label, minlength=2)[label]
    mean_saving = float(weight @ saved_bytes / max(1.0, weight @ size))
    margins = (saved_bytes + spec.prior_bytes * mean_saving) / (size + spec.prior_bytes)
    calibration = Calibration.fit(margins, label, sample.population)
    return QualityModel(Dictionaries.train(passages, spec), mean_saving, calibration)


def _sample_passages(examples: DataFrame, spec: CompressionSpec) -> list[Row]:
    size = spec.passage_bytes
    content = F.col("text").cast("binary")
    passages = (
        examples.where("text != ''")
        .withColumn("part", explode_range(F.ceil(F.length(content) / size)))
        .withColumn(
            "passage", F.substring(content, F.col("part") * size + 1, F.lit(size))
        )
        .select(F.xxhash64("passage").alias("draw"), "fold", "label", "passage")
        .distinct()
    )
    bad_passages, good_passages = (
        passages.where(F.col("label") == y).orderBy("draw", "fold") for y in LABELS
    )
    return bad_passages.take(spec.passages_per_class) + good_passages.take(
        spec.passages_per_class
    )


def _train_dictionary(samples: list[bytes], spec: CompressionSpec) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            spec.dictionary_bytes,
            samples,
            k=SEGMENT_BYTES,
            d=MATCH_BYTES,
            level=spec.level,
        )
    except zstandard.ZstdError:
        # Not enough training data: fall back to the concatenated samples as a raw dictionary.
        return b"".join(samples)
    return dictionary.as_bytes()


def _build_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, dict_data, write_content_size=False, write_dict_id=False
    )
