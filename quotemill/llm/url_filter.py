"""URL classification using rules and logistic regression on hashed character n-grams.

Parsing, features, scores and training gradients are all DataFrame expressions. Classification is a
projection, so it needs no shuffle regardless of how many pages share a host.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.descent import minimise
from quotemill.sources.scratch import cached

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
URLS_PER_TASK = 20_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlFeatures:
    """Character n-grams of the host and path, hashed separately into ``buckets`` binary features."""

    lengths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 14

    def of(self, host: Column, path: Column) -> Column:
        hashed = [
            self._hash_ngrams(text, field_id)
            for field_id, text in enumerate([host, path])
        ]
        return F.array_distinct(F.concat(*hashed))

    def _hash_ngrams(self, text: Column, field_id: int) -> Column:
        def to_buckets(characters: Column, n: int) -> Column:
            def hash_ngram(start: Column) -> Column:
                ngram = [F.get(characters, start + shift) for shift in range(n)]
                return F.pmod(F.hash(F.lit(field_id), *ngram), F.lit(self.buckets))

            last_start = F.greatest(F.size(characters) - n, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_ngram)

        padded = F.split(F.concat(F.lit("^"), F.lower(text), F.lit("$")), "")
        return _evaluate_once(
            padded,
            lambda chars: F.concat(*[to_buckets(chars, n) for n in self.lengths]),
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per feature bucket, followed by the intercept."""

    features: UrlFeatures
    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        return _logistic(_margin(self.features.of(host, path), self.weights))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, lowercasing ASCII letters in the host.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, i)
        for i in (1, 2)
    )
    return F.translate(host, UPPER_CASE, UPPER_CASE.lower()), path


def train_url_model(
    labelled: DataFrame, features: UrlFeatures = UrlFeatures(), penalty: float = 1.0
) -> UrlModel:
    """Fit a logistic regression on all rows of ``url`` and ``label`` (1 to block, 0 to allow).

    ``penalty`` is the L2 strength, i.e. the precision of a normal prior on each weight. Rows with a
    null label are ignored and duplicates are kept. With no rows, every probability is 0.5.
    """
    valid_rows = labelled.where(F.col("label").isin(0, 1))
    examples = valid_rows.coalesce(1 + valid_rows.count() // URLS_PER_TASK).select(
        features.of(*extract_host_and_path(F.col("url"))).alias("buckets"), "label"
    )
    intercept_bucket = features.buckets
    loss_bucket = -1

    def loss_and_gradient(weights: list[float]) -> tuple[float, list[float]]:
        margin, label = F.col("margin"), F.col("label")
        loss = (
            F.log1p(F.exp(-F.abs(margin)))
            + F.greatest(margin, F.lit(0.0))
            - label * margin
        )
        contribution = F.when(F.col("bucket") == loss_bucket, loss).otherwise(
            _logistic(margin) - label
        )
        exploded = examples.withColumn(
            "margin", _margin(F.col("buckets"), weights)
        ).withColumn(
            "bucket",
            F.explode(F.concat("buckets", F.lit([intercept_bucket, loss_bucket]))),
        )
        sums = dict(exploded.groupBy("bucket").agg(F.sum(contribution)).collect())
        gradient = [
            sums.get(bucket, 0.0) + penalty * weight
            for bucket, weight in enumerate(weights)
        ]
        return (
            sums.get(loss_bucket, 0.0) + penalty / 2 * math.sumprod(weights, weights),
            gradient,
        )

    with cached(examples):
        return UrlModel(
            features, minimise(loss_and_gradient, [0.0] * (features.buckets + 1))
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    block_threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to every row.

    The longest matching rule applies, and block rules win ties. If no rule matches, the model is
    used, including for null or malformed URLs, whose host and path are empty. Duplicate rows get
    the same verdict, and existing columns with these names are replaced.
    """
    parsed = pages.withColumns(
        dict(zip(["host", "path"], extract_host_and_path(F.col(url_col))))
    )
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )

    def matches(rule: UrlRule) -> Column:
        in_domain = (host == rule.host) | host.endswith(f".{rule.host}")
        return in_domain & path.startswith(rule.path)

    rule_names = [F.when(matches(rule), rule.name) for rule in sorted_rules]
    rule_verdicts = [F.when(matches(rule), rule.verdict) for rule in sorted_rules]
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        parsed.withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def _margin(buckets: Column, weights: Sequence[float]) -> Column:
    # A string that Spark constant-folds into an array is much faster to build than a literal per weight.
    weights_csv = ",".join(f"{weight:.7g}" for weight in weights)
    weight_array = F.split(F.lit(weights_csv), ",").cast("array<double>")
    return F.aggregate(
        buckets,
        F.lit(weights[-1]),
        lambda acc, bucket: acc + F.get(weight_array, bucket),
    )


def _logistic(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is used in a loop."""
    return F.transform(F.array(value), func)[0]
