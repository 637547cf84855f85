"""Normalised weekly return vectors per asset and their principal component analysis (PCA)."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.config import DateRange
from quotemill.functions.arrays import as_matrix, collect_sorted
from quotemill.functions.numbers import array_sum, relative_change

WEEKS = 52
MIN_EIGENVALUE = 1e-9


@dataclass(frozen=True)
class PrincipalComponent:
    """A unit-length principal axis of weekly returns and its explained variance ratio."""

    direction: list[float]
    variance_share: float


def build_weekly_return_vectors(
    prices: DataFrame, end_date: date, weeks: int = WEEKS
) -> DataFrame:
    """Build a centred, unit-length ``vector`` of each asset's weekly returns up to ``end_date``.

    The dot product of two vectors is their assets' Pearson correlation. An asset is included only
    if it has a price in every week of the range and the preceding week, and its returns have
    non-zero variance.
    """
    date_range = DateRange.trailing(7 * (weeks + 1), end_date)
    week = F.floor(F.datediff("date", F.lit(date_range.start)) / 7).alias("week")
    closes = (
        prices.where(date_range.contains())
        .repartition("asset_symbol")
        .groupBy("asset_symbol", week)
        .agg(F.max_by("price", "date").alias("close"))
    )
    prev_close = F.lag("close").over(Window.partitionBy("asset_symbol").orderBy("week"))
    returns = closes.withColumn("r", relative_change("close", prev_close)).where(
        "r IS NOT NULL"
    )
    series = returns.groupBy("asset_symbol").agg(
        collect_sorted("r", "week").alias("returns"),
        F.avg("r").alias("mean"),
        F.sqrt(F.var_pop("r") * weeks).alias("length"),
    )
    valid_series = series.where(
        (F.array_size("returns") == weeks) & (F.col("length") > 0)
    )
    vector = F.transform("returns", lambda r: (r - F.col("mean")) / F.col("length"))
    return valid_series.select("asset_symbol", vector.alias("vector"))


def compute_principal_components(
    vectors: DataFrame, num_components: int
) -> list[PrincipalComponent]:
    """Compute the top principal components of the asset correlation matrix.

    That matrix has a row per asset, but it shares its non-zero eigenvalues with the weeks-by-weeks
    Gram matrix of the same vectors. Only this small matrix is aggregated and collected to the
    driver. Each direction's sign is chosen so that the sum of the asset loadings is non-negative.
    """
    partial_cells = vectors.select("vector").mapInArrow(
        _compute_partial_gram_matrix, "cell long, value double"
    )
    cell_sums = sorted(partial_cells.groupBy("cell").agg(F.sum("value")).collect())
    if not cell_sums:
        return []
    dim = int(len(cell_sums) ** 0.5)
    gram = np.array([value for _, value in cell_sums]).reshape(dim, dim)
    num_assets, vector_sum = gram[0, 0], gram[0, 1:]
    eigenvalues, eigenvectors = np.linalg.eigh(gram[1:, 1:])
    top_eigenpairs = list(zip(eigenvalues, eigenvectors.T))[::-1][:num_components]
    return [
        PrincipalComponent(
            (-axis if vector_sum @ axis < 0 else axis).tolist(),
            float(eigenvalue / num_assets),
        )
        for eigenvalue, axis in top_eigenpairs
        if eigenvalue >= MIN_EIGENVALUE
    ]


def component_loading(component: PrincipalComponent) -> Column:
    """Return the loading of a row's ``vector`` on a component: their dot product, in [-1, 1]."""
    return array_sum(
        F.zip_with("vector", F.lit(component.direction), lambda x, y: x * y)
    )


def compute_factor_loadings(vectors: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each asset's ``loading`` on each of the top principal components."""
    loadings_type = (
        "array<struct<factor: int, loading: double, variance_share: double>>"
    )
    loadings = [
        F.struct(
            F.lit(factor), component_loading(component), F.lit(component.variance_share)
        )
        for factor, component in enumerate(
            compute_principal_components(vectors, num_factors), start=1
        )
    ]
    return vectors.select(
        "asset_symbol", F.inline(F.array(*loadings).cast(loadings_type))
    )


def _compute_partial_gram_matrix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix. A leading column of ones adds the row count and sums."""
    gram = 0
    for batch in filter(len, batches):
        augmented = np.insert(as_matrix(batch["vector"]), 0, 1.0, axis=1)
        gram = gram + augmented.T @ augmented
    if np.ndim(gram):
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})
