"""A GARCH(1,1) volatility model per asset, with variance targeting.

With ``v`` the mean squared return, the variance starts at ``v`` and after each return ``r`` becomes
``v * (1 - a - b) + a * r ** 2 + b * variance``. The recursion is sequential in time, so each task
loops over days and vectorises across assets and candidate parameters.
"""

import warnings
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.arrays import collect_sorted
from quotemill.schemas import LONG, STRING, double_fields, struct

FIT_COLUMNS = ("a", "b", "log_likelihood", "next_vol")
FIT_SCHEMA = struct(asset_symbol=STRING, returns=LONG, **double_fields(FIT_COLUMNS))

MAX_PERSISTENCE = 0.999
GRID_STEP = 0.05
STEP_TOLERANCE = 1e-5
MAX_ITERATIONS = 500
ASSETS_PER_BATCH = 128

GRID = GRID_STEP * np.array([(a, b) for a in range(20) for b in range(20 - a)])
SEARCH_DIRECTIONS = np.array(list(product((0, -1, 1), repeat=2)))


def fit_garch(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Estimate ``a`` and ``b`` per asset by Gaussian maximum likelihood.

    Assets with fewer than ``min_returns`` returns, or with only zero returns, are skipped.
    """
    series = returns.groupBy("asset_symbol").agg(
        F.count("*").alias("returns"),
        F.bool_or(F.col("daily_return") != 0).alias("moves"),
        collect_sorted("daily_return", "date").alias("series"),
    )
    eligible = series.where((F.col("returns") >= min_returns) & F.col("moves"))
    return eligible.drop("moves").mapInArrow(_fit_batches, FIT_SCHEMA)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_length = batch.sort_by("returns")
        for start in range(0, len(by_length), ASSETS_PER_BATCH):
            yield _fit_assets(by_length.slice(start, ASSETS_PER_BATCH))


def _fit_assets(assets: pa.RecordBatch) -> pa.RecordBatch:
    """Fit a batch of assets with a grid search followed by a pattern search.

    The step size is halved when no neighbour improves the likelihood. An asset has converged once
    its step is below the tolerance, and is excluded from later iterations.
    """
    lengths = assets["returns"].to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    squared_returns = np.zeros(mask.shape)
    squared_returns[mask] = pc.list_flatten(assets["series"]).to_numpy() ** 2

    active = np.arange(len(assets))
    params, likelihood, variance = np.empty((len(assets), 2)), *np.empty(
        (2, len(assets))
    )
    candidates = np.broadcast_to(GRID, (len(assets), *GRID.shape))
    step = np.full(len(assets), GRID_STEP / 2)
    for _ in range(MAX_ITERATIONS):
        likelihoods, variances = _log_likelihood(
            squared_returns[active], mask[active], candidates
        )
        best_idx = likelihoods.argmax(axis=1)
        for out, values in [
            (params, candidates),
            (likelihood, likelihoods),
            (variance, variances),
        ]:
            out[active] = values[np.arange(len(active)), best_idx]
        step[active[best_idx == 0]] /= 2
        active = np.flatnonzero(step >= STEP_TOLERANCE)
        if not len(active):
            break
        candidates = _neighbour_points(params[active], step[active])
    else:
        warnings.warn(
            f"{len(active)} fits did not settle in {MAX_ITERATIONS} moves", stacklevel=2
        )
    return pa.record_batch(
        {
            "asset_symbol": assets["asset_symbol"],
            "returns": lengths,
            "a": params[:, 0],
            "b": params[:, 1],
            "log_likelihood": likelihood,
            "next_vol": np.sqrt(variance),
        }
    )


def _neighbour_points(points: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return each point and its neighbours one step away, clipped at zero.

    Neighbours that exceed ``MAX_PERSISTENCE`` are replaced by the original point.
    """
    trials = np.maximum(points[:, None] + steps[:, None, None] * SEARCH_DIRECTIONS, 0)
    return np.where(
        trials.sum(axis=2, keepdims=True) <= MAX_PERSISTENCE, trials, points[:, None]
    )


def _log_likelihood(
    squared_returns: np.ndarray, mask: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood and final variance for each asset and candidate."""
    a, b = (np.ascontiguousarray(candidates[..., i]) for i in (0, 1))
    target_variance = squared_returns.sum(axis=1, keepdims=True) / mask.sum(
        axis=1, keepdims=True
    )
    omega = target_variance * (1 - a - b)
    variance = np.broadcast_to(target_variance, a.shape)
    cost = np.zeros(a.shape)
    for squared_return, is_observed in zip(
        squared_returns.T[..., None], mask.T[..., None]
    ):
        cost += (np.log(variance) + squared_return / variance) * is_observed
        variance = np.where(
            is_observed, omega + a * squared_return + b * variance, variance
        )
    return -0.5 * cost, variance
