"""Calm and turbulent market regimes, and each asset's benchmark exposure per regime.

Spark aggregates all returns to one stress level per day. A two-state hidden Markov model (Hamilton,
"A new approach to the economic analysis of nonstationary time series", 1989) then estimates each
state's mean and persistence, so that a single volatile day does not trigger a regime change.
"""

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.config import DEFAULT_SPEC, MetricSpec
from quotemill.functions.windows import asset_history_window
from quotemill.operators.joins import join_calendar
from quotemill.operators.returns import with_daily_return
from quotemill.operators.risk import compute_benchmark_exposure

CALM, TURBULENT = "calm", "turbulent"

# Cap moves at this multiple of the asset's median, so bad prices are not mistaken for turbulence.
MAX_NORMALISED_MOVE = 8.0
MAX_ITERATIONS = 1_000
PROBABILITY_TOLERANCE = 1e-5
MIN_VARIANCE = 1e-6


def daily_stress(prices: DataFrame) -> DataFrame:
    """Average the non-zero absolute log returns per date, each normalised by its asset's median.

    Returns are divided by the square root of the elapsed days, so weekends do not inflate Mondays.
    """
    gap_days = F.datediff("date", F.lag("date").over(asset_history_window()))
    move = F.abs(F.log1p("daily_return")) / F.sqrt(gap_days)
    moves = with_daily_return(prices).withColumn("move", move).where("move > 0")
    median = F.median("move").over(Window.partitionBy("asset_symbol"))
    scaled = moves.withColumn(
        "size", F.least(F.col("move") / median, F.lit(MAX_NORMALISED_MOVE))
    )
    return scaled.groupBy("date").agg(F.avg("size").alias("stress"))


def daily_regimes(stress: DataFrame) -> DataFrame:
    """Add each day's ``turbulent_probability`` and most likely ``regime``.

    The whole series is fitted in a single task, as it has only one value per calendar day.
    """

    def fit_hmm(days: pa.Table) -> pa.Table:
        days = days.sort_by("date")
        probability = _upper_state_probability(np.log(days["stress"].to_numpy()))
        return days.append_column("turbulent_probability", pa.array(probability))

    schema = "date date, stress double, turbulent_probability double"
    fitted = stress.select("date", "stress").groupBy().applyInArrow(fit_hmm, schema)
    regime = F.when(F.col("turbulent_probability") > 0.5, TURBULENT).otherwise(CALM)
    return fitted.withColumn("regime", regime)


def exposure_by_regime(
    paired: DataFrame,
    regimes: DataFrame,
    spec: MetricSpec = DEFAULT_SPEC,
    min_days: int = 10,
) -> DataFrame:
    """Compute mean return, volatility, beta and benchmark correlation per asset and regime."""
    labelled = join_calendar(paired, regimes.select("date", "regime"), how="inner")
    return compute_benchmark_exposure(
        labelled, spec, ["asset_symbol", "regime"], min_days
    ).select(
        "asset_symbol",
        "regime",
        F.col("pairs").alias("days"),
        "mean_return",
        "volatility",
        "beta",
        F.col("correlation").alias(f"corr_{spec.tag}"),
    )


def _upper_state_probability(series: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the higher-mean state for each observation.

    Fits a two-state Gaussian HMM with a shared variance by Baum-Welch. A constant series yields
    all zeros (calm).
    """
    if np.ptp(series) == 0:
        return np.zeros(len(series))
    means = series.mean() + series.std() * np.array([-1.0, 1.0])
    variance = max(series.var(), MIN_VARIANCE)
    transitions = np.array([[0.95, 0.05], [0.05, 0.95]])
    posteriors = np.zeros((len(series), 2))
    for _ in range(MAX_ITERATIONS):
        previous_posteriors = posteriors
        nll = (series[:, None] - means) ** 2 / (2 * variance)
        posteriors, transition_counts = _forward_backward(
            np.exp(nll.min(axis=1, keepdims=True) - nll), transitions
        )
        means = series @ posteriors / posteriors.sum(axis=0)
        variance = max(
            (posteriors * (series[:, None] - means) ** 2).sum() / len(series),
            MIN_VARIANCE,
        )
        transitions = (transition_counts + 1) / (transition_counts + 1).sum(
            axis=1, keepdims=True
        )
        if np.abs(posteriors - previous_posteriors).max() < PROBABILITY_TOLERANCE:
            break
    else:
        warnings.warn(
            f"The regimes did not settle in {MAX_ITERATIONS} steps", stacklevel=2
        )
    return posteriors[:, means.argmax()]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed state probabilities per day and the expected transition counts."""
    filtered = np.empty_like(emissions)
    predicted = np.full(2, 0.5)
    for day, emission in enumerate(emissions):
        filtered[day] = emission * predicted / (emission @ predicted)
        predicted = filtered[day] @ transitions
    smoothed = filtered.copy()
    transition_counts = np.zeros((2, 2))
    for day in reversed(range(len(emissions) - 1)):
        joint = (
            filtered[day, :, None]
            * transitions
            * (smoothed[day + 1] / (filtered[day] @ transitions))
        )
        smoothed[day] = joint.sum(axis=1)
        transition_counts += joint
    return smoothed.clip(1e-12, 1), transition_counts
