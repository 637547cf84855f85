"""Queries for co-movement analysis, model training and scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.models import (
    garch,
    outperformance,
    regimes,
    risk_profiles,
    tick_anomalies,
)
from quotemill.models import volatility_forecast as volatility_model
from quotemill.operators import comovement, vectors
from quotemill.operators.returns import compute_daily_returns, compute_paired_returns
from quotemill.operators.risk import compute_benchmark_exposure
from quotemill.queries.inputs import read_prices
from quotemill.sources.scratch import stage, new_scratch_path
from quotemill.sources.tables import read_table

# End date of the weekly return series, and the train/test cutoff (first day of the test set).
LAST_SUNDAY = date(2025, 3, 9)
TRAINING_CUTOFF = date(2024, 7, 1)


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset pairs with weekly return correlation >= 0.9; the search may miss a few."""
    return comovement.correlated_pairs(_build_weekly_vectors(spark, data_dir))


def correlated_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets linked by high correlation, either directly or transitively."""
    return comovement.correlated_groups(_build_weekly_vectors(spark, data_dir))


def common_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's loadings on the top three common return factors."""
    return vectors.compute_factor_loadings(_build_weekly_vectors(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per asset and forecast next-day volatility."""
    return garch.fit_garch(compute_daily_returns(read_prices(spark, data_dir)))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and realised volatility of the next 30 returns at each month end."""
    samples = stage(
        volatility_model.month_end_samples(
            compute_daily_returns(read_prices(spark, data_dir))
        )
    )
    model_dir = new_scratch_path(spark, "volatility-model")
    volatility_model.train(samples, TRAINING_CUTOFF, model_dir)
    test_samples = samples.where(
        (F.col("date") >= TRAINING_CUTOFF) & F.isnotnull("known_on")
    )
    return volatility_model.forecast(test_samples, model_dir)


def outperformance_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily probabilities and outcomes of beating the benchmark over the next 30 days."""
    samples = outperformance.daily_samples(read_prices(spark, data_dir))
    model_dir = new_scratch_path(spark, "odds-model")
    outperformance.train(samples, TRAINING_CUTOFF, model_dir)
    return outperformance.score(
        samples.where(F.col("date") >= TRAINING_CUTOFF), model_dir
    )


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five risk clusters by volatility and benchmark correlation, least volatile first."""
    exposure = compute_benchmark_exposure(
        compute_paired_returns(read_prices(spark, data_dir))
    )
    features = stage(
        exposure.select("asset_symbol", "volatility", "correlation").dropna()
    )
    model_dir = new_scratch_path(spark, "risk-profiles")
    risk_profiles.train(features, model_dir)
    return risk_profiles.assign_clusters(features, model_dir).withColumnRenamed(
        "correlation", "corr_btc"
    )


def market_regime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market stress and classify each day's regime as calm or turbulent."""
    return regimes.daily_regimes(regimes.daily_stress(read_prices(spark, data_dir)))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's benchmark exposure in calm and turbulent regimes."""
    paired_returns = compute_paired_returns(read_prices(spark, data_dir))
    return regimes.exposure_by_regime(
        paired_returns, market_regime_days(spark, data_dir)
    )


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each price tick."""
    return tick_anomalies.score_ticks(read_table(spark, data_dir, "price_ticks"))


def _build_weekly_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        vectors.build_weekly_return_vectors(read_prices(spark, data_dir), LAST_SUNDAY)
    )
