"""Forecast each asset's volatility over its next 30 returns.

A single linear model, pooled across assets, predicts the change in log volatility. Its features
cover short and long rolling windows, since volatility is mean-reverting (after Corsi, "A simple
approximate long-memory model of realized volatility", 2009). Those windows exclude price spikes,
which inflate current volatility but rarely recur.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.config import MetricSpec
from quotemill.functions.windows import asset_history_window, is_last_of_month
from quotemill.operators.rolling import deviation_of, volatility, with_frame_statistics

HORIZON = 30
MIN_HISTORY = 90
SPEC = MetricSpec(frames=(10, HORIZON, 90, 365))

# Added before taking logarithms to avoid log(0) when the price is constant.
VOLATILITY_FLOOR = 0.001

# Daily returns of this magnitude or more are treated as bad prices with little predictive value.
SPIKE_THRESHOLD = 0.5

ORDINARY_VOLATILITY = deviation_of(
    "ordinary_return", lambda frame: f"ordinary_vol_{frame}d"
)
VOLATILITY_COLUMNS = ["vol_30d", *map(ORDINARY_VOLATILITY.column, SPEC.frames)]
FEATURES = [f"log_{name}" for name in VOLATILITY_COLUMNS]


def month_end_samples(returns: DataFrame) -> DataFrame:
    """Build point-in-time features for each asset's last date of each month.

    ``actual_vol`` is the subsequent realised volatility and ``known_on`` the date it became known;
    both are null until 30 further returns are available.
    """
    window = asset_history_window()
    ret = F.col("daily_return")
    masked = returns.withColumn(
        "ordinary_return", F.when(F.abs(ret) < SPIKE_THRESHOLD, ret)
    )
    rolling_stats = with_frame_statistics(
        masked, [volatility(SPEC), ORDINARY_VOLATILITY], SPEC
    )
    samples = rolling_stats.select(
        "asset_symbol",
        "date",
        "vol_30d",
        F.lead("vol_30d", HORIZON).over(window).alias("actual_vol"),
        F.lead("date", HORIZON).over(window).alias("known_on"),
        (is_last_of_month() & (F.row_number().over(window) >= MIN_HISTORY)).alias(
            "sampled"
        ),
        *[
            F.coalesce(_log_volatility(name), _log_volatility("vol_30d")).alias(
                f"log_{name}"
            )
            for name in VOLATILITY_COLUMNS
        ],
    )
    return samples.where("sampled").drop("sampled")


def train(samples: DataFrame, cutoff: date, model_dir: str) -> None:
    """Train on samples with labels known before ``cutoff`` and save the model to a new directory.

    If there are none, the model falls back to carrying the current volatility forward.
    """
    training = samples.where(F.col("known_on") < cutoff).dropna()
    if training.isEmpty():
        stages = [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
    else:
        stages = [
            VectorAssembler(
                inputCols=FEATURES, outputCol="features", handleInvalid="keep"
            ),
            LinearRegression(solver="normal", regParam=1e-3),
        ]
    labelled = training.withColumn(
        "label", _log_volatility("actual_vol") - _log_volatility("vol_30d")
    )
    Pipeline(stages=stages).fit(labelled).save(model_dir)


def forecast(samples: DataFrame, model_dir: str) -> DataFrame:
    """Score samples with a saved model."""
    scored = PipelineModel.load(model_dir).transform(samples)
    raw_vol = (
        F.exp(_log_volatility("vol_30d") + F.nanvl("prediction", F.lit(0.0)))
        - VOLATILITY_FLOOR
    )
    forecast_vol = F.greatest(raw_vol, F.lit(0.0)).alias("forecast_vol")
    return scored.select("asset_symbol", "date", "vol_30d", "actual_vol", forecast_vol)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the ``model`` and the naive ``carried`` baseline."""
    return forecasts.agg(
        F.count("actual_vol").alias("outcomes"),
        F.avg(
            F.pow(_log_volatility("forecast_vol") - _log_volatility("actual_vol"), 2)
        ).alias("model"),
        F.avg(
            F.pow(_log_volatility("vol_30d") - _log_volatility("actual_vol"), 2)
        ).alias("carried"),
    )


def _log_volatility(name: str) -> Column:
    return F.log(F.col(name) + VOLATILITY_FLOOR)
