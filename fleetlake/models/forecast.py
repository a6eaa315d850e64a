"""Forecast each driver's violation rate using empirical Bayes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import event_counts
from fleetlake.operators.selection import distinct_non_null
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table

FORECAST_START = datetime(2024, 3, 18, tzinfo=UTC)

# Driver weights saturate around this many events, so the shared login cannot dominate the prior.
_HALF_WEIGHT_EVENTS = 50

_MIN_VARIANCE = 1e-9

# Further digits would only show floating-point noise from the summation order across tasks.
_RATE_DECIMAL_PLACES = 8


def _fit_prior(history: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean of drivers' true rates and the prior strength as a pseudo-count.

    True rates are assumed to follow a beta distribution. Its variance is the variance of the
    observed rates minus the part explained by sampling noise.
    """
    events = F.col("past_events")
    rate = F.col("past_violations") / events
    weight = events / (events + _HALF_WEIGHT_EVENTS)
    mean, second_moment, mean_inverse_n = history.agg(
        *(
            F.sum(weight * value) / F.sum(weight)
            for value in (rate, rate * rate, 1 / events)
        )
    ).first()
    if mean is None:
        return 0.0, 1.0
    bernoulli_var = mean * (1 - mean)
    excess_var = max(
        second_moment - mean**2 - bernoulli_var * mean_inverse_n, _MIN_VARIANCE
    )
    return mean, max(bernoulli_var * (1 - mean_inverse_n) / excess_var - 1, 1.0)


def forecast_rates(events: DataFrame, start: datetime = FORECAST_START) -> DataFrame:
    """Forecast each driver's violation rate after `start` from the events before it.

    Observed rates are shrunk toward the fleet mean, more strongly for drivers with fewer events.
    """
    counts = (
        distinct_non_null(events.where(F.col("event_ts") < start), "driver_id")
        .groupBy("driver_id")
        .agg(*event_counts())
    )
    history = materialize(
        counts.toDF("driver_id", "past_events", "past_violations"), "past"
    )
    mean, strength = _fit_prior(history)
    posterior = (F.col("past_violations") + mean * strength) / (
        F.col("past_events") + strength
    )
    return history.withColumn(
        "predicted_rate", F.round(posterior, _RATE_DECIMAL_PLACES)
    )


def violation_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each driver's violation rate for the week starting 18 March 2024."""
    return forecast_rates(load_table(spark, data_dir, "truck_events"))
