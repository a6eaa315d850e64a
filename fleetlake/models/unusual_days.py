"""Anomaly detection on daily driver metrics, relative to each driver's own baseline."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import DAY, HOUR, MINUTE, local_hour, time_bucket
from fleetlake.functions.columns import with_pushdown_barrier, sum_if, sum_columns
from fleetlake.functions.events import event_counts, event_date
from fleetlake.operators.selection import distinct_non_null
from fleetlake.plans.dashboards import FLEET_TIME_ZONE
from fleetlake.plans.timesheets import compute_weekly_totals
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_tables

# Maps each daily metric to the concern that an anomalously high value suggests.
CONCERN_BY_METRIC = {
    "active_hours": "fatigue",
    "night_hours": "fatigue",
    "extra_logged_hours": "fatigue",
    "violation_share": "misuse",
    "miles_per_report": "misuse",
    "long_report_share": "faulty_unit",
    "truck_count": "stolen_login",
}

# Minimum standard deviation per metric, so that small changes such as a single truck swap are not
# flagged even for a very consistent driver.
_MIN_STDDEVS = {
    "active_hours": 1.0,
    "night_hours": 1.0,
    "extra_logged_hours": 5.0,
    "violation_share": 0.05,
    "miles_per_report": 0.25,
    "long_report_share": 0.05,
    "truck_count": 0.5,
}

# A day's 48 buckets fit in a single 64-bit mask.
_TIME_BUCKET = 30 * MINUTE

_DAYTIME_HOURS = (5, 21)

# Reports above this mileage would dominate the mean, so they are tracked as a separate metric.
_MAX_PLAUSIBLE_MILES = 10

# Ratios based on few events are noisy, so this pseudocount is added to each denominator.
_SMOOTHING_EVENTS = 10

# Weight of the fleet baseline as a prior, in days of driver history.
_FLEET_PRIOR_DAYS = 3


def compute_daily_driver_metrics(events: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Compute the metrics in `CONCERN_BY_METRIC` for each driver and UTC date."""
    bucket = F.pmod(
        time_bucket("event_ts", _TIME_BUCKET), F.lit(DAY // _TIME_BUCKET)
    ).cast("int")
    bucket_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bucket)
    is_night = ~local_hour("event_ts", FLEET_TIME_ZONE).between(*_DAYTIME_HOURS)
    is_plausible = F.col("miles").between(0, _MAX_PLAUSIBLE_MILES)

    def bitmask_to_hours(mask_col: str) -> Column:
        return F.bit_count(F.bit_or(mask_col)) * (_TIME_BUCKET / HOUR)

    def smoothed_rate(count_col: str) -> Column:
        return F.sum(count_col) / (F.sum("event_count") + _SMOOTHING_EVENTS)

    daily_metrics = (
        distinct_non_null(events, "driver_id", "event_ts")
        .groupBy("driver_id", event_date(), "truck_id")
        .agg(
            *event_counts(),
            F.bit_or(bucket_bit).alias("slots"),
            F.bit_or(F.when(is_night, bucket_bit).otherwise(0)).alias("night_slots"),
            sum_if(is_plausible, "miles").alias("miles"),
            F.count_if(is_plausible).alias("plausible_count"),
            F.count_if(F.col("miles") > _MAX_PLAUSIBLE_MILES).alias("long_count"),
        )
        .groupBy("driver_id", "event_date")
        .agg(
            *sum_columns("event_count"),
            smoothed_rate("violation_count").alias("violation_share"),
            smoothed_rate("long_count").alias("long_report_share"),
            bitmask_to_hours("slots").alias("active_hours"),
            bitmask_to_hours("night_slots").alias("night_hours"),
            F.try_divide(F.sum("miles"), F.sum("plausible_count")).alias(
                "miles_per_report"
            ),
            F.count("truck_id").alias("truck_count"),
        )
    )
    avg_hours = F.avg("hours_logged").over(Window.partitionBy("driver_id"))
    weekly_metrics = compute_weekly_totals(timesheet.distinct()).select(
        "driver_id",
        "week",
        (F.col("hours_logged") - avg_hours).alias("extra_logged_hours"),
    )
    return (
        daily_metrics.withColumn("week", F.weekofyear("event_date"))
        .join(weekly_metrics, ["driver_id", "week"], "left")
        .fillna(0, ["extra_logged_hours", "miles_per_report"])
        .select("driver_id", "event_date", "event_count", *CONCERN_BY_METRIC)
    )


def _compute_fleet_baselines(daily_metrics: DataFrame) -> list[tuple[float, float]]:
    """Return a robust fleet-wide (mean, variance) estimate for each metric.

    The mean is the median of the per-driver means. The variance is the median of the per-driver
    mean squared deviations from it. Logins are weighted equally, so a shared login used by half
    the fleet skews neither estimate.
    """

    def median_of_means(exprs: list[Column]) -> list[float]:
        means = (
            F.avg(expr).alias(name) for expr, name in zip(exprs, CONCERN_BY_METRIC)
        )
        driver_means = daily_metrics.groupBy("driver_id").agg(*means)
        medians = driver_means.agg(
            *(F.percentile_approx(name, 0.5) for name in CONCERN_BY_METRIC)
        )
        return [value or 0.0 for value in medians.first()]

    fleet_means = median_of_means([F.col(name) for name in CONCERN_BY_METRIC])
    variances = median_of_means(
        [
            (F.col(name) - mean) ** 2
            for name, mean in zip(CONCERN_BY_METRIC, fleet_means)
        ]
    )
    return list(zip(fleet_means, variances))


def _excess_z_score(metric: str, fleet_mean: float, fleet_variance: float) -> Column:
    """Return a day's z-score against the driver's leave-one-out baseline, floored at zero.

    Excluding the scored day prevents an outlier from inflating its own baseline.
    """
    window = Window.partitionBy("driver_id")
    value = F.col(metric) - fleet_mean
    weight = F.count("*").over(window) - 1 + _FLEET_PRIOR_DAYS
    mean = (F.sum(value).over(window) - value) / weight
    sum_sq = (
        F.sum(value * value).over(window)
        - value * value
        + _FLEET_PRIOR_DAYS * fleet_variance
    )
    stddev = F.sqrt(
        F.greatest(sum_sq / weight - mean * mean, F.lit(_MIN_STDDEVS[metric] ** 2))
    )
    return F.greatest((value - mean) / stddev, F.lit(0.0))


def score_daily_anomalies(
    daily_metrics: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Add each day's anomaly `score` and label unusual days with their top metric and `concern`.

    The score is the L2 norm of the positive z-scores. The fleet baseline dominates for drivers
    with little history, and the driver's own baseline dominates as their history grows.
    """
    baselines = _compute_fleet_baselines(daily_metrics)
    z_scores = [
        _excess_z_score(name, *baseline).alias(name)
        for name, baseline in zip(CONCERN_BY_METRIC, baselines)
    ]
    excess = F.col("excess")
    score = F.round(
        F.sqrt(reduce(add, (excess[name] ** 2 for name in CONCERN_BY_METRIC))), 4
    )
    top_metric = F.greatest(
        *(
            F.struct(
                excess[name].alias("by"),
                F.lit(name).alias("of"),
                F.lit(concern).alias("hint"),
            )
            for name, concern in CONCERN_BY_METRIC.items()
        )
    )
    is_unusual = score >= threshold
    with_z_scores = daily_metrics.withColumn("excess", F.struct(*z_scores))
    return with_z_scores.select(
        *daily_metrics.columns, with_pushdown_barrier(excess)
    ).select(
        *daily_metrics.columns,
        score.alias("score"),
        is_unusual.alias("is_unusual"),
        F.when(is_unusual, top_metric["of"]).alias("main_measure"),
        F.when(is_unusual, top_metric["hint"]).alias("concern"),
    )


def unusual_driver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each driver's days against their baseline to flag fatigue, misuse or stolen logins."""
    events, timesheet = load_tables(spark, data_dir, "truck_events", "timesheet")
    return score_daily_anomalies(
        materialize(compute_daily_driver_metrics(events, timesheet), "days")
    )
