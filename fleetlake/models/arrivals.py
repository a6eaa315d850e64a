"""Predict the remaining trip time for trucks in transit.

The model is a lookup table keyed by route and *stage* (bucketed elapsed trip time). It holds the
median duration of the historical trips that reached that stage. Routes with too few trips fall back
to the fleet-wide median for the stage. A prediction needs only the route and the trip start time.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import MINUTE, SECOND, elapsed
from fleetlake.models.store import ModelStore
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.selection import select_non_null
from fleetlake.operators.sessions import with_session_start
from fleetlake.plans.movement import TRIP_GAP
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table

ARRIVAL_MODEL = "trip_arrival"
PREDICT_FROM = datetime(2024, 3, 18, tzinfo=UTC)

_STAGE_DURATION = 4 * MINUTE
_MIN_TRIPS = 3
_TRIP_KEY = ["truck_id", "trip_start"]


def _trip_stage() -> Column:
    return elapsed("trip_start", "event_ts", _STAGE_DURATION)


def trip_progress(events: DataFrame) -> DataFrame:
    """Return one row per truck and timestamp, with its `route`, `trip_start` and `trip_end`."""
    with_route = events.withColumn(
        "route", F.lower(F.trim(F.coalesce("route_name", F.lit(""))))
    )
    grouped = select_non_null(with_route, "truck_id", "event_ts", "route").groupBy(
        "truck_id", "event_ts"
    )
    deduped = grouped.agg(F.max("route").alias("route"))
    session_args = ("event_ts", "event_ts", TRIP_GAP, "trip_start")
    sessionized = materialize(
        with_session_start(deduped, ["truck_id"], *session_args), "progress"
    )
    trip_ends = sessionized.groupBy(*_TRIP_KEY).agg(F.max("event_ts").alias("trip_end"))
    return lookup_join(sessionized, trip_ends, _TRIP_KEY)


def fit_arrivals(progress: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute median `trip_seconds` per `route` and `stage`. A null route marks fleet-wide rows.

    Training uses only trips known to have ended before `cutoff`. Durations are rounded to whole
    minutes, which keeps cardinality low for the exact median regardless of the number of trips.
    """
    completed = progress.where(F.col("trip_end") < cutoff - TRIP_GAP)
    minutes = F.round(elapsed("trip_start", "trip_end", SECOND) / 60).alias("minutes")
    stages = completed.select(
        *_TRIP_KEY, "route", _trip_stage().alias("stage"), minutes
    ).distinct()
    return (
        stages.groupingSets([["route", "stage"], ["stage"]], "route", "stage")
        .agg(
            (F.median("minutes") * 60).alias("trip_seconds"),
            F.count("*").alias("trips"),
        )
        .where((F.col("trips") >= _MIN_TRIPS) | F.isnull("route"))
    )


def load_arrival_model(spark: SparkSession) -> DataFrame:
    """Load the latest model saved by `trip_arrival_model` in this or an earlier application."""
    return spark.read.parquet(ModelStore(spark, ARRIVAL_MODEL).newest())


def predict_arrivals(model: DataFrame, progress: DataFrame) -> DataFrame:
    """Add the remaining time as `predicted_seconds`, or 0 if a trip outlasts all training trips."""
    by_route = model.select("route", "stage", "trip_seconds")
    by_fleet = model.where(F.isnull("route")).selectExpr(
        "stage", "trip_seconds AS fleet_seconds"
    )
    elapsed_secs = elapsed("trip_start", "event_ts", SECOND)
    remaining = F.greatest(
        F.coalesce("trip_seconds", "fleet_seconds") - elapsed_secs, F.lit(0.0)
    )
    return (
        progress.withColumn("stage", _trip_stage())
        .join(by_route, ["route", "stage"], "left")
        .join(by_fleet, "stage", "left")
        .select(*progress.columns, remaining.alias("predicted_seconds"))
    )


def trip_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the arrival model, then score every report at or after `PREDICT_FROM`."""
    progress = trip_progress(load_table(spark, data_dir, "truck_events"))
    model = fit_arrivals(progress, PREDICT_FROM)
    model_path = ModelStore(spark, ARRIVAL_MODEL).save(model.write.parquet)
    scoring_df = progress.where(F.col("event_ts") >= PREDICT_FROM)
    return predict_arrivals(spark.read.parquet(model_path), scoring_df).select(
        "truck_id",
        "event_ts",
        "trip_start",
        elapsed("event_ts", "trip_end", SECOND).alias("remaining_seconds"),
        "predicted_seconds",
    )
