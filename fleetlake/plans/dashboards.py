"""Violation aggregates by location and time, precomputed for maps and dashboards."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import MINUTE, local_hour, local_weekday
from fleetlake.functions.columns import sum_columns
from fleetlake.functions.events import (
    event_counts,
    event_date,
    is_violation,
    violation_rate,
)
from fleetlake.functions.geo import grid_cell, has_valid_position
from fleetlake.operators.proximity import find_nearby_pairs
from fleetlake.operators.selection import select_non_null, distinct_non_null
from fleetlake.sources.tables import load_table

FLEET_TIME_ZONE = "America/Chicago"


def build_heat_map(
    events: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Count events, violations and offenders per zoom level and grid cell with a violation.

    A zoom level is the number of cells per degree. Events are aggregated once at the finest level
    and rolled up to the coarser ones, so every level must evenly divide the finest.
    """
    max_zoom = max(zoom_levels)
    if any(max_zoom % level for level in zoom_levels):
        raise ValueError(f"every zoom level must divide {max_zoom}")
    offender = F.when(is_violation(), F.col("driver_id")).alias("offender")
    cells = (
        events.where(has_valid_position())
        .distinct()
        .groupBy(*grid_cell(max_zoom), offender)
    )
    scale = max_zoom / F.col("cells_per_degree")
    coarse_coords = (
        F.floor(F.col(axis) / scale).cast("int").alias(axis)
        for axis in ("cell_y", "cell_x")
    )
    return (
        cells.agg(*event_counts())
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *coarse_coords)
        .agg(
            *sum_columns("event_count", "violation_count"),
            F.count_distinct("offender").alias("offender_count"),
        )
        .where(F.col("violation_count") > 0)
    )


def build_violation_cube(events: DataFrame) -> DataFrame:
    """Build a cube of violation, driver and truck counts by date, route and event type.

    `level` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for date, 2 for route and
    1 for type. It distinguishes a subtotal from a group whose key is null.
    """
    dimensions = ["event_date", "route_name", "event_type"]
    return (
        events.where(is_violation())
        .distinct()
        .groupBy(event_date(), "route_name", "event_type", "driver_id", "truck_id")
        .agg(F.count("*").alias("violation_count"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *sum_columns("violation_count"),
            F.count_distinct("driver_id").alias("driver_count"),
            F.count_distinct("truck_id").alias("truck_count"),
        )
        .select("level", *dimensions, "violation_count", "driver_count", "truck_count")
    )


def build_weekly_profile(
    events: DataFrame, time_zone: str = FLEET_TIME_ZONE
) -> DataFrame:
    """Compute the violation rate for each of the week's 168 local hours. Weekday 1 is Monday."""
    hour_of_week = F.col("hour_of_week")
    hour_bucket = 24 * local_weekday("event_ts", time_zone) + local_hour(
        "event_ts", time_zone
    )
    hourly_counts = (
        distinct_non_null(events, "event_ts")
        .groupBy(hour_bucket.alias("hour_of_week"))
        .agg(*event_counts())
    )
    all_hours = events.sparkSession.range(7 * 24, numPartitions=1).toDF("hour_of_week")
    return (
        all_hours.join(hourly_counts, "hour_of_week", "left")
        .fillna(0)
        .select(
            (F.floor(hour_of_week / 24) + 1).cast("int").alias("weekday"),
            (hour_of_week % 24).cast("int").alias("local_hour"),
            "event_count",
            "violation_count",
            violation_rate().alias("violation_rate"),
        )
    )


def find_nearby_violation_pairs(
    events: DataFrame, max_distance_m: float = 200, max_gap: timedelta = 2 * MINUTE
) -> DataFrame:
    """Pair two trucks' violations within `max_distance_m` and `max_gap`, lower truck ID first."""
    geotagged = events.where(is_violation() & has_valid_position())
    violations = select_non_null(
        geotagged, "truck_id", "event_ts", "latitude", "longitude"
    ).distinct()
    sides = [
        F.struct(f"{side}.truck_id", f"{side}.event_ts")
        for side in ("earlier", "later")
    ]
    a, b = F.least(*sides), F.greatest(*sides)
    return (
        find_nearby_pairs(violations, "truck_id", "event_ts", max_distance_m, max_gap)
        .groupBy(
            a.truck_id.alias("truck_a"),
            a.event_ts.alias("ts_a"),
            b.truck_id.alias("truck_b"),
            b.event_ts.alias("ts_b"),
        )
        .agg(F.round(F.min("metres")).cast("int").alias("distance_m"))
    )


def violation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of violation hotspots at three zoom levels."""
    return build_heat_map(load_table(spark, data_dir, "truck_events"))


def violation_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute violation totals for every dashboard filter on date, route and event type."""
    return build_violation_cube(load_table(spark, data_dir, "truck_events"))


def violations_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violation rates by local weekday and hour."""
    return build_weekly_profile(load_table(spark, data_dir, "truck_events"))


def multi_truck_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared incidents: violations by two trucks within 200 metres and two minutes."""
    return find_nearby_violation_pairs(load_table(spark, data_dir, "truck_events"))
