"""Enrich violations with driver data. These functions work on both tables and micro-batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import is_violation
from fleetlake.functions.geo import geo_point
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.timesheets import lifetime_totals
from fleetlake.schemas import EVENTS_SCHEMA
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_tables

VIOLATION_KEYS = ("driver_id", "truck_id", "event_type")
PROFILE_COLUMNS = ("name", "location", "certified")
LIFETIME_TOTAL_COLUMNS = ("total_hours", "total_miles")


def filter_violations(events: DataFrame) -> DataFrame:
    """Return only the violation events."""
    return events.where(is_violation())


def get_offender_ids(violations: DataFrame) -> DataFrame:
    """Return the distinct driver ids in `violations`, a small subset of the fleet per micro-batch."""
    return violations.select("driver_id").distinct()


def filter_by_driver_ids(driver_ids: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter the lookup table to the given drivers."""
    return lookup_join(lookup, driver_ids, ["driver_id"], "left_semi")


def average_driven_miles() -> Column:
    """Return miles per event by integer division. Unlike `avg`, this counts events with null miles."""
    return F.call_function("div", F.col("current_miles"), F.col("event_count")).alias(
        "avg_driven"
    )


def count_violations(violations: DataFrame, totals: DataFrame) -> DataFrame:
    """Count violations per driver, truck and type for the drivers in a materialized totals table."""
    counts = violations.groupBy(*VIOLATION_KEYS).agg(F.count("*").alias("event_count"))
    return counts.join(totals, "driver_id").select(
        *VIOLATION_KEYS, *LIFETIME_TOTAL_COLUMNS, "event_count"
    )


def build_violation_details(
    violations: DataFrame, totals: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Aggregate violation counts and miles per driver profile, truck and type.

    Each violation counts once per matching driver row. Drivers missing from `drivers` keep their id
    and get a null profile; drivers without lifetime totals are excluded.
    """
    violation_stats = violations.groupBy(*VIOLATION_KEYS).agg(
        F.count("*").alias("events"), F.sum("miles").alias("miles")
    )
    profiles = drivers.groupBy("driver_id", *PROFILE_COLUMNS).count()
    driver_lookup = totals.join(profiles, "driver_id", "left")
    profile_row_count = F.coalesce("count", F.lit(1))
    return (
        lookup_join(violation_stats, driver_lookup, ["driver_id"])
        .select(
            "driver_id",
            *PROFILE_COLUMNS,
            "truck_id",
            "event_type",
            *LIFETIME_TOTAL_COLUMNS,
            (F.col("events") * profile_row_count).alias("event_count"),
            (F.col("miles") * profile_row_count).alias("current_miles"),
        )
        .select("*", average_driven_miles())
    )


def build_violation_locations(violations: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return distinct violations of known drivers with geo points, one row per violation and name."""
    names = drivers.select("driver_id", "name").distinct()
    return lookup_join(
        violations.select(*EVENTS_SCHEMA.names).distinct(), names, ["driver_id"]
    ).select(
        *VIOLATION_KEYS,
        "longitude",
        "latitude",
        geo_point().alias("geo_point"),
        F.col("name").alias("driver_name"),
        "route_name",
        "event_ts",
        "miles",
    )


def stored_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per driver, truck and type across all distinct stored events."""
    events, timesheet = load_tables(spark, data_dir, "truck_events", "timesheet")
    totals = materialize(lifetime_totals(timesheet.distinct()), "totals")
    return count_violations(filter_violations(events).distinct(), totals)
