"""Truck asset reports: register changes, utilization and device clock faults."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import DAY, SECOND, elapsed, utc_date, is_within
from fleetlake.functions.columns import sum_columns
from fleetlake.plans.curation import parse_truck_lines
from fleetlake.plans.movement import find_trips
from fleetlake.plans.vehicles import truck_records
from fleetlake.schemas import TRUCKS_SCHEMA
from fleetlake.sources.csv_files import conform_to_schema
from fleetlake.sources.messages import parse_messages
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table, load_tables

# A device clock that resets restarts in 1970 or 2000. No valid event predates this cutoff.
MIN_VALID_DATE = date(2001, 1, 1)


def compare_truck_snapshots(
    previous: DataFrame, current: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return each truck in either snapshot with both odometer readings and its most severe `change`.

    Trucks marked `odometer_rollback` or `respecified` (a different fuel, model or year) need review
    before the maintenance rule can be trusted. A null in either snapshot is not a difference.

    Args:
        rejected: The `truck_id` of each line dropped from the current export during cleansing. A
            truck with only rejected lines is marked `unreadable` rather than `removed`.
    """
    old, new = F.col("old"), F.col("new")
    spec_cols = ("product", "model", "model_year")

    def pack_records(snapshot: DataFrame, alias: str) -> DataFrame:
        record = F.struct("odometer", *spec_cols).alias(alias)
        return truck_records(snapshot).select("truck_id", record)

    def has_changed(field: str) -> Column:
        return F.lower(F.trim(old[field])) != F.lower(F.trim(new[field]))

    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull() & F.col("was_rejected"), "unreadable")
        .when(new.isNull(), "removed")
        .when(new.odometer < old.odometer, "odometer_rollback")
        .when(F.greatest(*map(has_changed, spec_cols)), "respecified")
        .when(new.odometer > old.odometer, "driven")
        .otherwise("unchanged")
    )
    rejected_ids = rejected.select(
        "truck_id", F.lit(True).alias("was_rejected")
    ).distinct()
    return (
        pack_records(previous, "old")
        .join(pack_records(current, "new"), "truck_id", "full")
        .join(rejected_ids, "truck_id", "left")
        .select(
            "truck_id",
            change.alias("change"),
            old.odometer.alias("old_odometer"),
            new.odometer.alias("new_odometer"),
        )
    )


def compute_utilization(events: DataFrame, trucks: DataFrame) -> DataFrame:
    """Compute trip count, days used, trip time, miles and idle share for each registered truck.

    `days_used` counts distinct UTC event dates, excluding those caused by a clock reset. Trucks
    without events get zero totals and a null `idle_share` and `last_seen`.
    """
    day = utc_date("event_ts")
    valid_events = events.where(day >= MIN_VALID_DATE)
    days_used = valid_events.groupBy("truck_id").agg(
        F.count_distinct(day).alias("days_used")
    )
    usage = (
        find_trips(events)
        .groupBy("truck_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(elapsed("trip_start", "trip_end", SECOND)).alias("trip_seconds"),
            *sum_columns("trip_miles"),
            (F.sum("idle_count") / F.sum("event_count")).alias("idle_share"),
            F.max("trip_end").alias("last_seen"),
        )
    )
    registered_ids = truck_records(trucks).select("truck_id")
    metric_cols = ["trip_count", "days_used", "trip_seconds", "trip_miles"]
    joined = registered_ids.join(usage, "truck_id", "left").join(
        days_used, "truck_id", "left"
    )
    return joined.fillna(0, metric_cols).select(
        "truck_id", *metric_cols, "idle_share", "last_seen"
    )


def detect_clock_faults(
    messages: DataFrame, reset_threshold: timedelta = 365 * DAY
) -> DataFrame:
    """Find trucks whose devices report invalid timestamps.

    An event time after the receipt time indicates a fast clock. An event time more than
    `reset_threshold` before receipt is treated as a clock reset rather than late-arriving data.
    """
    is_ahead = F.col("event_ts") > F.col("received_at")
    lead_seconds = elapsed("received_at", "event_ts", SECOND)
    is_reset = ~is_within("event_ts", "received_at", reset_threshold)
    return (
        parse_messages(messages)
        .where(F.isnotnull("event_ts"))
        .groupBy("truck_id")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_ahead).alias("ahead_count"),
            F.max(F.when(is_ahead, lead_seconds)).alias("lead_seconds"),
            F.count_if(is_reset).alias("reset_count"),
            F.max(F.when(is_ahead | is_reset, F.col("received_at"))).alias(
                "last_fault_at"
            ),
        )
        .where(F.isnotnull("last_fault_at"))
    )


def truck_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vehicle register with its later export, flagging odometer rollbacks."""
    previous, lines = load_tables(spark, data_dir, "trucks", "truck_lines")
    export = materialize(parse_truck_lines(lines).drop(*lines.columns), "export")
    is_valid = F.isnull("fault")
    current = conform_to_schema(export.where(is_valid), TRUCKS_SCHEMA)
    return compare_truck_snapshots(previous, current, export.where(~is_valid))


def truck_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report utilization for each registered truck to identify underused vehicles."""
    return compute_utilization(*load_tables(spark, data_dir, "truck_events", "trucks"))


def truck_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trucks with fast or reset clocks, which distort reports that rely on event order."""
    return detect_clock_faults(load_table(spark, data_dir, "event_messages"))
