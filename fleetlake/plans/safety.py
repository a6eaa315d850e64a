"""Driver safety reports: violation counts, rates and contributing factors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import MINUTE, iso_week, is_within
from fleetlake.functions.columns import sum_columns
from fleetlake.functions.events import (
    driven_miles,
    event_counts,
    event_date,
    is_violation,
    violation_rate,
)
from fleetlake.operators.ordered import OrderedGroups, Lag, rank_descending
from fleetlake.operators.selection import (
    select_non_null,
    distinct_non_null,
    top_n_per_key,
    max_row_per_key,
)
from fleetlake.plans.timesheets import compute_weekly_totals
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table, load_tables


def score_drivers(events: DataFrame) -> DataFrame:
    """Compute each driver's violations per 1,000 miles, most frequent violation and rank by rate."""
    counts_by_type = (
        distinct_non_null(events, "driver_id")
        .groupBy("driver_id", "event_type")
        .agg(*event_counts(), driven_miles().alias("driven_miles"))
    )
    frequency_sort_key = F.when(
        is_violation(), F.struct(-F.col("violation_count"), "event_type")
    )
    rate = F.try_divide(1000 * F.sum("violation_count"), F.sum("driven_miles"))
    scores = counts_by_type.groupBy("driver_id").agg(
        *sum_columns("event_count", "violation_count", "driven_miles"),
        rate.alias("per_1000_miles"),
        F.min(frequency_sort_key).event_type.alias("top_violation"),
    )
    return rank_descending(materialize(scores, "scores"), "per_1000_miles", "risk_rank")


def find_top_route_offenders(events: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` drivers by violations per route, with their share of the route total."""
    counts = (
        distinct_non_null(events.where(is_violation()), "driver_id", "route_name")
        .groupBy("route_name", "driver_id")
        .agg(F.count("*").alias("violation_count"))
    )
    route_totals = counts.groupBy("route_name").agg(
        F.sum("violation_count").alias("route_total")
    )
    order_by = [F.desc("violation_count"), "driver_id"]
    top_offenders = top_n_per_key(counts, ["route_name"], order_by, n)
    share = F.col("violation_count") / F.col("route_total")
    return top_offenders.join(route_totals, "route_name").select(
        "route_name",
        "place",
        "driver_id",
        "violation_count",
        share.alias("route_share"),
    )


def compute_rates_by_certification(events: DataFrame, drivers: DataFrame) -> DataFrame:
    """Compute violation rates by certification and wage plan, using each driver's latest record."""
    order_by = ["updated_at", "certified", "wage_plan"]
    profiles = max_row_per_key(
        drivers.select("driver_id", *order_by), ["driver_id"], order_by
    )
    return (
        distinct_non_null(events, "driver_id")
        .groupBy("driver_id")
        .agg(*event_counts())
        .join(profiles, "driver_id", "left")
        .groupBy("certified", "wage_plan")
        .agg(
            F.count("*").alias("driver_count"),
            *sum_columns("event_count", "violation_count"),
        )
        .withColumn("violation_rate", violation_rate())
    )


def compute_rolling_rates(events: DataFrame) -> DataFrame:
    """Compute the current and previous rolling 7-day violation rates per driver and active day."""
    daily_counts = (
        distinct_non_null(events, "driver_id", "event_ts")
        .groupBy("driver_id", event_date())
        .agg(*event_counts())
    )
    # Each window partition has one row per day, regardless of the driver's event volume.
    driver_window = Window.partitionBy("driver_id").orderBy("day")

    def rolling_sum(column: str, offset_days: int) -> Column:
        return F.sum(column).over(
            driver_window.rangeBetween(-offset_days - 6, -offset_days)
        )

    return daily_counts.withColumn("day", F.unix_date("event_date")).select(
        "driver_id",
        "event_date",
        rolling_sum("event_count", 0).alias("events_7d"),
        rolling_sum("violation_count", 0).alias("violations_7d"),
        (rolling_sum("violation_count", 0) / rolling_sum("event_count", 0)).alias(
            "rate_7d"
        ),
        (rolling_sum("violation_count", 7) / rolling_sum("event_count", 7)).alias(
            "previous_rate_7d"
        ),
    )


def count_event_type_transitions(
    events: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count type transitions between consecutive events of a driver and truck within `max_gap`."""
    valid_events = select_non_null(
        events, "driver_id", "truck_id", "event_ts", "event_type"
    )
    with_previous = OrderedGroups(
        valid_events, ["driver_id", "truck_id"], ["event_ts", "event_type"]
    ).scan(valid_events.distinct(), before=Lag("event_ts", "event_type"))
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_type"))
    return (
        with_previous.where(is_within("before.event_ts", "event_ts", max_gap))
        .withColumns(
            {"from_type": F.col("before.event_type"), "to_type": F.col("event_type")}
        )
        .groupBy("from_type", "to_type")
        .agg(F.count("*").alias("transition_count"))
        .withColumn("probability", F.col("transition_count") / outgoing_total)
    )


def compute_rates_by_hours(
    events: DataFrame, timesheet: DataFrame, band_width: int = 10, top_band: int = 80
) -> DataFrame:
    """Compute the violation rate per band of weekly hours, for weeks with both events and hours."""
    clamped_hours = F.least(F.greatest("hours_logged", F.lit(0)), F.lit(top_band)).cast(
        "int"
    )
    return (
        distinct_non_null(events, "driver_id", "event_ts")
        .groupBy("driver_id", iso_week("event_ts").alias("week"))
        .agg(*event_counts())
        .join(compute_weekly_totals(timesheet.distinct()), ["driver_id", "week"])
        .groupBy((clamped_hours - clamped_hours % band_width).alias("hours_band"))
        .agg(
            F.count("*").alias("driver_weeks"),
            *sum_columns("event_count", "violation_count"),
        )
        .withColumn("violation_rate", violation_rate())
    )


def driver_safety_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all drivers by violations per 1,000 miles."""
    return score_drivers(load_table(spark, data_dir, "truck_events"))


def top_offenders_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three drivers with the most violations on each route."""
    return find_top_route_offenders(load_table(spark, data_dir, "truck_events"))


def certification_safety_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare violation rates of certified and uncertified drivers under each wage plan."""
    return compute_rates_by_certification(
        *load_tables(spark, data_dir, "truck_events", "drivers")
    )


def rolling_violation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's 7-day violation rate with the prior week to spot worsening trends."""
    return compute_rolling_rates(load_table(spark, data_dir, "truck_events"))


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition counts and probabilities between driving event types."""
    return count_event_type_transitions(load_table(spark, data_dir, "truck_events"))


def violations_by_hours_worked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violation rates by the hours a driver logged in the same week."""
    return compute_rates_by_hours(
        *load_tables(spark, data_dir, "truck_events", "timesheet")
    )
