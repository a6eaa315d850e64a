"""Attribute events reported without a signed-in driver to the most likely driver."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import DAY, MICROSECOND, elapsed
from fleetlake.functions.columns import sum_if
from fleetlake.functions.events import is_violation
from fleetlake.operators.ordered import OrderedGroups, ReverseRunningMin, RunningMax
from fleetlake.operators.selection import distinct_non_null
from fleetlake.operators.tasks import repartition_for_size
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table

# Sentinel driver id that a truck reports when no driver is signed in.
SHARED_LOGIN_ID = 1


def infer_drivers(
    events: DataFrame,
    shared_login_id: int = SHARED_LOGIN_ID,
    tolerance: timedelta = DAY,
) -> DataFrame:
    """Return the violations, miles and likely driver of unassigned events per truck and timestamp.

    The likely driver is the one signed in to the same truck nearest in time, within `tolerance`.
    Ties are broken by earlier timestamp, then lowest id. With no match, the proposed driver is null.
    """
    is_unassigned = F.isnull("driver_id") | (F.col("driver_id") == shared_login_id)
    repartitioned = repartition_for_size(
        events, ["truck_id", "event_ts"], events.count()
    )
    aggregated = (
        distinct_non_null(repartitioned, "truck_id", "event_ts")
        .groupBy("truck_id", "event_ts")
        .agg(
            F.min(F.when(~is_unassigned, F.col("driver_id"))).alias("driver_id"),
            F.bool_or(is_unassigned).alias("needs_review"),
            F.count_if(is_unassigned & is_violation()).alias("violation_count"),
            sum_if(is_unassigned & (F.col("miles") > 0), "miles").alias("driven_miles"),
        )
    )
    aggregated = materialize(aggregated, "instants")
    assignment = F.when(F.isnotnull("driver_id"), F.struct("event_ts", "driver_id"))
    by_truck = OrderedGroups(aggregated, ["truck_id"], ["event_ts"])
    with_neighbors = by_truck.scan(
        aggregated, before=RunningMax(assignment), after=ReverseRunningMin(assignment)
    )

    def build_candidate(side: str) -> Column:
        gap_micros = F.abs(elapsed(f"{side}.event_ts", "event_ts")).alias("away")
        return F.when(
            gap_micros <= tolerance // MICROSECOND,
            F.struct(gap_micros, F.col(side).alias("row")),
        )

    nearest = F.least(build_candidate("before"), build_candidate("after"))["row"]
    return with_neighbors.where("needs_review").select(
        "truck_id",
        "event_ts",
        nearest.driver_id.alias("proposed_driver_id"),
        nearest.event_ts.alias("signed_ts"),
        "violation_count",
        "driven_miles",
    )


def unassigned_driving_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events without a signed-in driver, each with its most likely driver."""
    return infer_drivers(load_table(spark, data_dir, "truck_events"))
