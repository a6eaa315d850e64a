"""Predicates, derived columns and aggregates for truck events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.clock import utc_date
from fleetlake.functions.columns import sum_if

# The only event type that is not a violation.
SAFE_TYPE = "Perfect Driving"


def is_violation() -> Column:
    """Return whether `event_type` is not exactly `SAFE_TYPE`, or null if the type is null."""
    return F.col("event_type") != SAFE_TYPE


def is_idle() -> Column:
    """Return whether the truck has not moved since its previous report."""
    return F.col("miles") == 0


def event_date() -> Column:
    """Return the UTC date of the event, aliased as `event_date`."""
    return utc_date("event_ts").alias("event_date")


def driven_miles() -> Column:
    """Sum the positive miles, defaulting to 0. Devices report faults as negative miles."""
    return sum_if(F.col("miles") > 0, "miles")


def event_counts() -> tuple[Column, Column]:
    """Return the `event_count` and `violation_count` aggregates."""
    return F.count("*").alias("event_count"), F.count_if(is_violation()).alias(
        "violation_count"
    )


def violation_rate() -> Column:
    """Return `violation_count` divided by `event_count`, or null if there are no events."""
    return F.try_divide("violation_count", "event_count")
