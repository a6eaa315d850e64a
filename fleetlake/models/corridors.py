"""Learn route corridors from historical truck positions and detect trips that deviate from them.

A route's corridor is the set of grid cells that enough of its trips passed through or next to. It
is updated as each trip ends, and each trip is evaluated against the corridor as of its start time.
A trip therefore never counts toward its own corridor, and later trips never change earlier results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import time_bucket
from fleetlake.functions.geo import (
    cell_id,
    grid_cell,
    has_valid_position,
    cell_neighbourhood,
)
from fleetlake.operators.ordered import OrderedGroups, RunningSum
from fleetlake.operators.selection import select_non_null
from fleetlake.operators.sessions import with_session_start
from fleetlake.operators.tasks import repartition_for_size
from fleetlake.plans.movement import TRIP_GAP
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table

# Cells are about two miles wide, the distance a truck covers between consecutive reports.
CELLS_PER_DEGREE = 32

# Trips can be partial, so a history with fewer trips than this may not cover the whole route.
_MIN_HISTORY_TRIPS = 10

# A visit counts toward its own cell and the eight adjacent cells.
_NEIGHBOURHOOD_CELLS = 9

_TRIP_KEY = ["truck_id", "route", "trip_start"]


def _aggregate_cell_visits(events: DataFrame) -> DataFrame:
    """Return one row per trip and `cell`, with its position count and first and last timestamps."""
    route = F.lower(F.trim(F.coalesce("route_name", F.lit(""))))
    with_cells = events.where(has_valid_position()).withColumns(
        {"route": route, "cell": cell_id(*grid_cell(CELLS_PER_DEGREE))}
    )
    positions = select_non_null(
        with_cells, "route", "cell", "truck_id", "event_ts", "latitude", "longitude"
    )
    num_events = events.count()
    bucketed = positions.withColumn("slot", time_bucket("event_ts", TRIP_GAP))
    reports = repartition_for_size(
        bucketed, ["truck_id", "slot"], num_events
    ).distinct()
    reports = reports.select("truck_id", "route", "cell", "event_ts")
    session_args = ("event_ts", "event_ts", TRIP_GAP, "trip_start")
    sessionized = with_session_start(
        reports, ["truck_id", "route"], *session_args, num_events
    )
    return (
        repartition_for_size(sessionized, [*_TRIP_KEY, "cell"], num_events)
        .groupBy(*_TRIP_KEY, "cell")
        .agg(
            F.count("*").alias("positions"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def _with_prior_count(
    df: DataFrame, history: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the count of `history` rows with matching keys and a `trip_end` before `trip_start`."""
    end_events = history.where(F.col("route") != "").select(
        *keys, (F.unix_micros("trip_end") + 1).alias("time"), F.lit(1).alias("ended")
    )
    timeline = df.withColumn("time", F.unix_micros("trip_start")).unionByName(
        end_events, allowMissingColumns=True
    )
    timeline = materialize(timeline, "timeline")
    running_aggs = {output_col: RunningSum(F.zeroifnull("ended"))}
    with_counts = OrderedGroups(timeline, keys, ["time"]).scan(timeline, **running_aggs)
    return with_counts.where(F.isnull("ended")).select(*df.columns, output_col)


def classify_trips(
    events: DataFrame, min_share: float = 0.15, detour_threshold: int = 3
) -> DataFrame:
    """Count each trip's positions outside the corridor and classify the trip in a `kind` column.

    Route names are trimmed and lowercased. A trip that stays inside the corridor is `on_route`.
    With at least `detour_threshold` positions outside it is a `detour`. With fewer it is a
    `stray_fix`, which suggests a GPS device error rather than driver behaviour. It is `no_corridor`
    if it has no route name, if no trip on its route ended before it started, or if it starts or
    ends outside a corridor built from too few trips.

    Args:
        min_share: Minimum fraction of prior trips that must have visited a cell or an adjacent
            one for the cell to be in the corridor.
    """
    visits = materialize(_aggregate_cell_visits(events), "visits")
    num_visits = visits.count()
    by_trip = repartition_for_size(visits, _TRIP_KEY, num_visits)
    trips = materialize(
        by_trip.groupBy(*_TRIP_KEY).agg(F.max("last_ts").alias("trip_end")), "ends"
    )
    trips = materialize(
        _with_prior_count(trips, trips, ["route"], "past_trips"), "trips"
    )
    neighbour_cell = F.explode(cell_neighbourhood(F.col("cell"))).alias("cell")
    covered_cells = (
        repartition_for_size(visits, _TRIP_KEY, num_visits * _NEIGHBOURHOOD_CELLS)
        .join(trips, _TRIP_KEY)
        .select(*_TRIP_KEY, "trip_end", neighbour_cell)
        .distinct()
    )
    visits = by_trip.join(trips, _TRIP_KEY)

    is_off_route = F.col("passed_by") < F.greatest(
        min_share * F.col("past_trips"), F.lit(1)
    )
    has_off_route_endpoint = F.expr(
        "first_off_ts = trip_start OR last_off_ts = trip_end"
    )
    kind = (
        F.when(
            has_off_route_endpoint & (F.col("past_trips") < _MIN_HISTORY_TRIPS),
            "no_corridor",
        )
        .when(F.col("off_count") >= detour_threshold, "detour")
        .when(F.col("off_count") > 0, "stray_fix")
        .otherwise("on_route")
    )
    return (
        _with_prior_count(visits, covered_cells, ["route", "cell"], "passed_by")
        .groupBy(*_TRIP_KEY, "trip_end", "past_trips")
        .agg(
            F.sum("positions").alias("position_count"),
            F.sum(F.when(is_off_route, F.col("positions")).otherwise(0)).alias(
                "off_count"
            ),
            F.min(F.when(is_off_route, F.col("first_ts"))).alias("first_off_ts"),
            F.max(F.when(is_off_route, F.col("last_ts"))).alias("last_off_ts"),
        )
        .withColumn("kind", kind)
    )


def route_corridor_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that deviate from their route's corridor or had no corridor yet."""
    return classify_trips(load_table(spark, data_dir, "truck_events")).where(
        "kind != 'on_route'"
    )
