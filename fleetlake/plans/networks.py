"""Fleet graph analytics: driver pools, entity resolution, stop sites and travel times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import MINUTE, SECOND, elapsed, is_within
from fleetlake.functions.columns import sum_columns
from fleetlake.functions.events import is_idle
from fleetlake.functions.geo import (
    cell_coordinates,
    cell_id,
    grid_cell,
    has_valid_position,
    cell_neighbourhood,
)
from fleetlake.functions.masks import digits_only
from fleetlake.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups, Lag
from fleetlake.operators.paths import shortest_paths
from fleetlake.operators.selection import select_non_null, distinct_non_null
from fleetlake.sources.scratch import materialize
from fleetlake.sources.tables import load_table, load_tables

# Shorter values are placeholders or incomplete, so they cannot be used as match keys.
MIN_VALID_SSN = 1_000_000
MIN_PHONE_DIGITS = 10

# The shortest-path search runs in blocks of 64 by 64 cells, each with at most 32,768 edges.
_BLOCK_BITS = 6


def find_driver_pools(events: DataFrame) -> DataFrame:
    """Assign each driver to a pool: a connected component of drivers linked by shared trucks."""
    assignments = materialize(
        select_non_null(events, "driver_id", "truck_id").distinct(), "uses"
    )
    drivers = assignments.select(F.col("driver_id").alias("node")).distinct()
    pools = connected_components(
        drivers, build_edges_by_shared_key(assignments, "driver_id", ["truck_id"])
    )
    # All drivers of a truck are in the same pool, so count it once, under the lowest driver ID.
    trucks = assignments.groupBy("truck_id").agg(F.min("driver_id").alias("node"))
    truck_counts = (
        trucks.groupBy("node")
        .agg(F.count("*").alias("truck_count"))
        .join(pools, "node")
        .groupBy("component")
        .agg(*sum_columns("truck_count"))
    )
    return lookup_join(pools, truck_counts, ["component"]).select(
        F.col("node").alias("driver_id"),
        F.col("component").alias("pool_id"),
        F.col("node_count").alias("driver_count"),
        "truck_count",
    )


def resolve_driver_identities(drivers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Map each driver ID to a person ID by matching transitively on SSN, phone or email."""

    def extract_match_keys(
        df: DataFrame, key_type: str, value: Column, is_valid: Column
    ) -> DataFrame:
        return df.where(F.isnotnull("driver_id") & is_valid).select(
            "driver_id",
            F.lit(key_type).alias("kind"),
            value.cast("string").alias("value"),
        )

    ssn = F.col("ssn")
    phone = digits_only("phone")
    email = F.lower(F.trim("email"))
    match_keys = (
        extract_match_keys(drivers, "ssn", ssn, ssn >= MIN_VALID_SSN)
        .unionByName(
            extract_match_keys(
                contacts, "phone", phone, F.length(phone) >= MIN_PHONE_DIGITS
            )
        )
        .unionByName(extract_match_keys(contacts, "email", email, email.contains("@")))
        .distinct()
    )
    driver_ids = (
        select_non_null(drivers, "driver_id")
        .union(select_non_null(contacts, "driver_id"))
        .distinct()
    )
    edges = build_edges_by_shared_key(match_keys, "driver_id", ["kind", "value"])
    return connected_components(driver_ids.toDF("node"), edges).toDF(
        "driver_id", "person_id", "id_count"
    )


def find_stop_sites(
    events: DataFrame, cells_per_degree: int = 256, min_idle_count: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with mostly idle events into sites keyed by their lowest cell."""
    cell = cell_id(*grid_cell(cells_per_degree)).alias("node")
    idle_truck = F.when(is_idle(), F.col("truck_id")).alias("truck_id")
    cell_counts = (
        distinct_non_null(events.where(has_valid_position()), "miles")
        .groupBy(cell, idle_truck)
        .agg(
            F.count_if(is_idle()).alias("idle_count"),
            F.count_if(~is_idle()).alias("moving"),
        )
    )
    cell_counts = materialize(cell_counts, "cells")
    idle_count = F.col("idle_count")
    stop_cells = (
        cell_counts.groupBy("node")
        .agg(*sum_columns("idle_count", "moving"))
        .where((idle_count >= min_idle_count) & (idle_count > F.col("moving")))
        .select("node")
    )
    neighbours = stop_cells.select(
        "node", F.explode(cell_neighbourhood(F.col("node")))
    ).toDF("a", "b")
    sites = connected_components(stop_cells, neighbours.join(stop_cells.toDF("b"), "b"))
    site_y, site_x = cell_coordinates(F.col("component"))
    return (
        cell_counts.join(sites, "node")
        .groupBy(
            site_y.alias("site_y"),
            site_x.alias("site_x"),
            F.col("node_count").alias("cell_count"),
        )
        .agg(
            *sum_columns("idle_count"),
            F.count_distinct("truck_id").alias("truck_count"),
        )
    )


def _aggregate_cell_transitions(
    events: DataFrame, cells_per_degree: int, max_gap: timedelta
) -> DataFrame:
    """Count the `visits` to each `target` cell from each adjacent `source` cell.

    `cost` is the mean time in seconds from entering the source to entering the target. `source` is
    null unless the truck's previous event was in an adjacent cell and within `max_gap`.
    """
    geotagged = events.where(has_valid_position())
    points = select_non_null(
        geotagged.withColumn("cell", cell_id(*grid_cell(cells_per_degree))),
        "truck_id",
        "event_ts",
        "cell",
    )
    by_truck = OrderedGroups(points, ["truck_id"], ["event_ts", "cell"])
    cell = F.col("cell")
    prev_cell = F.col("before.cell")
    is_within_gap = is_within("before.event_ts", "event_ts", max_gap)
    is_same_visit = F.coalesce(is_within_gap & (prev_cell == cell), F.lit(False))
    cell_entries = by_truck.scan(
        points.distinct(), before=Lag("event_ts", "cell")
    ).where(~is_same_visit)
    is_transition = is_within_gap & F.array_contains(
        cell_neighbourhood(cell), prev_cell
    )
    total_seconds = F.sum(elapsed("last_entry.event_ts", "event_ts", SECOND))
    return (
        by_truck.scan(cell_entries, last_entry=Lag("event_ts"))
        .groupBy(F.when(is_transition, prev_cell).alias("source"), cell.alias("target"))
        .agg(
            F.count("*").alias("visits"),
            F.call_function("div", total_seconds, F.count("*")).alias("cost"),
        )
    )


def compute_travel_times(
    events: DataFrame, cells_per_degree: int = 4, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute the shortest travel time from the most visited grid cell to each reachable cell."""
    transitions = materialize(
        _aggregate_cell_transitions(events, cells_per_degree, max_gap), "arrivals"
    )
    visit_counts = transitions.groupBy(F.col("target").alias("node")).agg(
        *sum_columns("visits")
    )
    hub = visit_counts.orderBy(F.desc("visits"), "node").limit(1)

    def get_block_id(cell: Column) -> Column:
        return cell_id(
            *(F.shiftright(axis, _BLOCK_BITS) for axis in cell_coordinates(cell))
        )

    costs = shortest_paths(transitions.where(F.isnotnull("source")), hub, get_block_id)
    return costs.select(
        *cell_coordinates(F.col("node")), F.col("cost").alias("travel_seconds")
    )


def driver_truck_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pools of drivers who share trucks, directly or transitively."""
    return find_driver_pools(load_table(spark, data_dir, "truck_events"))


def duplicate_driver_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link driver IDs that belong to the same person, such as someone rehired under a new ID."""
    return resolve_driver_identities(
        *load_tables(spark, data_dir, "drivers", "driver_contacts")
    )


def stop_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect yards and regular stops from the locations of idle events."""
    return find_stop_sites(load_table(spark, data_dir, "truck_events"))


def fastest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest grid cell, based on observed driving."""
    return compute_travel_times(load_table(spark, data_dir, "truck_events"))
