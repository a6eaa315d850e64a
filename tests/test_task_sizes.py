"""Tests that larger inputs are split into more tasks of bounded size without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlake.models.corridors import classify_trips
from fleetlake.operators.ordered import OrderedGroups, Lag, RunningSum
from fleetlake.plans.unassigned import infer_drivers
from fleetlake.schemas import EVENTS_SCHEMA
from fleetlake.session import using_settings
from fleetlake.sources import scratch
from tests.rows import at, count_row_occurrences, make_event, frame

ROWS_PER_TASK = 200
SMALL_TASK_CONF = {"spark.fleetlake.rowsPerTask": str(ROWS_PER_TASK)}


def get_max_partition_row_count(df):
    return max(count_row_occurrences(df.select(F.spark_partition_id())).values())


@pytest.fixture
def stored_tasks(monkeypatch):
    """Record the maximum number of rows written by a single task for each intermediate result."""
    max_row_counts = []
    original_snapshot = scratch.snapshot

    def snapshot_and_measure(df, path):
        snapshot_df = original_snapshot(df, path)
        max_row_counts.append(
            max(count_row_occurrences(snapshot_df.select(F.input_file_name())).values())
        )
        return snapshot_df

    monkeypatch.setattr(scratch, "snapshot", snapshot_and_measure)
    return max_row_counts


@pytest.mark.parametrize("key", ["id div 4", "if(id % 3 = 0, null, id div 4)"])
def test_scans_keep_partition_sizes_bounded(spark, key):
    df = spark.range(6000).selectExpr(f"{key} AS key", "id")

    def run_scans():
        groups = OrderedGroups(df, ["key"], ["id"])
        lagged_df = groups.scan(df, before=Lag("id"))
        return groups.scan(lagged_df, total=RunningSum(F.col("id")))

    expected = count_row_occurrences(run_scans(), "id", "before.id", "total")
    with using_settings(spark, SMALL_TASK_CONF):
        actual_df = run_scans()
    assert count_row_occurrences(actual_df, "id", "before.id", "total") == expected
    assert (
        get_max_partition_row_count(actual_df.where("total >= 0")) <= 3 * ROWS_PER_TASK
    )


def test_classify_trips_keeps_partition_sizes_bounded(spark, stored_tasks):
    def make_position_event(truck_id, step):
        lat = 40.3 if truck_id % 25 == 24 and 5 <= step < 9 else 40.0
        coordinates = {"latitude": lat, "longitude": -96 + step * 0.03}
        return make_event(
            60 * (truck_id // 2) + 2 * step, truck_id=truck_id, **coordinates
        )

    rows = [
        make_position_event(truck_id, step)
        for truck_id in range(100)
        for step in range(12)
    ]
    events = frame(spark, EVENTS_SCHEMA, rows * 2)
    with using_settings(spark, SMALL_TASK_CONF):
        trips = classify_trips(events)
    assert max(stored_tasks) <= 3 * ROWS_PER_TASK
    assert count_row_occurrences(trips, "kind") == {
        "no_corridor": 2,
        "detour": 4,
        "on_route": 94,
    }
    assert count_row_occurrences(trips) == count_row_occurrences(classify_trips(events))


def test_infer_drivers_keeps_partition_sizes_bounded_for_single_truck(
    spark, stored_tasks
):
    minutes = range(0, 4000, 2)
    assigned_events = [make_event(minute, driver_id=minute + 2) for minute in minutes]
    unassigned_events = [
        make_event(minute + 1, driver_id=driver_id)
        for minute in minutes
        for driver_id in (1, 1, None)
    ]
    with using_settings(spark, SMALL_TASK_CONF):
        inferred_df = infer_drivers(
            frame(spark, EVENTS_SCHEMA, assigned_events + unassigned_events)
        )
    assert max(stored_tasks) <= 3 * ROWS_PER_TASK
    assert (
        get_max_partition_row_count(inferred_df.where("signed_ts IS NOT NULL"))
        <= 3 * ROWS_PER_TASK
    )
    assert count_row_occurrences(inferred_df) == Counter(
        (3, at(minute + 1), minute + 2, at(minute), 0, 4) for minute in minutes
    )
