"""Query tests with hand-computed expected results and rows on both sides of each rule's boundary."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from fleetlake import queries
from fleetlake.schemas import EVENTS_SCHEMA, TABLE_SCHEMAS
from tests.awkward import write_tables
from tests.rows import at, count_row_occurrences, make_driver, make_event

MINUTES_PER_DAY = 24 * 60
SECOND_IN_MINUTES = 1 / 60
TODAY = date(2024, 3, 20)
TOMORROW = date(2024, 3, 21)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and count row occurrences, optionally on selected columns."""

    def to_row_tuple(table_name, row):
        return (
            tuple(map(row.get, TABLE_SCHEMAS[table_name].names))
            if isinstance(row, dict)
            else row
        )

    def run_query(query, *columns, **tables):
        rows_by_table = {
            name: [to_row_tuple(name, row) for row in rows]
            for name, rows in tables.items()
        }
        return count_row_occurrences(
            query(spark, write_tables(tmp_path, **rows_by_table)), *columns
        )

    return run_query


def make_unsafe_event(minute=0, **overrides):
    return make_event(minute, **{"event_type": "Overspeed", **overrides})


def make_message(message_id, received_minute, event_minute, **overrides):
    fields = {
        **make_unsafe_event(**overrides),
        "event_ts": f"{at(event_minute):%Y-%m-%d %H:%M:%S}",
    }
    return (
        message_id,
        at(received_minute),
        None,
        ",".join(str(fields[name]) for name in EVENTS_SCHEMA.names),
    )


def test_utilization_counts_overnight_trip_as_two_days_and_ignores_clock_resets(run):
    clock_reset_event = make_event(event_ts=at(0).replace(year=2000), miles=0)
    columns = ("truck_id", "days_used", "trip_seconds", "trip_miles", "idle_share")
    actual = run(
        queries.truck_utilization,
        *columns,
        truck_events=[
            make_event(719),
            make_event(721),
            make_event(721),
            make_event(723, miles=0),
            clock_reset_event,
        ],
        trucks=[{"truck_id": 3}, {"truck_id": 4}],
    )
    assert actual == Counter([(3, 2, 240, 4, 0.5), (4, 0, 0, 0, None)])


def test_malformed_export_line_does_not_mark_truck_as_removed(run):
    lines = [
        ",".join(TABLE_SCHEMAS["trucks"].names),
        "1,100,diesel ,9,A,2020",
        "2,101,Diesel,9,,2020",
    ]
    lines += ["3,99,CNG,9,A,2020", "4,100,Diesel,9,A,2021", "7,1,CNG,9,B,2024"]
    # Synthetic malformed CSV lines.
    lines += ["5,100,Diesel", "1,x"]
    actual = run(
        queries.truck_register_changes,
        "truck_id",
        "change",
        trucks=[(truck_id, 100, "Diesel", 9, "A", 2020) for truck_id in range(1, 7)],
        truck_lines=[
            (line_number, "a.csv", line) for line_number, line in enumerate(lines)
        ],
    )
    expected_changes = "unchanged driven odometer_rollback respecified unreadable removed added".split()
    assert actual == Counter(enumerate(expected_changes, 1))


def test_clocks_ahead_or_over_a_year_behind_are_faulty(run):
    clock_offsets = [
        (1, 0),
        (1, -365 * MINUTES_PER_DAY),
        (2, 2),
        (2, 0),
        (3, -365 * MINUTES_PER_DAY - 1),
    ]
    messages = [
        make_message(i, 0, offset, truck_id=truck_id)
        for i, (truck_id, offset) in enumerate(clock_offsets)
    ]
    assert run(queries.truck_clock_faults, event_messages=messages) == Counter(
        [(2, 2, 1, 120, 0, at(0)), (3, 1, 0, None, 1, at(0))]
    )


def test_idle_periods_require_five_minutes_and_allow_thirty_minute_gaps(run):
    idle_minutes = [
        0,
        5,
        100,
        105 - SECOND_IN_MINUTES,
        200,
        230,
        260 + SECOND_IN_MINUTES,
        400,
        403,
        406,
    ]
    events = [
        *(make_event(minute, miles=0) for minute in idle_minutes),
        make_event(403),
        make_event(2, miles=None),
    ]
    assert run(queries.idle_spells, truck_events=events) == Counter(
        [(3, at(0), at(5), 300, 2), (3, at(200), at(230), 1800, 2)]
    )


def test_stints_ignore_time_gaps_and_break_ties_by_driver_id(run):
    events = [
        make_event(0),
        make_event(9000),
        make_event(9000),
        make_event(9001),
        make_event(9001, driver_id=2),
    ]
    assert run(queries.driver_truck_stints, truck_events=events) == Counter(
        [
            (3, 1, 7, at(0), at(9000), 2, None),
            (3, 2, 2, at(9001), at(9001), 1, 7),
            (3, 3, 7, at(9001), at(9001), 1, 2),
        ]
    )


def test_gps_jumps_must_exceed_both_distance_and_speed_thresholds(run):
    track = [
        (0, 40.0),
        (35, 41.0),
        (69, 42.0),
        (69 + SECOND_IN_MINUTES, 42.01),
        (70, math.nan),
    ]
    events = [make_event(minute, latitude=latitude) for minute, latitude in track]
    ((*truck_and_timestamps, miles, mph),) = run(queries.gps_jumps, truck_events=events)
    miles_per_degree = math.radians(1) * 3958.8
    assert truck_and_timestamps == [3, at(69), at(35)]
    assert (miles, mph) == pytest.approx((miles_per_degree, miles_per_degree * 60 / 34))


def test_logins_are_concurrent_within_two_minutes_across_midnight(run):
    events = [
        make_event(0),
        make_event(1),
        make_event(3 + SECOND_IN_MINUTES, truck_id=4),
        make_event(719),
        make_event(721, truck_id=4),
    ]
    assert run(queries.concurrent_driver_logins, truck_events=events) == Counter(
        [(7, TODAY, 4, 1, 1), (7, TOMORROW, 1, 1, 1)]
    )


def test_dashboard_grouping_levels_distinguish_null_routes_from_totals(run):
    events = [
        make_unsafe_event(),
        make_unsafe_event(),
        make_unsafe_event(route_name=None, driver_id=None),
        make_event(),
    ]
    columns = ("level", "route_name", "violation_count", "driver_count")
    expected = [(level, None, 2, 1) for level in (2, 3, 6, 7)]
    for level in (0, 1, 4, 5):
        expected += [(level, "Route 7", 1, 1), (level, None, 1, 0)]
    actual = run(queries.violation_dashboard_totals, *columns, truck_events=events)
    assert actual == Counter(expected)


def test_hotspot_cell_indices_round_down(run):
    events = [
        make_unsafe_event(longitude=-0.01),
        make_event(longitude=-0.1),
        make_unsafe_event(longitude=0.0, latitude=0.0),
    ]
    assert run(queries.violation_hotspots, truck_events=events) == Counter(
        [(1, 39, -1, 2, 1, 1), (8, 314, -1, 2, 1, 1), (64, 2512, -1, 1, 1, 1)]
    )


def test_rolling_rates_use_calendar_day_windows(run):
    events = [
        make_unsafe_event(),
        *(make_event(day * MINUTES_PER_DAY) for day in (6, 7, 13, 14)),
    ]
    columns = ("events_7d", "violations_7d", "previous_rate_7d")
    assert run(
        queries.rolling_violation_rate, *columns, truck_events=events
    ) == Counter([(1, 1, None), (2, 1, None), (2, 0, 1.0), (2, 0, 0.5), (2, 0, 0.0)])


def test_transitions_span_ten_minutes_at_most(run):
    timeline = [(0, "a"), (0, "B"), (10, "a"), (20, "c"), (30 + SECOND_IN_MINUTES, "a")]
    events = [
        make_event(minute, event_type=event_type) for minute, event_type in timeline
    ]
    assert run(queries.event_type_transitions, truck_events=events) == Counter(
        [("B", "a", 1, 1.0), ("a", "a", 1, 0.5), ("a", "c", 1, 0.5)]
    )


def test_noop_update_does_not_start_new_validity_period(run):
    name_updates = [(1, "Jo Doe"), (2, None), (2, "Al"), (3, "Jo Doe")]
    updates = [
        make_driver(1, name=name, updated_at=at(minute), run_date=TOMORROW)
        for minute, name in name_updates
    ]
    columns = ("name", "valid_from", "valid_to", "is_current")
    tables = {"drivers": [make_driver(1)], "driver_updates": updates}
    assert run(queries.driver_validity_periods, *columns, **tables) == {
        ("Jo Doe", at(0), at(2), False): 1,
        ("Al", at(2), at(3), False): 1,
        ("Jo Doe", at(3), None, True): 1,
    }


def test_duplicate_rows_cause_overpayment(run):
    drivers = [
        make_driver(1),
        make_driver(2),
        make_driver(2, certified="N", updated_at=at(1)),
        make_driver(3),
    ]
    timesheet = [(driver_id, 1, 10, 101) for driver_id in (1, 1, 2, 3, 4, 4)]
    assert run(
        queries.payroll_overpayment, drivers=drivers, timesheet=timesheet
    ) == Counter(
        [(1, 1, 500, 250, 250), (2, 1, Decimal("300.5"), Decimal("50.5"), 250)]
    )


def test_stream_lookup_applies_driver_updates_from_midnight_of_run_date(run):
    messages = [
        make_message(1, 720 - SECOND_IN_MINUTES, 0),
        make_message(2, 720, 0),
        make_message(3, 0, 0, driver_id=8),
    ]
    actual = run(
        queries.stream_lookup_refresh,
        "message_id",
        "name",
        drivers=[make_driver(7)],
        driver_updates=[make_driver(7, name="New", run_date=TOMORROW)],
        event_messages=messages,
    )
    assert actual == Counter([(1, "Jo Doe"), (2, "New"), (3, None)])


def test_unassigned_driving_proposes_nearest_logged_in_driver_within_one_day(run):
    assigned_events = [
        make_event(0, driver_id=9),
        make_event(0, driver_id=8),
        make_event(10, driver_id=2),
    ]
    minutes = [0, 5, 6, 10 + MINUTES_PER_DAY, 10 + MINUTES_PER_DAY + SECOND_IN_MINUTES]
    shared_login_events = [make_unsafe_event(minute, driver_id=1) for minute in minutes]
    events = [*assigned_events, *shared_login_events, make_event(5, driver_id=None)]
    columns = ("event_ts", "proposed_driver_id", "violation_count", "driven_miles")
    assert run(
        queries.unassigned_driving_review, *columns, truck_events=events
    ) == Counter(zip(map(at, minutes), [8, 8, 2, 2, None], [1] * 5, [2, 4, 2, 2, 2]))
