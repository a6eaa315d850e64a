"""Tests for batch job outputs, with hand-computed cases for their business rules."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from fleetlake import queries
from fleetlake.plans import repair
from fleetlake.plans.quality import get_latest_events
from fleetlake.plans.timesheets import compute_payroll
from fleetlake.schemas import DRIVERS_SCHEMA, EVENTS_SCHEMA, TIMESHEET_SCHEMA
from fleetlake.sources.tables import load_tables
from tests.compare import assert_matches_spec
from tests.rows import at, count_row_occurrences, make_driver, make_event, frame


def get_file_mtimes(directory, pattern="**/part-*"):
    root = Path(directory.removeprefix("file:"))
    return {
        path.relative_to(root): path.stat().st_mtime_ns for path in root.glob(pattern)
    }


@pytest.mark.parametrize(
    ("query", "view", "spec"),
    [
        (queries.weekly_payroll, "weekly_payroll", "weekly_payroll"),
        (queries.driver_totals, "lifetime_totals", "lifetime_totals"),
    ],
)
def test_results_are_registered_as_sql_views(spark, awkward_dir, query, view, spec):
    query(spark, awkward_dir)
    assert_matches_spec(spark.sql(f"SELECT * FROM {view}"), spec, awkward_dir)


def test_backfill_is_append_only_and_idempotent(spark, lake, awkward_dir):
    events_df, messages_df = load_tables(
        spark, awkward_dir, "truck_events", "event_messages"
    )
    repair.create_event_store(lake, events_df)
    table_path = lake.table_path(repair.EVENT_STORE)
    mtimes_before = get_file_mtimes(table_path)
    backfilled_dates = count_row_occurrences(
        repair.backfill_events(lake, messages_df), "event_date"
    )
    mtimes_after = get_file_mtimes(table_path)
    assert mtimes_before.items() < mtimes_after.items()
    affected_partitions = {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert affected_partitions == {f"event_date={day}" for day in backfilled_dates}
    assert repair.backfill_events(lake, messages_df).isEmpty()
    assert get_file_mtimes(table_path) == mtimes_after


@pytest.mark.parametrize("fleet", ["fleet_dir", "awkward_dir", "empty_dir"])
def test_rebuilt_index_contains_each_document_once(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    documents_df = queries.violation_index_rebuild(spark, data_dir)
    assert_matches_spec(
        documents_df.drop("doc_id"), "daily_violation_documents", data_dir
    )
    assert all(
        doc_id and count == 1
        for doc_id, count in count_row_occurrences(documents_df, "doc_id").items()
    )


def test_pay_depends_on_certification_and_keeps_decimal_precision(spark):
    certified_flags = ["Y", "N", "y", None]
    drivers_df = frame(
        spark,
        DRIVERS_SCHEMA,
        [make_driver(i, certified=flag) for i, flag in enumerate(certified_flags)],
    )
    timesheet_df = frame(spark, TIMESHEET_SCHEMA, [(i, 1, 40, 2001) for i in range(5)])
    assert count_row_occurrences(compute_payroll(timesheet_df, drivers_df), "pay") == {
        Decimal(1000): 1,
        Decimal("1000.5"): 3,
    }
    subcent_payroll_df = compute_payroll(
        timesheet_df, drivers_df, per_mile=Decimal("0.575")
    )
    assert count_row_occurrences(subcent_payroll_df, "pay") == {
        Decimal(1000): 1,
        Decimal("1150.575"): 3,
    }


def test_latest_events_include_null_timestamps_last(spark):
    events = [
        make_event(event_ts=None),
        make_event(1),
        make_event(1),
        make_event(9, driver_id=None),
    ]
    latest_df = get_latest_events(frame(spark, EVENTS_SCHEMA, events), 3)
    assert count_row_occurrences(latest_df, "row_no", "event_ts") == Counter(
        [(1, at(1)), (2, None)]
    )
