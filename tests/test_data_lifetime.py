"""Tests for event retention rollups and erasure of former drivers. All PII is synthetic."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fleetlake.plans.erasure import INACTIVITY_CUTOFF, find_active_drivers
from fleetlake.plans.event_store import (
    EVENT_STORE,
    create_event_store,
    expire_events,
    read_tiered_daily_metrics,
)
from fleetlake.plans.repair import backfill_events
from fleetlake.schemas import (
    DRIVERS_SCHEMA,
    EVENTS_SCHEMA,
    MESSAGES_SCHEMA,
    TIMESHEET_SCHEMA,
)
from fleetlake.sources.lake import Lake
from fleetlake.sources.load_tables import LoadStore
from tests.rows import NOON, at, count_row_occurrences, make_driver, make_event, frame

DAYS = [date(2024, 3, day) for day in (20, 21, 22, 23)]
EXPECTED_TIERS_AFTER_ROLLUP = Counter(
    [
        (DAYS[0], "summary", 2),
        (DAYS[1], "summary", 1),
        (DAYS[2], "detail", 1),
        (None, "detail", 1),
    ]
)
SPECIAL_CHARS_ADDRESS = '5, Elm St, "Salem"\nrear door '
EXPECTED_HISTORY_AFTER_ERASURE = Counter(
    [
        (1, 1, None),
        (1, 2, None),
        (2, 1, SPECIAL_CHARS_ADDRESS),
        (2, 2, ""),
        (None, 1, "1 Elm St"),
    ]
)


@pytest.fixture
def given_lake(spark, tmp_path):
    return Lake(spark, tmp_path, tmp_path.name)


def get_part_file_mtimes(lake, table=""):
    table_dir = Path(lake.table_path(table).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in table_dir.rglob("part-*")}


def run_with_failure_at_step(owner, step, job):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, raise_interrupted)
        job()


def seed_event_store(lake):
    events = [
        make_event(0),
        make_event(1),
        make_event(1440),
        make_event(2880),
        make_event(event_ts=None),
    ]
    create_event_store(lake, frame(lake.spark, EVENTS_SCHEMA, events))


def get_event_counts_by_tier(lake):
    return count_row_occurrences(
        read_tiered_daily_metrics(lake), "event_date", "tier", "event_count"
    )


def test_rollup_summarizes_only_expired_partitions_and_is_idempotent(lake):
    seed_event_store(lake)
    mtimes_before = get_part_file_mtimes(lake, EVENT_STORE)
    for run_date in DAYS[2:]:
        assert expire_events(lake, run_date, keep_days=1) == []
    assert get_event_counts_by_tier(lake) == EXPECTED_TIERS_AFTER_ROLLUP
    retained_mtimes = get_part_file_mtimes(lake, EVENT_STORE)
    assert retained_mtimes.items() < mtimes_before.items()
    assert len({path.parent for path in retained_mtimes}) == 2

    mtimes_before_rerun = get_part_file_mtimes(lake)
    for run_date in DAYS[2:]:
        expire_events(lake, run_date, keep_days=1)
    assert get_part_file_mtimes(lake) == mtimes_before_rerun


@pytest.mark.parametrize(
    ("owner", "step"), [(LoadStore, "finish"), (Lake, "detach_dates")]
)
def test_interrupted_rollup_does_not_lose_or_duplicate_events(lake, owner, step):
    seed_event_store(lake)
    run_with_failure_at_step(
        owner, step, lambda: expire_events(lake, DAYS[2], keep_days=1)
    )
    assert sum(count for _, _, count in get_event_counts_by_tier(lake).elements()) == 5
    expire_events(lake, DAYS[3], keep_days=1)
    assert get_event_counts_by_tier(lake) == EXPECTED_TIERS_AFTER_ROLLUP
    assert lake.read_table(EVENT_STORE).count() == 2


def test_backfill_does_not_reinsert_expired_events(spark, lake):
    seed_event_store(lake)
    expire_events(lake, DAYS[3], keep_days=1)
    payloads = [f"7,3,Overspeed,-91.5,39.25,Route 7,{day} 12:00:00,2" for day in DAYS]
    messages = [(i, NOON, None, payload) for i, payload in enumerate(payloads)]
    inserted_df = backfill_events(lake, frame(spark, MESSAGES_SCHEMA, messages))
    assert count_row_occurrences(inserted_df, "event_date") == {DAYS[3]: 1}


def test_expired_partitions_under_user_supplied_root_are_detached_not_deleted(
    given_lake,
):
    seed_event_store(given_lake)
    mtimes_before = get_part_file_mtimes(given_lake, EVENT_STORE)
    detached_paths = expire_events(given_lake, DAYS[3], keep_days=1)
    assert detached_paths == [
        f"{given_lake.table_path(EVENT_STORE)}/event_date={day}" for day in DAYS[:2]
    ]
    assert get_part_file_mtimes(given_lake, EVENT_STORE) == mtimes_before
    assert (
        get_event_counts_by_tier(
            Lake(given_lake.spark, given_lake.root, "reopened_events")
        )
        == EXPECTED_TIERS_AFTER_ROLLUP
    )


def test_activity_window_includes_cutoff_timestamp_and_week(spark):
    before_cutoff = INACTIVITY_CUTOFF - timedelta(microseconds=1)
    timesheet = [(1, 9, 0, 0), (2, 8, 40, 900)]
    event_ts_by_driver = {
        3: INACTIVITY_CUTOFF,
        4: before_cutoff,
        5: None,
        None: INACTIVITY_CUTOFF,
    }
    events = [
        make_event(driver_id=driver_id, event_ts=ts)
        for driver_id, ts in event_ts_by_driver.items()
    ]
    driver_updates = [
        make_driver(6, updated_at=INACTIVITY_CUTOFF),
        make_driver(7, updated_at=before_cutoff),
    ]
    input_dfs = map(
        frame,
        [spark] * 3,
        (TIMESHEET_SCHEMA, EVENTS_SCHEMA, DRIVERS_SCHEMA),
        (timesheet, events, driver_updates),
    )
    assert count_row_occurrences(
        find_active_drivers(*input_dfs, INACTIVITY_CUTOFF)
    ) == Counter([1, 3, 6])


def find_files_with_erased_name(lake):
    def read_as_text(path):
        is_parquet = path.suffix == ".parquet"
        return (
            str(pq.ParquetFile(path).read().to_pylist())
            if is_parquet
            else path.read_text()
        )

    return [
        path for path in get_part_file_mtimes(lake) if "Leaver" in read_as_text(path)
    ]
