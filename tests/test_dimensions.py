from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from fleetlake.plans.driver_feeds import (
    DriverLoad,
    LoadId,
    SourceTableFeed,
    land_extracts,
)
from fleetlake.schemas import DRIVERS_SCHEMA
from tests.rows import at, count_row_occurrences, make_driver, frame

DAYS = [date(2024, 3, day) for day in (20, 21, 22, 23)]

# Synthetic test addresses.
OLD = "1 Elm St"
NEW = '5, Elm St, "Salem"\nrear door '


@pytest.fixture
def loads(spark):
    """Return a full load, a delta (address change and new driver), its replay, and an empty load."""
    changes = [
        make_driver(1, location=NEW, updated_at=at(60)),
        make_driver(3),
        make_driver(None),
    ]
    nightly_batches = [[make_driver(1), make_driver(2)], changes, changes, []]
    return [
        DriverLoad(
            LoadId(day, is_full=day == DAYS[0]), frame(spark, DRIVERS_SCHEMA, rows)
        )
        for day, rows in zip(DAYS, nightly_batches)
    ]


def test_lookback_window_includes_lower_bound_and_covers_missed_runs(spark):
    midnight = at(12 * 60)
    timestamps = [midnight - timedelta(microseconds=1), midnight, at(10**6), None]
    rows = [
        make_driver(driver_id, updated_at=ts) for driver_id, ts in enumerate(timestamps)
    ]
    source = SourceTableFeed(frame(spark, DRIVERS_SCHEMA, rows))

    def extract_driver_ids(last_load_id):
        return [
            count_row_occurrences(load.rows, "driver_id")
            for load in source.loads(last_load_id, DAYS[2])
        ]

    assert extract_driver_ids(None) == [Counter([0, 1, 2, 3])]
    assert extract_driver_ids(LoadId(DAYS[1])) == [Counter([1, 2])]
    assert extract_driver_ids(LoadId(DAYS[0])) == [Counter([0, 1, 2])]
    assert extract_driver_ids(LoadId(DAYS[2])) == []


def test_rerun_reuses_extract_from_first_attempt(spark, lake):
    for name in ("first", "second"):
        source = SourceTableFeed(
            frame(spark, DRIVERS_SCHEMA, [make_driver(1, name=name)])
        )
        (load,) = land_extracts(lake, source, DAYS[0])
        assert count_row_occurrences(load.rows, "name") == Counter(["first"])
    assert land_extracts(lake, source, DAYS[0], applied=str(load.load_id)) == []
