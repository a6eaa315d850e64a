"""Tests for streaming job restarts, timing and sinks. The payloads are synthetic."""

import random
import subprocess
import sys
import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetlake import queries
from fleetlake.plans.timesheets import TOTALS_SCHEMA
from fleetlake.schemas import (
    DRIVERS_SCHEMA,
    EVENTS_SCHEMA,
    INT,
    MESSAGES_SCHEMA,
    build_schema,
)
from fleetlake.sources.messages import read_message_folder, read_payload_folder
from fleetlake.sources.tables import load_tables
from fleetlake.streaming import activity, alerts, boards, feed
from fleetlake.streaming.drill import FailingIndexStore
from fleetlake.streaming.live import (
    COUNTS,
    DETAILS_INDEX,
    LOCATIONS_INDEX,
    LiveViolationJob,
    Lookups,
)
from fleetlake.streaming.profiles import DriverMaskingJob
from fleetlake.streaming.relay import FileRelayJob, read_line_folder
from fleetlake.streaming.replay import Replay
from fleetlake.streaming.sinks import MergeOnReadTable, UpsertTable
from tests.compare import assert_matches_spec
from tests.rows import at, count_row_occurrences, make_driver, make_event, frame


def make_payload(minute=0, **overrides):
    fields = make_event(**{"event_type": "Overspeed", **overrides})
    fields["event_ts"] = f"{at(minute):%Y-%m-%d %H:%M:%S}"
    return ",".join(str(fields[name]) for name in EVENTS_SCHEMA.names)


def run_micro_batch(job, *messages):
    """Process a new micro-batch of (minute, payload) pairs and return the query's last progress."""
    input_dir = f"{job.root}/inbox"
    rows = [
        (message_id, at(minute), None, payload)
        for message_id, (minute, payload) in enumerate(messages)
    ]
    frame(job.spark, MESSAGES_SCHEMA, rows).write.parquet(input_dir, "append")
    query = job.start(read_message_folder(job.spark, input_dir), interval=None)
    query.awaitTermination()
    return query.lastProgress


def replay_with_crash_and_restart(replay, job_factory):
    """Delete the second batch's commit log entry after its output is written, then restart."""
    job = job_factory()
    with replay.running(job) as query:
        replay.deliver(query)
        replay.deliver(query)
    for filename in ("1", ".1.crc"):
        Path(job.checkpoint, "commits", filename).unlink()
    restarted_job = job_factory()
    replay.play(restarted_job)
    return restarted_job


@pytest.mark.parametrize(
    ("job_type", "spec"),
    [
        (feed.EventLogJob, "stream_parse_messages"),
        (feed.ViolationDeduplicationJob, "stream_distinct_violations"),
        (feed.FeedHealthJob, "stream_feed_health"),
        (boards.DriverScoreboardJob, "stream_driver_scoreboard"),
        (boards.TruckPositionJob, "stream_truck_positions"),
        (boards.RouteWindowJob, "stream_route_windows"),
        (alerts.ViolationBurstJob, "stream_violation_bursts"),
        (alerts.OverspeedFollowUpJob, "stream_overspeed_follow_ups"),
        (activity.DriverShifts, "stream_driver_shifts"),
        (activity.SilentTrucks, "stream_silent_trucks"),
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, job_type, spec):
    replay = Replay.of_messages(spark, awkward_dir)
    job = replay_with_crash_and_restart(replay, lambda: job_type(spark, str(tmp_path)))
    assert_matches_spec(job.result(), spec, awkward_dir)


@pytest.mark.parametrize(
    "job_type",
    [
        boards.RouteWindowJob,
        alerts.ViolationBurstJob,
        alerts.OverspeedFollowUpJob,
        activity.DriverShifts,
        activity.SilentTrucks,
    ],
)
def test_lagging_partitions_match_single_batch_result(spark, tmp_path, job_type):
    rng = random.Random(0)
    event_types = ["Overspeed", "Tailgating", "Perfect Driving"]
    minutes = [start + 2 * step for start in range(0, 1500, 130) for step in range(20)]
    messages = [
        (minute, make_payload(minute, event_type=rng.choice(event_types)))
        for minute in minutes
    ]
    messages += [
        (minute, make_payload(minute, truck_id=4)) for minute in range(0, 1500, 28)
    ]
    single_batch_job, lagging_job = (
        job_type(spark, str(tmp_path / name)) for name in ("whole", "lagging")
    )
    run_micro_batch(single_batch_job, *messages)
    batch_ids = [
        min((minute + rng.choice([0, 5, 200, 900])) // 400, 4) for minute, _ in messages
    ]
    for current_batch_id in range(5):
        run_micro_batch(
            lagging_job,
            *(
                message
                for message, batch_id in zip(messages, batch_ids)
                if batch_id == current_batch_id
            ),
        )
    assert (
        count_row_occurrences(lagging_job.result())
        == count_row_occurrences(single_batch_job.result())
        != {}
    )


def test_out_of_order_masked_upserts_recover_from_crash_and_omit_pii_columns(
    spark, awkward_dir, tmp_path
):
    drivers, updates = load_tables(spark, awkward_dir, "drivers", "driver_updates")
    DriverMaskingJob(spark, str(tmp_path)).seed(drivers)
    reverse_replay = Replay.in_order_of(updates, -F.unix_date("run_date"))
    job = replay_with_crash_and_restart(
        reverse_replay, lambda: DriverMaskingJob(spark, str(tmp_path))
    )
    assert_matches_spec(job.result(), "stream_masked_driver_upserts", awkward_dir)
    output_df = spark.read.parquet(
        job.output, recursiveFileLookup=True, mergeSchema=True
    )
    assert not {"ssn", "location"} & set(output_df.columns)


@pytest.mark.parametrize(
    "drill", [queries.stream_restart_recovery, queries.driver_load_restart]
)
def test_fault_injection_stops_the_job(spark, awkward_dir, caplog, drill):
    drill(spark, awkward_dir)
    assert "stopped" in caplog.text


@pytest.fixture
def live(spark, tmp_path):
    """Return a live job where driver 7 is in both lookups, 8 has no timesheet and 9 no profile."""
    lookups = Lookups(
        drivers=lambda: frame(spark, DRIVERS_SCHEMA, [make_driver(7), make_driver(8)]),
        totals=lambda: frame(spark, TOTALS_SCHEMA, [(7, 40, 2000), (9, 1, 1)]),
    )
    return LiveViolationJob(spark, str(tmp_path), lookups)


def test_live_job_writes_expected_documents(live):
    payloads = [
        make_payload(miles=3),
        make_payload(miles=3) + ",extra",
        make_payload(miles=5),
        make_payload(miles="x"),
    ]
    payloads += [
        make_payload(driver_id=8),
        make_payload(driver_id=9),
        make_payload(longitude="abc"),
        "7,3",
        None,
    ]
    run_micro_batch(live, *enumerate(payloads))
    assert count_row_occurrences(
        live.merged(COUNTS), "driver_id", "total_hours", "event_count"
    ) == Counter([(7, 40, 4), (9, 1, 1)])
    assert count_row_occurrences(
        live.merged(DETAILS_INDEX), "driver_id", "name", "current_miles", "avg_driven"
    ) == Counter([(7, "Jo Doe", 11, 2), (9, None, 2, 2)])
    assert count_row_occurrences(
        live.merged(LOCATIONS_INDEX), "driver_id", "geo_point"
    ) == Counter([(7, "39.25,-91.5"), (8, "39.25,-91.5")])
    locations_df = live.spark.read.json(f"{live.output}/locations/*")
    assert "miles" not in locations_df.columns
    assert list(count_row_occurrences(locations_df, "doc_id").values()) == [1] * 4


def test_live_job_writes_counts_per_batch_and_skips_batches_without_violations(live):
    run_micro_batch(
        live, (0, make_payload(event_type="Perfect Driving")), (0, "heartbeat")
    )
    assert not Path(live.output).exists()
    run_micro_batch(live, (1, make_payload()), (1, make_payload()))
    run_micro_batch(live, (2, make_payload()))
    live.start(
        read_message_folder(live.spark, f"{live.root}/inbox"), None
    ).awaitTermination()
    counts_df = live.spark.read.json(f"{live.output}/counts/*")
    assert count_row_occurrences(counts_df, "batch_id", "event_count") == Counter(
        [(1, 2), (2, 1)]
    )


def test_batch_failing_between_index_writes_is_applied_exactly_once(live):
    run_micro_batch(live, (0, make_payload()))
    first_batch_files = sorted(Path(live.output).rglob("part-*"))
    live.target = FailingIndexStore(live.target)
    live.target.unreachable = DETAILS_INDEX.name
    with pytest.raises(StreamingQueryException, match="unreachable"):
        run_micro_batch(live, (1, make_payload()))

    def get_event_counts():
        return [
            live.merged(index).first().event_count for index in (COUNTS, DETAILS_INDEX)
        ]

    assert get_event_counts() == [2, 1]
    live.target.unreachable = None
    run_micro_batch(live, (2, make_payload()))
    assert get_event_counts() == [3, 3]
    assert all(path.exists() for path in first_batch_files)


def test_silent_truck_is_reported_before_its_next_message(spark, tmp_path):
    job = activity.SilentTrucks(spark, str(tmp_path))
    run_micro_batch(
        job,
        (0, make_payload()),
        (0, make_payload(truck_id=4, miles=0)),
        (30, "heartbeat"),
    )
    assert job.result().isEmpty()
    run_micro_batch(job, (32, "heartbeat"))
    assert count_row_occurrences(job.result()) == Counter([(3, at(0), None)])
    assert count_row_occurrences(job.alerts()) == Counter([(3, at(0))])
    run_micro_batch(job, (90, make_payload()))
    assert count_row_occurrences(job.result()) == Counter([(3, at(0), at(90))])


def test_late_message_merges_two_shifts(spark, tmp_path):
    job = activity.DriverShifts(spark, str(tmp_path))
    run_micro_batch(
        job, (0, make_payload(0)), (240, make_payload(240)), (850, make_payload(850))
    )
    assert count_row_occurrences(
        job.result(), "message_count", "over_limit"
    ) == Counter([(2, False), (1, False)])
    run_micro_batch(job, (851, make_payload(840)))
    assert count_row_occurrences(job.result()) == Counter(
        [(7, at(0), at(850), 4, True)]
    )


def test_another_application_can_read_open_sessions(spark, tmp_path, pytestconfig):
    run_micro_batch(
        activity.DriverShifts(spark, f"{tmp_path}/shifts"),
        (0, make_payload(0)),
        (5, make_payload(5)),
    )
    run_micro_batch(
        activity.SilentTrucks(spark, f"{tmp_path}/silences"),
        (0, make_payload()),
        (30.5, "heartbeat"),
    )
    script = f"""
        from fleetlake.session import build_session
        from fleetlake.streaming.activity import DriverShifts, SilentTrucks

        spark = build_session("reader")
        print(DriverShifts(spark, "{tmp_path}/shifts").result().first().message_count)
        print(SilentTrucks(spark, "{tmp_path}/silences").result().first().truck_id)
    """
    command = [sys.executable, "-c", textwrap.dedent(script)]
    stdout = subprocess.check_output(command, cwd=pytestconfig.rootpath, timeout=300)
    assert stdout.split() == [b"2", b"3"]


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    progress = run_micro_batch(
        feed.ViolationDeduplicationJob(spark, str(tmp_path)), (0, make_payload())
    )
    assert any(
        name.startswith("rocksdb") for name in progress.stateOperators[0].customMetrics
    )


def test_follow_up_is_written_once_while_its_window_is_open(spark, tmp_path):
    job = alerts.OverspeedFollowUpJob(spark, str(tmp_path))
    run_micro_batch(
        job, (0, make_payload(0)), (1, make_payload(1, event_type="Tailgating"))
    )
    run_micro_batch(job, (2, make_payload(2, event_type="Phone use")))
    assert spark.read.parquet(job.output, recursiveFileLookup=True).count() == 2


def test_live_job_loads_each_lookup_once_per_batch(live):
    load_counts = Counter()
    original_lookups = live.lookups

    def make_counting_loader(name):
        return lambda: load_counts.update([name]) or getattr(original_lookups, name)()

    live.lookups = Lookups(
        make_counting_loader("drivers"), make_counting_loader("totals")
    )
    run_micro_batch(live, (0, make_payload()))
    assert load_counts == {"drivers": 1, "totals": 1}


def test_relayed_files_are_delivered_downstream_exactly_once(spark, tmp_path):
    (tmp_path / "files").mkdir()
    relay = FileRelayJob(spark, f"{tmp_path}/relay")
    file_contents = [
        '07,3,Overspeed,-91.50,39.25,"A, B",2024-03-20T06:00:00.750-06:00,',
        "7,3,na,1,1,A,,2\njunk\n7,3,x,1,1,,,2\n7,3,x,1,1,,,2",
    ]
    for i, text in enumerate(file_contents):
        (tmp_path / "files" / f"{i}.csv").write_text(text)
        relayed_df = relay.work_off(read_line_folder(spark, f"{tmp_path}/files"))
    normalized_payload = "07,3,Overspeed,-91.50,39.25,A  B,2024-03-20 12:00:00,na"
    assert count_row_occurrences(relayed_df) == {
        normalized_payload: 1,
        "7,3,x,1,1,,,2": 2,
    }
    message_stream = read_payload_folder(spark, relay.output)
    events = feed.EventLogJob(spark, f"{tmp_path}/log").work_off(message_stream)
    assert count_row_occurrences(events, "driver_id", "event_ts", "miles") == {
        (7, at(0), None): 1,
        (7, None, 2): 2,
    }


def test_late_message_completes_burst_and_expired_state_is_evicted(spark, tmp_path):
    job = alerts.ViolationBurstJob(spark, str(tmp_path))
    run_micro_batch(
        job,
        (9, make_payload(9)),
        (15, make_payload(15)),
        (65, make_payload(125, truck_id=4)),
    )
    assert job.result().isEmpty()
    run_micro_batch(job, (65, make_payload(5)))
    assert count_row_occurrences(job.result()) == Counter([(7, 3, at(15), 3)])
    progress = run_micro_batch(job, (5000, make_payload(5000)))
    assert progress.stateOperators[0].numRowsTotal == 2


def test_invalid_messages_are_quarantined_unchanged(spark, tmp_path):
    job = feed.FeedHealthJob(spark, str(tmp_path))
    run_micro_batch(job, (0, " 7,3,,"), (1, None), (2, make_payload()))
    expected = [(0, at(0), None, " 7,3,,"), (1, at(1), None, None)]
    assert count_row_occurrences(job.quarantine.read()) == Counter(expected)


def test_compaction_bounds_upsert_table_size_and_handles_replayed_batches(
    spark, tmp_path
):
    schema = build_schema(key=INT, value=INT)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    table.upsert(frame(spark, schema, [(1, 0), (2, 0)]), 0)
    for batch_id in [1, 1, 2, 2, 3, 4, 5, 6]:
        table.upsert(frame(spark, schema, [(1, -batch_id)]), batch_id)
        assert count_row_occurrences(table.read()) == Counter([(1, -batch_id), (2, 0)])
    # Two snapshots of two rows each, plus batches from the current and previous compaction cycles.
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2 * 2 + 3
    )


def test_compaction_preserves_reader_snapshots_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    schema = build_schema(day=INT, value=INT)

    def open_table():
        return MergeOnReadTable(
            spark, str(tmp_path), schema, lambda df: df, F.col("day"), 1
        )

    def list_inactive_partition_files():
        return sorted(tmp_path.glob("merged/*/part=1/part-*"))

    table = open_table()
    for batch_id, day in enumerate([1, 2]):
        table.add(frame(spark, schema, [(day, batch_id)]), batch_id)
    inactive_files = list_inactive_partition_files()
    previous_run_files = sorted(tmp_path.rglob("part-*"))
    table = open_table()
    for batch_id in range(2, 6):
        snapshot_df = open_table().read()
        table.add(frame(spark, schema, [(2, batch_id)]), batch_id)
        assert count_row_occurrences(snapshot_df, "value") == Counter(range(batch_id))
    assert inactive_files and list_inactive_partition_files() == inactive_files
    assert all(path.exists() for path in previous_run_files)
    assert count_row_occurrences(table.read(parts=[1])) == Counter([(1, 0)])
