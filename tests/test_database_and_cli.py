"""Tests for JDBC extracts and the CLI, using a Derby database embedded in the Spark JVM."""

import json
import os
import subprocess
import sys
import uuid
from collections import Counter
from datetime import date

import pytest

from fleetlake import queries
from fleetlake.cli import main
from fleetlake.plans.driver_feeds import LoadId, SourceTableFeed
from fleetlake.schemas import DRIVERS_SCHEMA, TIMESHEET_SCHEMA
from fleetlake.sources.jdbc import JdbcSource
from tests.compare import assert_matches_spec
from tests.rows import at, count_row_occurrences, make_driver, frame

VIOLATION_CSV_LINE = "1,1,Overspeed,-91.5,39.25,Route 7,2024-03-20 08:00:00,3\n"


@pytest.fixture
def database():
    return JdbcSource(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def write_jdbc_table(database, table, df):
    uppercase_df = df.toDF(*map(str.upper, df.columns)).coalesce(1)
    varchar_ddl = ", ".join(
        f"{name} VARCHAR(200)"
        for name, dtype in uppercase_df.dtypes
        if dtype == "string"
    )
    options = {"createTableColumnTypes": varchar_ddl} if varchar_ddl else {}
    uppercase_df.write.jdbc(database.url, table, "overwrite", options)


@pytest.mark.parametrize("bounds", [None, (10, 20)])
def test_partitioned_jdbc_read_returns_all_rows(spark, database, bounds):
    rows = [(driver_id, 1, 8, 100) for driver_id in (None, -5, 10, 15, 15, 20, 2**40)]
    write_jdbc_table(database, "timesheet", frame(spark, TIMESHEET_SCHEMA, rows))
    extract_df = database.read_table(spark, "timesheet", "driver_id", bounds)
    assert extract_df.rdd.getNumPartitions() == 3
    assert extract_df.columns == TIMESHEET_SCHEMA.names
    assert count_row_occurrences(extract_df) == Counter(rows)


def test_query_and_timestamp_filter_are_pushed_down(spark, database, capsys):
    rows = [
        make_driver(1),
        make_driver(2, updated_at=at(-800)),
        make_driver(3, certified="N"),
    ]
    write_jdbc_table(database, "drivers", frame(spark, DRIVERS_SCHEMA, rows))
    certified_df = database.read_query(
        spark, "SELECT * FROM drivers WHERE certified = 'Y'", "driver_id"
    )
    (load,) = SourceTableFeed(certified_df).loads(
        LoadId(date(2024, 3, 20)), date(2024, 3, 21)
    )
    load.rows.explain("formatted")
    assert "*GreaterThanOrEqual(UPDATED_AT" in capsys.readouterr().out
    assert count_row_occurrences(load.rows, "driver_id") == Counter([1])


def test_jdbc_source_repr_omits_credentials():
    # This is a dummy password.
    assert "sesame" not in repr(
        JdbcSource("jdbc:x?password=sesame", {"password": "sesame"})
    )


def test_two_nightly_loads_interleaved_with_live_job(
    spark, database, tmp_path, pytestconfig
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "events.csv").write_text(
        f"{VIOLATION_CSV_LINE}junk\n{VIOLATION_CSV_LINE}"
    )
    (tmp_path / "trucks.csv").write_text(
        "truckid,odometer,product,mpg\n1,200000,Gasoline,31\n"
    )
    (tmp_path / "jdbc.json").write_text(json.dumps({"url": database.url}))
    write_jdbc_table(
        database, "timesheet", frame(spark, TIMESHEET_SCHEMA, [(1, 12, 50, 10_001)])
    )
    lake_args = [f"--lake={tmp_path}/lake", "--database=two_nights"]
    file_args = [f"--{name}={tmp_path}/{name}.csv" for name in ("events", "trucks")]
    stream_args = [f"--root={tmp_path}/live", f"--payloads={tmp_path}/inbox", "--once"]

    unchanged_driver = make_driver(2, updated_at=at(-9000))
    updated_driver = make_driver(1, location="5, Elm St, Salem", updated_at=at(24 * 60))
    for run_date, rows in {
        "2024-03-21": [make_driver(1), unchanged_driver],
        "2024-03-22": [updated_driver, unchanged_driver],
    }.items():
        write_jdbc_table(database, "drivers", frame(spark, DRIVERS_SCHEMA, rows))
        main(
            [
                "nightly",
                *lake_args,
                *file_args,
                f"--jdbc={tmp_path}/jdbc.json",
                f"--run-date={run_date}",
            ],
            spark,
        )
        (tmp_path / "inbox" / f"{run_date}.txt").write_text(VIOLATION_CSV_LINE)
        main(["live", *lake_args, *stream_args], spark)

    versions = count_row_occurrences(
        spark.table("two_nights.driver_scd2"), "driver_id", "version"
    )
    assert versions == Counter([(1, 1), (2, 1), (1, 2)])
    risk = count_row_occurrences(
        spark.table("two_nights.driver_risk"), "driver_id", "ssn", "predict_maintenance"
    )
    assert risk == Counter([(1, "1234*****", "maintenance"), (2, "1234*****", None)])
    details = count_row_occurrences(
        spark.read.json(f"{tmp_path}/live/output/details/*"), "batch_id", "location"
    )
    assert details == Counter([(0, "1 Elm St"), (1, "5, Elm St, Salem")])

    second_run_df = spark.table("two_nights.load_ledger").where(
        "run_date = '2024-03-22'"
    )
    assert set(count_row_occurrences(second_run_df.drop("run_date"))) == {
        ("event_lines", "events.csv", 3, 1, 1, 1, None),
        ("truck_lines", "trucks.csv", 1, 0, 0, 1, None),
        ("timesheet", "all", 1, 0, 0, 1, None),
        ("driver_updates", "2024-03-22", 1, 0, 0, 1, 2),
    }
    assert count_row_occurrences(
        spark.table("two_nights.line_quarantine"), "line", "reason"
    ) == {("junk", "field_count"): 2}

    from_clause = "two_nights.driver_scd1 JOIN two_nights.driver_risk USING (driver_id)"
    command = [
        sys.executable,
        "-m",
        "fleetlake",
        "sql",
        *lake_args,
        f"SELECT location FROM {from_clause}",
    ]
    env = {**os.environ, "PYTHONPATH": str(pytestconfig.rootpath)}
    assert b"Salem" in subprocess.check_output(
        command, cwd=tmp_path, env=env, timeout=300
    )


def test_jdbc_payroll_overwrites_previous_run(spark, database, lake, tmp_path):
    (tmp_path / "jdbc.json").write_text(json.dumps({"url": database.url}))
    write_jdbc_table(
        database,
        "drivers",
        frame(spark, DRIVERS_SCHEMA, [make_driver(1), make_driver(2, certified="N")]),
    )
    for hours in (99, 10):
        rows = [(1, 1, hours, 0), (2, 1, 0, 7), (9, 1, 3, 4), (9, 2, 1, 1)]
        write_jdbc_table(database, "timesheet", frame(spark, TIMESHEET_SCHEMA, rows))
        lake_args = [f"--lake={lake.root}", f"--database={lake.database}"]
        main(["payroll", *lake_args, f"--jdbc={tmp_path}/jdbc.json"], spark)
    assert count_row_occurrences(spark.table("payroll"), "driver_id", "pay") == Counter(
        [(1, 250), (2, 3.5)]
    )
    assert count_row_occurrences(lake.read_table("payroll_weeks")) == Counter(
        [(1, 2, 2, 250, 3.5, 1, 3, 4), (2, 0, 0, 0, 0, 1, 1, 1)]
    )


@pytest.mark.parametrize("command", ["live", "profiles"])
def test_streaming_commands_fail_fast_before_first_nightly_load(
    spark, lake, tmp_path, command
):
    args = [
        f"--lake={lake.root}",
        f"--database={lake.database}",
        f"--payloads={tmp_path}",
    ]
    with pytest.raises(FileNotFoundError, match="driver_scd1"):
        main([command, *args, f"--root={tmp_path}/job", "--once"], spark)
    assert not (tmp_path / "job").exists()


def test_monitor_command_streams_from_payload_directory(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.txt").write_text(VIOLATION_CSV_LINE)
    path_args = [f"--root={tmp_path}/job", f"--payloads={tmp_path}/inbox"]
    main(["monitor", "positions", *path_args, "--once"], spark)
    assert "39.25" in capsys.readouterr().out


def test_query_command_writes_parquet_output(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "weekly_payroll",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/pay",
        ],
        spark,
    )
    assert_matches_spec(
        spark.read.parquet(f"{tmp_path}/pay"), "weekly_payroll", awkward_dir
    )


def test_list_command_prints_all_queries(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == queries.__all__
