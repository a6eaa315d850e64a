"""Run a batch job, a streaming job, a single query, or SQL over the lake."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.plans.catalog import open_catalog
from fleetlake.plans.dimensions import CurrentDrivers
from fleetlake.plans.driver_feeds import SourceTableFeed
from fleetlake.plans.ledger import LEDGER
from fleetlake.plans.nightly import NightlySources, measure_outputs, run_nightly
from fleetlake.plans.payroll_run import run_payroll
from fleetlake.plans.resync import resync_drivers
from fleetlake.queries import QUERIES
from fleetlake.schemas import DRIVERS_SCHEMA, TIMESHEET_SCHEMA
from fleetlake.session import build_session
from fleetlake.sources.documents import ElasticsearchIndexStore
from fleetlake.sources.jdbc import JdbcSource
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import (
    read_message_folder,
    read_payload_folder,
    read_topics,
)
from fleetlake.sources.scratch import cleanup_scratch
from fleetlake.streaming.activity import DriverShifts, SilentTrucks
from fleetlake.streaming.alerts import OverspeedFollowUpJob, ViolationBurstJob
from fleetlake.streaming.boards import (
    DriverScoreboardJob,
    RouteWindowJob,
    TruckPositionJob,
)
from fleetlake.streaming.feed import (
    ViolationDeduplicationJob,
    EventLogJob,
    FeedHealthJob,
)
from fleetlake.streaming.job import BATCH_INTERVAL, StreamJob
from fleetlake.streaming.live import LiveViolationJob, Lookups
from fleetlake.streaming.profiles import ViolationEnrichmentJob
from fleetlake.streaming.relay import FileRelayJob, read_line_folder

# Streaming jobs whose only input is the message queue.
MONITORS = {
    "events": EventLogJob,
    "distinct-violations": ViolationDeduplicationJob,
    "feed-health": FeedHealthJob,
    "scoreboard": DriverScoreboardJob,
    "positions": TruckPositionJob,
    "route-windows": RouteWindowJob,
    "bursts": ViolationBurstJob,
    "follow-ups": OverspeedFollowUpJob,
    "shifts": DriverShifts,
    "silent-trucks": SilentTrucks,
}


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    open_catalog(spark, args.lake, args.database)
    spark.sql(args.statement).show(truncate=40)


def _read_source_table(
    spark: SparkSession, args: argparse.Namespace, schema: StructType
) -> DataFrame:
    table = args.driver_table if schema is DRIVERS_SCHEMA else args.timesheet_table
    return (
        JdbcSource(**args.jdbc)
        .read_table(spark, table, args.split_by)
        .toDF(*schema.names)
    )


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = NightlySources(
        event_files=args.events,
        truck_files=args.trucks,
        timesheet=_read_source_table(spark, args, TIMESHEET_SCHEMA),
        drivers=SourceTableFeed(_read_source_table(spark, args, DRIVERS_SCHEMA)),
    )
    lake = Lake(spark, args.lake, args.database)
    try:
        outputs = run_nightly(sources, lake, args.run_date, mask_ssn=not args.clear_ssn)
    finally:
        # Intermediate copies of driver rows are not masked, so they must not outlive the run.
        cleanup_scratch(spark)
    measure_outputs(outputs).show()
    ledger_df = lake.read_table(LEDGER)
    ledger_df.where(ledger_df.run_date == args.run_date).groupBy("source").sum().show()


def _run_payroll(spark: SparkSession, args: argparse.Namespace) -> None:
    timesheet, drivers = (
        _read_source_table(spark, args, schema)
        for schema in (TIMESHEET_SCHEMA, DRIVERS_SCHEMA)
    )
    run_payroll(Lake(spark, args.lake, args.database), timesheet, drivers).orderBy(
        "week"
    ).show(53)


def _run_resync(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake, args.database)
    CurrentDrivers(lake).table.require_loaded()
    resync_drivers(lake, _read_source_table(spark, args, DRIVERS_SCHEMA)).groupBy(
        "finding"
    ).count().show()


def _run_stream(job: StreamJob, stream_df: DataFrame, args: argparse.Namespace) -> None:
    job.start(
        stream_df, None if args.once else timedelta(seconds=args.interval)
    ).awaitTermination()
    job.result().show(truncate=40)


def _run_relay(spark: SparkSession, args: argparse.Namespace) -> None:
    _run_stream(
        FileRelayJob(spark, args.root), read_line_folder(spark, args.events), args
    )


def _consume_messages(job: StreamJob, args: argparse.Namespace) -> None:
    if args.kafka:
        messages = read_topics(job.spark, **args.kafka)
    elif args.messages:
        messages = read_message_folder(job.spark, args.messages)
    else:
        messages = read_payload_folder(job.spark, args.payloads)
    _run_stream(job, messages, args)


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    lookups = Lookups.in_lake(Lake(spark, args.lake, args.database))
    index_store = (
        ElasticsearchIndexStore(**args.elasticsearch) if args.elasticsearch else None
    )
    _consume_messages(LiveViolationJob(spark, args.root, lookups, index_store), args)


def _run_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    current_drivers = CurrentDrivers(Lake(spark, args.lake, args.database))
    _consume_messages(
        ViolationEnrichmentJob(
            spark, args.root, current_drivers.table.require_loaded()
        ),
        args,
    )


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    _consume_messages(MONITORS[args.name](spark, args.root), args)


def _build_lake_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--lake", required=True, help="root folder of the raw and curated zones"
    )
    options.add_argument(
        "--database", default="fleet", help="catalog database of its tables"
    )
    options.add_argument(
        "--metastore", help="URI of a Hive metastore that also lists the tables"
    )
    return options


def _build_source_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False, parents=[_build_lake_options()])
    options.add_argument(
        "--jdbc", required=True, type=_load_json_file, help="JSON file with the url"
    )
    options.add_argument("--timesheet-table", default="timesheet")
    options.add_argument("--driver-table", default="drivers")
    options.add_argument(
        "--split-by", default="driver_id", help="their driver id column"
    )
    return options


def _build_job_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--root", required=True, help="folder for the checkpoint and output"
    )
    seconds = BATCH_INTERVAL.total_seconds()
    options.add_argument(
        "--interval", type=float, default=seconds, help="seconds between batches"
    )
    options.add_argument(
        "--once", action="store_true", help="work off the backlog, then stop"
    )
    return options


def _build_stream_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False, parents=[_build_job_options()])
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", type=_load_json_file, help="JSON file with servers and topics"
    )
    source.add_argument(
        "--messages", help="folder that receives Parquet files of messages"
    )
    source.add_argument(
        "--payloads", help="folder that receives text files of payloads"
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    lake_options = _build_lake_options()
    source_options = _build_source_options()
    stream_options = _build_stream_options()

    commands.add_parser("list", help="name and describe all queries")

    query = commands.add_parser(
        "query", help="run one query over a folder of input tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; otherwise a few rows are shown"
    )
    query.set_defaults(run=_run_query)

    sql = commands.add_parser(
        "sql", parents=[lake_options], help="run SQL over the nightly job's tables"
    )
    sql.add_argument("statement")
    sql.set_defaults(run=_run_sql)

    nightly = commands.add_parser(
        "nightly", parents=[source_options], help="run the nightly load"
    )
    nightly.add_argument("--events", required=True, help="path of the event CSV files")
    nightly.add_argument(
        "--trucks", required=True, help="path of the register's CSV files"
    )
    nightly.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    nightly.add_argument(
        "--clear-ssn", action="store_true", help="leave the risk report unmasked"
    )
    nightly.set_defaults(run=_run_nightly)

    payroll = commands.add_parser(
        "payroll", parents=[source_options], help="publish the weekly pay"
    )
    payroll.set_defaults(run=_run_payroll)

    resync = commands.add_parser(
        "resync", parents=[source_options], help="repair the current drivers"
    )
    resync.set_defaults(run=_run_resync)

    relay = commands.add_parser(
        "relay", parents=[_build_job_options()], help="send files as messages"
    )
    relay.add_argument(
        "--events", required=True, help="folder that receives event CSV files"
    )
    relay.set_defaults(run=_run_relay)

    live = commands.add_parser(
        "live", parents=[lake_options, stream_options], help="publish violation indexes"
    )
    live.add_argument(
        "--elasticsearch", type=_load_json_file, help="JSON file with the nodes"
    )
    live.set_defaults(run=_run_live)

    profiles = commands.add_parser(
        "profiles",
        parents=[lake_options, stream_options],
        help="record violations with their driver's profile",
    )
    profiles.set_defaults(run=_run_profiles)

    monitor = commands.add_parser(
        "monitor", parents=[stream_options], help="run another streaming job"
    )
    monitor.add_argument("name", choices=MONITORS)
    monitor.set_defaults(run=_run_monitor)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if one is needed and none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    spark_conf = {}
    if uri := getattr(args, "metastore", None):
        spark_conf["spark.sql.catalogImplementation"] = "hive"
        spark_conf["spark.hadoop.hive.metastore.uris"] = uri
    args.run(spark or build_session(f"fleetlake {args.command}", spark_conf), args)
