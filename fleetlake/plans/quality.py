"""Data quality checks on incoming data: row counts, invalid records and unmatched keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import MINUTE, SECOND, time_bucket, truncate
from fleetlake.functions.columns import all_not_null, sum_if, sum_columns
from fleetlake.functions.events import event_date
from fleetlake.functions.geo import has_valid_position
from fleetlake.operators.selection import select_non_null
from fleetlake.plans.curation import EVENT_DIALECT, cleanse_events, stored_event_files
from fleetlake.plans.driver_feeds import get_nightly_deltas
from fleetlake.schemas import EVENTS_SCHEMA
from fleetlake.sources.csv_files import parse_lines, read_raw_csv
from fleetlake.sources.messages import parse_messages
from fleetlake.sources.tables import load_table, load_tables

# Natural key: rows with equal values in these columns describe the same event.
EVENT_KEY_COLUMNS = ("driver_id", "truck_id", "event_ts")


def count_rows_by_stage(**stages: DataFrame) -> DataFrame:
    """Return one row per keyword argument, with the `stage` name and its `row_count`."""
    counts = (
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, counts)


def get_latest_events(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the latest `n` distinct events with a driver id, numbered in deterministic order.

    These all fall within the latest `n` non-empty minute buckets, so only those are searched.
    """
    events = events.where(F.isnotnull("driver_id"))
    minutes = select_non_null(events, "event_ts").select(
        time_bucket("event_ts", MINUTE).alias("minute")
    )
    latest_minutes = minutes.distinct().orderBy(F.desc("minute")).take(n)
    if len(latest_minutes) == n:
        cutoff_ts = F.timestamp_seconds(
            F.lit(latest_minutes[-1].minute * (MINUTE // SECOND))
        )
        events = events.where(F.col("event_ts") >= cutoff_ts)
    sort_key = F.struct(F.isnull("event_ts"), -F.unix_micros("event_ts")).alias("age")
    other_columns = [name for name in EVENTS_SCHEMA.names if name != "event_ts"]
    latest_events = (
        events.distinct().orderBy(F.desc("event_ts"), *other_columns).limit(n)
    )
    sorted_events = F.sort_array(
        F.collect_list(F.struct(sort_key, *other_columns, "event_ts"))
    )
    return (
        latest_events.agg(sorted_events.alias("events"))
        .select(F.posexplode("events").alias("place", "event"))
        .select(
            (F.col("place") + 1).alias("row_no"),
            *(f"event.{name}" for name in EVENTS_SCHEMA.names),
        )
    )


def reconcile_events(file_events: DataFrame, queue_events: DataFrame) -> DataFrame:
    """Count events found in both sources or only one per UTC date, matching to the second."""

    def tag_source(events: DataFrame, in_file: bool) -> DataFrame:
        return select_non_null(events, *EVENT_KEY_COLUMNS).withColumns(
            {"event_ts": truncate("event_ts", SECOND), "in_file": F.lit(in_file)}
        )

    in_file = F.col("in_file")
    in_queue = F.col("in_queue")
    return (
        tag_source(file_events, True)
        .unionByName(tag_source(queue_events, False))
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(F.bool_or(in_file).alias("in_file"), F.bool_or(~in_file).alias("in_queue"))
        .groupBy(event_date())
        .agg(
            F.count_if(in_file & in_queue).alias("in_both"),
            F.count_if(~in_queue).alias("file_only"),
            F.count_if(~in_file).alias("stream_only"),
        )
    )


def find_orphan_keys(
    events: DataFrame, drivers: DataFrame, trucks: DataFrame, timesheet: DataFrame
) -> DataFrame:
    """Return foreign keys missing from their referenced table, with a row count for each."""
    checks = {
        "event_driver": (events, "driver_id", drivers),
        "event_truck": (events, "truck_id", trucks),
        "event_timesheet": (events, "driver_id", timesheet),
        "timesheet_driver": (timesheet, "driver_id", drivers),
    }
    orphan_counts = (
        child_df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .join(parent_df.select(key).distinct(), key, "left_anti")
        .select(
            F.lit(name).alias("check_name"), F.col(key).alias("missing_id"), "row_count"
        )
        for name, (child_df, key, parent_df) in checks.items()
    )
    return reduce(DataFrame.unionByName, orphan_counts)


def compute_event_quality_metrics(events: DataFrame) -> DataFrame:
    """Count duplicates, rows with each defect and event keys with conflicting rows per UTC date."""
    defects = {
        "no_driver": F.isnull("driver_id"),
        "no_truck": F.isnull("truck_id"),
        "no_type": F.isnull("event_type") | (F.col("event_type") == ""),
        "bad_position": ~has_valid_position(),
        "bad_miles": F.isnull("miles") | (F.col("miles") < 0),
    }
    counts_by_key = (
        events.groupBy(*EVENTS_SCHEMA.names)
        .agg(F.count("*").alias("row_count"))
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("variants"),
            *sum_columns("row_count"),
            *(
                sum_if(condition, "row_count").alias(name)
                for name, condition in defects.items()
            ),
        )
    )
    has_conflict = (F.col("variants") > 1) & all_not_null(*EVENT_KEY_COLUMNS)
    return counts_by_key.groupBy(event_date()).agg(
        *sum_columns("row_count"),
        F.sum(F.col("row_count") - F.col("variants")).alias("repeated_rows"),
        *sum_columns(*defects),
        F.count_if(has_conflict).alias("conflicting_instants"),
    )


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw, cleansed, history and delta stages of a load."""
    event_files = stored_event_files(spark, data_dir)
    drivers, updates = load_tables(spark, data_dir, "drivers", "driver_updates")
    return count_rows_by_stage(
        raw_events=read_raw_csv(spark, event_files, EVENTS_SCHEMA),
        cleansed_events=cleanse_events(spark, event_files),
        driver_history=drivers,
        driver_delta=get_nightly_deltas(updates),
    )


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the 20 latest curated events."""
    return get_latest_events(load_table(spark, data_dir, "truck_events"))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of events found in the nightly files, the live queue, or both."""
    lines, messages = load_tables(spark, data_dir, "event_lines", "event_messages")
    file_events = parse_lines(lines, EVENTS_SCHEMA, EVENT_DIALECT).where(
        F.isnull("fault")
    )
    return reconcile_events(file_events, parse_messages(messages))


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report driver and truck ids that payroll and live enrichment drop as unmatched."""
    return find_orphan_keys(
        *load_tables(spark, data_dir, "truck_events", "drivers", "trucks", "timesheet")
    )


def daily_event_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of duplicate, incomplete, conflicting and out-of-range stored events."""
    return compute_event_quality_metrics(load_table(spark, data_dir, "truck_events"))
