"""Repair stored data: backfill events missing from the batch files and rebuild a lost index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import event_date, is_violation
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.selection import distinct_non_null, max_row_per_key
from fleetlake.plans.event_store import (
    EVENT_STORE,
    create_event_store,
    is_unexpired,
    read_retained_events,
)
from fleetlake.plans.quality import EVENT_KEY_COLUMNS
from fleetlake.plans.timesheets import lifetime_totals
from fleetlake.schemas import EVENTS_SCHEMA
from fleetlake.sources.documents import JsonIndexStore, document_id
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import parse_messages
from fleetlake.sources.scratch import materialize, new_scratch_path
from fleetlake.sources.tables import load_tables


def backfill_events(lake: Lake, messages: DataFrame) -> DataFrame:
    """Append timestamped queue events that are missing from the store, and return them.

    Messages are deduplicated by event key, keeping the highest message id. Only date partitions
    present in the messages are read, and existing files are never modified. Rolled-up dates are
    skipped, since an aggregate does not record which events it already includes.
    """
    timestamped = parse_messages(messages).where(F.isnotnull("event_ts"))
    latest = max_row_per_key(timestamped, EVENT_KEY_COLUMNS, ["message_id"])
    events_with_date = latest.select(*EVENTS_SCHEMA.names, event_date())
    candidates = materialize(events_with_date.where(is_unexpired(lake)), "offered")
    dates = [
        str(row.event_date)
        for row in candidates.select("event_date").distinct().collect()
    ]
    join_keys = list(EVENT_KEY_COLUMNS)
    stored_keys = (
        read_retained_events(lake)
        .where(F.col("event_date").isin(dates))
        .select(join_keys)
    )
    # This join order lets Spark broadcast a small backfill and avoids shuffling the store.
    matched_keys = stored_keys.join(candidates, join_keys, "left_semi")
    missing = materialize(
        candidates.join(matched_keys.distinct(), join_keys, "left_anti"), "missing"
    )
    lake.append_table(missing, EVENT_STORE, ["event_date"])
    return missing


def daily_violation_documents(events: DataFrame, timesheet: DataFrame) -> DataFrame:
    """Build one document per date, driver, truck and violation type for drivers with a timesheet."""
    key_columns = ["event_date", "driver_id", "truck_id", "event_type"]
    counts = (
        distinct_non_null(events.where(is_violation()), "driver_id", "event_ts")
        .groupBy(event_date(), *key_columns[1:])
        .agg(F.count("*").alias("event_count"))
    )
    return lookup_join(
        counts, lifetime_totals(timesheet.distinct()), ["driver_id"]
    ).select(
        document_id(key_columns).alias("doc_id"),
        *key_columns,
        "total_hours",
        "total_miles",
        "event_count"
    )


def late_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store with events delivered only by the live queue, and return per-date stats."""
    events, messages = load_tables(spark, data_dir, "truck_events", "event_messages")
    lake = Lake.temporary(spark)
    create_event_store(lake, events)
    inserted = backfill_events(lake, messages).select(
        "event_date", F.lit(True).alias("is_insert")
    )
    stored = lake.read_table(EVENT_STORE).select("event_date", "miles")
    rows_inserted = F.count("is_insert")
    rows_after = F.count_if(F.isnull("is_insert"))
    return (
        stored.unionByName(inserted, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            (rows_after - rows_inserted).alias("rows_before"),
            rows_inserted.alias("rows_inserted"),
            rows_after.alias("rows_after"),
            F.coalesce(F.sum("miles"), F.lit(0)).alias("miles_after"),
        )
    )


def violation_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the violation index as daily documents, publish it twice, and read it back."""
    events, timesheet = load_tables(spark, data_dir, "truck_events", "timesheet")
    documents = materialize(daily_violation_documents(events, timesheet), "documents")
    index_store = JsonIndexStore(new_scratch_path(spark, "indexes"))
    for _ in range(2):
        index_store.publish(documents, "daily", "rebuild")
    return index_store.read(spark, "daily", documents.schema)
