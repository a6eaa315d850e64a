"""Tiered event storage: detail rows for recent dates and daily summaries for older ones.

Each rollup is one load of the summary table, identified by its cutoff: the earliest date retained
in the detail tier. Publishing the load advances the cutoff atomically, so every date is counted in
exactly one tier even if a run is interrupted.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import driven_miles, event_counts, event_date, is_idle
from fleetlake.operators.selection import distinct_non_null
from fleetlake.schemas import BIGINT, DATE, EVENTS_SCHEMA, build_schema
from fleetlake.sources.lake import Lake
from fleetlake.sources.load_tables import AppendTable, LoadStore
from fleetlake.sources.tables import load_table

EVENT_STORE = "event_store"
EVENT_SUMMARIES = "event_summaries"
RETENTION_DAYS = 14
WEEKLY_RUN_DATES = (date(2024, 3, 18), date(2024, 3, 25))

_KEY_SCHEMA = build_schema(event_date=DATE, driver_id=BIGINT, truck_id=BIGINT)
_METRIC_COLUMNS = ("event_count", "violation_count", "idle_count", "driven_miles")
_SUMMARY_SCHEMA = build_schema(*_KEY_SCHEMA, **dict.fromkeys(_METRIC_COLUMNS, BIGINT))


def create_event_store(lake: Lake, events: DataFrame) -> None:
    """Write deduplicated events with a non-null `driver_id`, partitioned by UTC date."""
    with_date = distinct_non_null(events, "driver_id").select("*", event_date())
    lake.write_table(with_date, EVENT_STORE, partition_by=["event_date"])


def is_unexpired(lake: Lake) -> Column:
    """Return a predicate matching rows whose `event_date` is null or still in the detail tier."""
    cutoff = LoadStore(lake.spark, lake.table_path(EVENT_SUMMARIES)).last()
    if not cutoff:
        return F.lit(True)
    return F.isnull("event_date") | (F.col("event_date") >= date.fromisoformat(cutoff))


def read_retained_events(lake: Lake) -> DataFrame:
    """Read the events that have not been rolled up into summaries."""
    events = lake.open_table(
        EVENT_STORE, build_schema(*EVENTS_SCHEMA, event_date=DATE), ["event_date"]
    )
    return events.where(is_unexpired(lake))


def aggregate_daily_metrics(events: DataFrame) -> DataFrame:
    """Aggregate event, violation and idle counts and miles driven by date, driver and truck."""
    return events.groupBy(*_KEY_SCHEMA.names).agg(
        *event_counts(),
        F.count_if(is_idle()).alias("idle_count"),
        driven_miles().alias("driven_miles"),
    )


def _get_summary_table(lake: Lake) -> AppendTable:
    return AppendTable(lake, EVENT_SUMMARIES, _SUMMARY_SCHEMA, delimited=False)


def expire_events(
    lake: Lake, run_date: date, keep_days: int = RETENTION_DAYS
) -> list[str]:
    """Replace events dated more than `keep_days` before `run_date` with daily summaries.

    Only newly expired partitions are read, and they are detached only after the summaries are
    published. The operation is idempotent, and a rerun completes an interrupted run.

    Returns:
        Expired partition directories left for the lake's owner to delete; see `Lake.discard`.
    """
    if keep_days < 0:
        raise ValueError(f"cannot keep {keep_days} days")
    summaries = _get_summary_table(lake)
    events = read_retained_events(lake)
    cutoff = run_date - timedelta(days=keep_days)
    if summaries.loads.is_due(str(cutoff)):
        summaries.stage(
            aggregate_daily_metrics(events.where(F.col("event_date") < cutoff)),
            str(cutoff),
        )
        summaries.publish(str(cutoff))
    published_cutoff = date.fromisoformat(summaries.loads.last())
    return lake.discard(
        lake.detach_dates(EVENT_STORE, "event_date", before=published_cutoff)
    )


def read_tiered_daily_metrics(lake: Lake) -> DataFrame:
    """Return daily metrics for all dates, labelled with their storage `tier`."""
    summary = _get_summary_table(lake).read().withColumn("tier", F.lit("summary"))
    detail = aggregate_daily_metrics(read_retained_events(lake)).withColumn(
        "tier", F.lit("detail")
    )
    return summary.unionByName(detail).select(
        *_KEY_SCHEMA.names, "tier", *_METRIC_COLUMNS
    )


def event_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's daily metrics after two weekly rollups with 14-day retention."""
    lake = Lake.temporary(spark)
    create_event_store(lake, load_table(spark, data_dir, "truck_events"))
    for run_date in WEEKLY_RUN_DATES:
        expire_events(lake, run_date)
    return read_tiered_daily_metrics(lake)
