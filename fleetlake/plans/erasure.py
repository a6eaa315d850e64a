"""Erase inactive drivers' PII from the driver tables and their history.

Erasure is copy-on-write: a table switches to a redacted copy before its old directories are
discarded. Both steps are derived from the lake's state, so a rerun completes an interrupted run.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join
from fleetlake.plans.dimensions import DriverVersions, GovernedDrivers, run_loads
from fleetlake.plans.driver_feeds import ChangeLogFeed, LoadId
from fleetlake.schemas import TABLE_SCHEMAS
from fleetlake.sources.lake import Lake
from fleetlake.sources.load_tables import AppendTable, SnapshotTable
from fleetlake.sources.scratch import materialize, temporary_scratch
from fleetlake.sources.tables import load_tables

PII_COLUMNS = (
    "name",
    "ssn",
    "location",
    "ssn_masked",
    "location_hash",
    "email",
    "phone",
    "age",
)
DRIVER_TABLES = ("driver_scd1", "driver_scd1_masked", "driver_scd2", "contacts")
INACTIVITY_CUTOFF = datetime(2024, 2, 26, tzinfo=UTC)


def get_contacts_table(lake: Lake) -> SnapshotTable:
    """Return the `contacts` table of driver email addresses, phone numbers and ages."""
    return SnapshotTable(lake, "contacts", TABLE_SCHEMAS["driver_contacts"])


def find_active_drivers(
    timesheet: DataFrame, events: DataFrame, driver_records: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each `driver_id` with logged work, an event or a record update at or after `cutoff`.

    Timesheet weeks have no year, so the timesheet must cover only the cutoff's ISO year.
    """
    activity_dfs = (
        timesheet.where(F.col("week") >= cutoff.astimezone(UTC).isocalendar().week),
        events.where(F.col("event_ts") >= cutoff),
        driver_records.where(F.col("updated_at") >= cutoff),
    )
    return (
        reduce(DataFrame.union, (df.select("driver_id") for df in activity_dfs))
        .dropna()
        .distinct()
    )


def _with_inactive_flag(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    flags = (
        active_ids.select("driver_id").distinct().withColumn("inactive", F.lit(False))
    )
    flagged = lookup_join(df, flags, ["driver_id"], "left")
    return flagged.withColumn(
        "inactive", F.coalesce("inactive", F.isnotnull("driver_id"))
    )


def _count_pii_values(df: DataFrame) -> Column:
    return sum(
        F.isnotnull(name).cast("int") for name in df.columns if name in PII_COLUMNS
    )


def _find_inactive_pii_rows(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Return the rows that still contain PII for an inactive driver."""
    return _with_inactive_flag(df.where(_count_pii_values(df) > 0), active_ids).where(
        "inactive"
    )


def _nullify_inactive_pii(df: DataFrame, active_ids: DataFrame) -> DataFrame:
    pii_columns = (name for name in df.columns if name in PII_COLUMNS)
    redacted_columns = {
        name: F.when(~F.col("inactive"), F.col(name)) for name in pii_columns
    }
    return (
        _with_inactive_flag(df, active_ids)
        .withColumns(redacted_columns)
        .select(*df.columns)
    )


def _erase_dimension(table: SnapshotTable, active_ids: DataFrame) -> None:
    if not _find_inactive_pii_rows(table.read(), active_ids).isEmpty():
        repair_id = str(LoadId.parse(table.loads.last()).next_repair())
        table.stage(_nullify_inactive_pii(table.read(), active_ids), repair_id)
        table.publish(repair_id)


def _erase_history(table: AppendTable, active_ids: DataFrame) -> None:
    df = table.read_with_load_ids()
    load_ids = [
        row.load_id
        for row in _find_inactive_pii_rows(df, active_ids)
        .select("load_id")
        .distinct()
        .collect()
    ]
    if load_ids:
        table.revise(
            _nullify_inactive_pii(df.where(F.col("load_id").isin(load_ids)), active_ids)
        )


def erase_inactive_pii(lake: Lake, active_ids: DataFrame) -> list[str]:
    """Set the `PII_COLUMNS` to null for every driver not in `active_ids`.

    No rows are deleted. Other columns and rows with a null ID are unchanged. Only tables and
    history loads with PII to erase are rewritten; the raw zone and reports are not modified. Do not
    run this concurrently with a driver load, as it would discard the load's uncommitted files.

    Returns:
        Obsolete directories left for the lake's owner to delete; see `Lake.discard`.
        The erasure is not complete until they are deleted.
    """
    current = GovernedDrivers(lake)
    history = DriverVersions(lake).table
    contacts = get_contacts_table(lake)
    # Order matters: a masked copy ahead of its dimension would skip the dimension's next repair.
    _erase_dimension(current.table, active_ids)
    _erase_dimension(current.masked, active_ids)
    _erase_history(history, active_ids)
    if not _find_inactive_pii_rows(contacts.read(), active_ids).isEmpty():
        contacts.replace(_nullify_inactive_pii(contacts.read(), active_ids))
    tables = (current.table, current.masked, history, contacts)
    return lake.discard(path for table in tables for path in table.unused_folders())


def audit_pii(lake: Lake, active_ids: DataFrame) -> DataFrame:
    """Count rows and non-null PII values per driver in each of the `DRIVER_TABLES`."""

    def count_pii_per_row(table_name: str) -> DataFrame:
        df = lake.read_table(table_name)
        pii_count = _count_pii_values(df).alias("values")
        return df.select(F.lit(table_name).alias("table_name"), "driver_id", pii_count)

    counts = (
        reduce(DataFrame.union, map(count_pii_per_row, DRIVER_TABLES))
        .groupBy("table_name", "driver_id")
        .agg(F.count("*").alias("row_count"), F.sum("values").alias("personal_values"))
    )
    return _with_inactive_flag(counts, active_ids).select(
        "table_name", "driver_id", "inactive", "row_count", "personal_values"
    )


def inactive_driver_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase inactive drivers' PII and return a per-driver audit of the driver tables."""
    lake = Lake.temporary(spark)
    feed = ChangeLogFeed.stored(spark, data_dir)
    contacts, timesheet, events = load_tables(
        spark, data_dir, "driver_contacts", "timesheet", "truck_events"
    )
    # The loads stage copies of driver rows, which must not remain after the erasure.
    with temporary_scratch(spark):
        loads = feed.loads()
        run_loads(GovernedDrivers(lake), loads)
        run_loads(DriverVersions(lake, skip_replayed=True), loads)
    get_contacts_table(lake).replace(contacts)

    driver_records = feed.drivers.unionByName(feed.updates.drop("run_date"))
    active_ids = materialize(
        find_active_drivers(timesheet, events, driver_records, INACTIVITY_CUTOFF),
        "active-drivers",
    )
    erase_inactive_pii(lake, active_ids)
    return audit_pii(lake, active_ids)
