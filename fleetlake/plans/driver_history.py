"""Driver history: validity periods, attribute changes and point-in-time lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import format_utc_unpadded
from fleetlake.functions.columns import all_not_null
from fleetlake.functions.events import is_violation
from fleetlake.operators.ordered import Lead, OrderedGroups, Lag, as_of_join
from fleetlake.operators.selection import distinct_non_null, max_row_per_key
from fleetlake.schemas import DRIVER_ATTRIBUTES
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import load_table, load_tables

# The audit reports changes to these attributes but redacts the old and new values.
SENSITIVE_ATTRIBUTES = ("ssn",)


def _load_driver_records(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, updates = load_tables(spark, data_dir, "drivers", "driver_updates")
    return drivers.unionByName(updates.drop("run_date"))


def deduplicate_driver_records(records: DataFrame) -> DataFrame:
    """Keep one row per driver and update time, breaking ties by the greatest attribute values."""
    valid_records = records.where(all_not_null("driver_id", "updated_at"))
    return max_row_per_key(
        valid_records, ["driver_id", "updated_at"], DRIVER_ATTRIBUTES
    )


def build_validity_periods(records: DataFrame) -> DataFrame:
    """Build one period per actual driver change. `valid_to` is exclusive, and null if current."""
    by_driver = OrderedGroups(records, ["driver_id"], ["updated_at"])
    versions = by_driver.scan(
        deduplicate_driver_records(records), before=Lag(*DRIVER_ATTRIBUTES)
    )
    changes = versions.where(~F.col("before").eqNullSafe(F.struct(*DRIVER_ATTRIBUTES)))
    return by_driver.scan(changes, after=Lead("updated_at")).select(
        "driver_id",
        *DRIVER_ATTRIBUTES,
        F.col("updated_at").alias("valid_from"),
        F.col("after.updated_at").alias("valid_to"),
        F.isnull("after").alias("is_current"),
    )


def find_attribute_changes(records: DataFrame) -> DataFrame:
    """Return one row per attribute that differs from the driver's previous version."""
    versions = OrderedGroups(records, ["driver_id"], ["updated_at"]).scan(
        deduplicate_driver_records(records), before=Lag(*DRIVER_ATTRIBUTES)
    )

    def compare_attribute(attribute: str) -> Column:
        old = F.col("before")[attribute]
        new = F.col(attribute)
        is_visible = F.lit(attribute not in SENSITIVE_ATTRIBUTES)
        return F.struct(
            F.lit(attribute).alias("attribute"),
            F.when(is_visible, old.cast("string")).alias("old_value"),
            F.when(is_visible, new.cast("string")).alias("new_value"),
            (~old.eqNullSafe(new)).alias("differs"),
        )

    comparisons = F.inline(F.array(*map(compare_attribute, DRIVER_ATTRIBUTES)))
    return (
        versions.where(F.isnotnull("before"))
        .select("driver_id", F.col("updated_at").alias("changed_at"), comparisons)
        .where("differs")
        .drop("differs")
    )


def enrich_violations_as_of(events: DataFrame, records: DataFrame) -> DataFrame:
    """Enrich each violation with its driver's certification and wage plan as of the event time."""
    columns = ["driver_id", "truck_id", "event_type", "event_ts"]
    raw_violations = events.where(is_violation()).select(columns)
    violations = distinct_non_null(raw_violations, "driver_id", "event_ts")
    versions = deduplicate_driver_records(records).select(
        "driver_id", "certified", "wage_plan", F.col("updated_at").alias("profile_ts")
    )
    joined = as_of_join(violations, versions, ["driver_id"], "event_ts", "profile_ts")
    return joined.select(*columns, "certified", "wage_plan", "profile_ts")


def export_records(
    lake: Lake, records: DataFrame, table_name: str = "driver_export"
) -> None:
    """Append driver records to an external CSV table, with the update time as unpadded text."""
    updated_text = format_utc_unpadded("updated_at").alias("updated_text")
    lake.append_delimited(
        records.select("driver_id", *DRIVER_ATTRIBUTES, updated_text), table_name
    )


def driver_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver history as validity periods for point-in-time reporting."""
    return build_validity_periods(_load_driver_records(spark, data_dir))


def driver_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timestamped log of driver attribute changes for compliance audits."""
    return find_attribute_changes(_load_driver_records(spark, data_dir))


def violations_with_driver_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations with the driver's certification and wage plan as of the event time."""
    events = load_table(spark, data_dir, "truck_events")
    return enrich_violations_as_of(events, _load_driver_records(spark, data_dir))


def driver_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all drivers and then all updates as delimited text, and read the table back."""
    lake = Lake.temporary(spark)
    for records in load_tables(spark, data_dir, "drivers", "driver_updates"):
        export_records(lake, records)
    return lake.read_table("driver_export")
