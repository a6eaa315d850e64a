"""Payroll job: read the source database tables and publish pay and weekly totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import sum_if
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.timesheets import is_paid_hourly, compute_payroll
from fleetlake.sources.lake import Lake
from fleetlake.sources.scratch import materialize, temporary_scratch
from fleetlake.sources.tables import load_tables, register_views


def _build_weekly_report(
    timesheet: DataFrame, drivers: DataFrame, payroll: DataFrame
) -> DataFrame:
    known_drivers = (
        drivers.select("driver_id").distinct().withColumn("is_known", F.lit(True))
    )
    is_unpaid = F.isnull("is_known")
    unpaid_totals = (
        lookup_join(timesheet, known_drivers, ["driver_id"], "left")
        .groupBy("week")
        .agg(
            F.count_if(is_unpaid).alias("unpaid_rows"),
            sum_if(is_unpaid, "hours_logged").alias("unpaid_hours"),
            sum_if(is_unpaid, "miles_logged").alias("unpaid_miles"),
        )
    )
    paid_totals = payroll.groupBy("week").agg(
        F.count("*").alias("payroll_rows"),
        F.count_distinct("driver_id").alias("driver_count"),
        sum_if(is_paid_hourly(), "pay")
        .cast(payroll.schema["pay"].dataType)
        .alias("hourly_pay"),
        sum_if(~is_paid_hourly(), "pay")
        .cast(payroll.schema["pay"].dataType)
        .alias("mileage_pay"),
    )

    def coalesce_to_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast(paid_totals.schema[name].dataType)).alias(
            name
        )

    joined = unpaid_totals.join(paid_totals, "week", "left")
    return joined.select(
        "week",
        *map(coalesce_to_zero, paid_totals.columns[1:]),
        *unpaid_totals.columns[1:]
    )


def run_payroll(lake: Lake, timesheet: DataFrame, drivers: DataFrame) -> DataFrame:
    """Overwrite the `payroll` and `payroll_weeks` tables, and return the latter.

    The report contains weekly totals, including work left unpaid because its driver is unknown.
    Inputs are stored tables or extracts from `JdbcSource.read_table`. Each is read once, so the
    payroll and report stay consistent under concurrent writes. SSNs and addresses are never read.
    """
    with temporary_scratch(lake.spark):
        timesheet = materialize(timesheet, "timesheet")
        drivers = materialize(drivers.drop("ssn", "location", "updated_at"), "drivers")
        payroll = lake.write_table(compute_payroll(timesheet, drivers), "payroll")
        register_views(payroll=payroll)
        return lake.write_table(
            _build_weekly_report(timesheet, drivers, payroll), "payroll_weeks"
        )


def source_payroll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payroll, register it as the `payroll` SQL view and return weekly totals."""
    return run_payroll(
        Lake.temporary(spark), *load_tables(spark, data_dir, "timesheet", "drivers")
    )
