"""Hours, mileage and payroll calculations from driver timesheets."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetlake.functions.clock import iso_week
from fleetlake.functions.columns import sum_columns
from fleetlake.functions.events import driven_miles
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.selection import distinct_non_null
from fleetlake.schemas import BIGINT, build_schema
from fleetlake.sources.tables import load_table, load_tables, register_views

# Pay rates in dollars: certified drivers are paid by the hour, all others by the mile.
HOURLY_RATE = Decimal("25")
MILEAGE_RATE = Decimal("0.5")

WEEKLY_HOURS_LIMIT = 60

TOTALS_SCHEMA = build_schema(driver_id=BIGINT, total_hours=BIGINT, total_miles=BIGINT)

_DRIVER_WEEK_KEYS = ["driver_id", "week"]

# Enough precision for any 64-bit total multiplied by a two-digit rate.
_INTEGER_DIGITS = 21


def lifetime_totals(timesheet: DataFrame) -> DataFrame:
    """Compute each driver's `total_hours` and `total_miles` from a deduplicated timesheet."""
    return timesheet.groupBy("driver_id").agg(
        F.sum("hours_logged").alias("total_hours"),
        F.sum("miles_logged").alias("total_miles"),
    )


def compute_weekly_totals(timesheet: DataFrame) -> DataFrame:
    """Sum hours and miles per driver and week."""
    return timesheet.groupBy(*_DRIVER_WEEK_KEYS).agg(
        *sum_columns("hours_logged", "miles_logged")
    )


def select_driver_profiles(drivers: DataFrame) -> DataFrame:
    """Select driver rows without their audit columns, renaming `wage_plan` to `wage`."""
    wage = F.col("wage_plan").alias("wage")
    return drivers.select("driver_id", "name", "ssn", "location", "certified", wage)


def is_paid_hourly() -> Column:
    """Return whether the driver is certified and so paid hourly. All others are paid by the mile."""
    return F.col("certified").eqNullSafe("Y")


def _compute_earnings(
    hours: Column, miles: Column, per_hour: Decimal, per_mile: Decimal
) -> Column:
    """Compute exact pay for hours and miles, deriving the decimal scale from the rates."""
    scale = max(1, -per_hour.as_tuple().exponent, -per_mile.as_tuple().exponent)
    amount = hours * F.lit(per_hour) + miles * F.lit(per_mile)
    return amount.cast(DecimalType(_INTEGER_DIGITS + scale, scale))


def _compute_pay(
    hours: Column, miles: Column, per_hour: Decimal, per_mile: Decimal
) -> Column:
    hourly_flag = is_paid_hourly().cast("int")
    return _compute_earnings(
        hours * hourly_flag, miles * (1 - hourly_flag), per_hour, per_mile
    )


def compute_payroll(
    timesheet: DataFrame,
    drivers: DataFrame,
    per_hour: Decimal = HOURLY_RATE,
    per_mile: Decimal = MILEAGE_RATE,
) -> DataFrame:
    """Compute pay per driver profile and week. The wage plan is included but does not affect pay.

    Each timesheet row counts once per matching driver row, including duplicates. Both sides are
    pre-aggregated and then multiplied, which avoids the many-to-many join fan-out.
    """
    profile_columns = ["driver_id", "name", "certified", "wage_plan"]
    profiles = drivers.groupBy(*profile_columns).agg(F.count("*").alias("copies"))
    hours, miles = (
        F.col(name) * F.col("copies") for name in ("hours_logged", "miles_logged")
    )
    return profiles.join(compute_weekly_totals(timesheet), "driver_id").select(
        *profile_columns,
        "week",
        hours.alias("hours_logged"),
        miles.alias("miles_logged"),
        _compute_pay(hours, miles, per_hour, per_mile).alias("pay"),
    )


def find_overpayments(
    timesheet: DataFrame,
    drivers: DataFrame,
    per_hour: Decimal = HOURLY_RATE,
    per_mile: Decimal = MILEAGE_RATE,
) -> DataFrame:
    """Return the driver-weeks where `compute_payroll` differs from the pay due.

    Pay due is based on the deduplicated timesheet and the driver's latest profile.
    """
    entry_counts = timesheet.groupBy(*timesheet.columns).agg(
        F.count("*").alias("copies")
    )
    weekly_totals = entry_counts.groupBy(*_DRIVER_WEEK_KEYS).agg(
        *sum_columns("hours_logged", "miles_logged"),
        F.sum(F.col("hours_logged") * F.col("copies")).alias("hours_claimed"),
        F.sum(F.col("miles_logged") * F.col("copies")).alias("miles_claimed"),
    )
    profiles = drivers.groupBy("driver_id").agg(
        F.count_if(is_paid_hourly()).alias("hourly_rows"),
        F.count_if(~is_paid_hourly()).alias("mileage_rows"),
        F.max(F.struct("updated_at", "certified")).certified.alias("certified"),
    )
    paid_hours = F.col("hours_claimed") * F.col("hourly_rows")
    paid_miles = F.col("miles_claimed") * F.col("mileage_rows")
    amounts = weekly_totals.join(profiles, "driver_id").select(
        *_DRIVER_WEEK_KEYS,
        _compute_earnings(paid_hours, paid_miles, per_hour, per_mile).alias("paid"),
        _compute_pay(
            F.col("hours_logged"), F.col("miles_logged"), per_hour, per_mile
        ).alias("due"),
    )
    overpaid = (F.col("paid") - F.col("due")).cast(amounts.schema["paid"].dataType)
    return amounts.withColumn("overpaid", overpaid).where(F.col("overpaid") != 0)


def find_hours_breaches(
    timesheet: DataFrame, limit: int = WEEKLY_HOURS_LIMIT
) -> DataFrame:
    """Return one row per run of consecutive weeks in which a driver logged over `limit` hours."""
    hours = F.col("hours_logged")
    breaches = compute_weekly_totals(timesheet.distinct()).where(hours > limit)
    # Gaps and islands: with one row per week, week minus row number is constant within a run.
    row_number = F.row_number().over(Window.partitionBy("driver_id").orderBy("week"))
    return (
        breaches.withColumn("run", F.col("week").cast("long") - row_number)
        .groupBy("driver_id", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.max(hours).alias("peak_hours"),
            F.sum(hours - limit).alias("excess_hours"),
        )
        .drop("run")
    )


def compare_with_telemetry(timesheet: DataFrame, events: DataFrame) -> DataFrame:
    """Full outer join logged and reported miles by driver and ISO week, and add a `status`."""
    logged = F.col("logged_miles")
    reported = F.col("reported_miles")
    timesheet_miles = compute_weekly_totals(timesheet.distinct()).select(
        *_DRIVER_WEEK_KEYS, F.col("miles_logged").alias("logged_miles")
    )
    telemetry_miles = (
        distinct_non_null(events, "driver_id", "event_ts")
        .groupBy("driver_id", iso_week("event_ts").alias("week"))
        .agg(driven_miles().alias("reported_miles"))
    )
    status = (
        F.when(logged.isNull(), "no_timesheet")
        .when(reported.isNull(), "no_telemetry")
        .when(reported > logged, "under_logged")
        .otherwise("covered")
    )
    return timesheet_miles.join(telemetry_miles, _DRIVER_WEEK_KEYS, "full").withColumn(
        "status", status
    )


def driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's lifetime hours and miles joined with their profile.

    Also registers the two join inputs as the SQL views `driver_profiles` and `lifetime_totals`.
    """
    timesheet, drivers = load_tables(spark, data_dir, "timesheet", "drivers")
    profiles = select_driver_profiles(drivers)
    totals = lifetime_totals(distinct_non_null(timesheet, "driver_id"))
    register_views(driver_profiles=profiles, lifetime_totals=totals)
    # Spark cannot split skewed partitions on an outer join's nullable side, where the duplicates are.
    matched = lookup_join(profiles, totals, ["driver_id"])
    unmatched = totals.join(
        profiles.select("driver_id").distinct(), "driver_id", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def weekly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's weekly pay and register it as the SQL view `weekly_payroll`."""
    payroll = compute_payroll(*load_tables(spark, data_dir, "timesheet", "drivers"))
    register_views(weekly_payroll=payroll)
    return payroll


def payroll_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each driver's weekly pay discrepancy caused by duplicate timesheet and driver rows."""
    return find_overpayments(*load_tables(spark, data_dir, "timesheet", "drivers"))


def weekly_hours_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of weeks with more than 60 logged hours, for working-time compliance."""
    return find_hours_breaches(load_table(spark, data_dir, "timesheet"))


def timesheet_telemetry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drivers' weekly timesheet miles with the miles reported by truck telemetry."""
    return compare_with_telemetry(
        *load_tables(spark, data_dir, "timesheet", "truck_events")
    )
