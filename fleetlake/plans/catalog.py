"""Make the nightly job's tables queryable by name in any session, even after the job has exited.

All table metadata can be recovered from the lake's directories and marker files. Readers therefore
need only the root path and a database name, with or without a metastore.
"""

from pyspark.sql import SparkSession

from fleetlake.plans.dimensions import DriverVersions, GovernedDrivers
from fleetlake.plans.ledger import RUN_TABLES
from fleetlake.plans.nightly import totals_table
from fleetlake.schemas import TIMESHEET_SCHEMA
from fleetlake.sources import folders
from fleetlake.sources.lake import Lake

_REPORT_TABLES = ("maintenance", "driver_risk", "speed_state")

PUBLISHED_TABLES = (
    "timesheet",
    "driver_scd1",
    "driver_scd1_masked",
    "driver_scd2",
    *_REPORT_TABLES,
)


def open_catalog(spark: SparkSession, root: str, database: str = "fleet") -> Lake:
    """Register the tables that the nightly job has published under `root` in `database`."""
    lake = Lake(spark, root, database)
    for register_table in (GovernedDrivers, DriverVersions, totals_table):
        register_table(lake)
    lake.open_table("timesheet", TIMESHEET_SCHEMA, ["week"])
    for name, schema in RUN_TABLES.items():
        lake.open_table(name, schema, ["run_date"])
    for name in ("events", "trucks", *_REPORT_TABLES):
        if folders.exists(spark, f"{lake.table_path(name)}/_SUCCESS"):
            lake.open_table(name, spark.read.parquet(lake.table_path(name)).schema)
    return lake
