"""Reconcile drivers against the full source to repair updates missed by the nightly loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join
from fleetlake.operators.selection import distinct_non_null
from fleetlake.plans.dimensions import GovernedDrivers, run_loads
from fleetlake.plans.driver_feeds import (
    FIRST_LOAD_DATE,
    ChangeLogFeed,
    DriverLoad,
    LoadId,
)
from fleetlake.schemas import DRIVERS_SCHEMA
from fleetlake.sources.lake import Lake
from fleetlake.sources.scratch import materialize, temporary_scratch


def find_differences(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Return source drivers whose stored row set differs, with `finding` as `missing` or `stale`."""
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        source.withColumn("in_source", F.lit(True)), allowMissingColumns=True
    )
    in_source = F.bool_or("in_source")
    is_stored = F.bool_or("is_stored")
    return (
        combined.where(F.isnotnull("driver_id"))
        .fillna(False, ["in_source", "is_stored"])
        .groupBy(*DRIVERS_SCHEMA.names)
        .agg(in_source.alias("in_source"), is_stored.alias("is_stored"))
        .groupBy("driver_id")
        .agg(
            (in_source & F.bool_or(F.col("in_source") != F.col("is_stored"))).alias(
                "differs"
            ),
            F.when(is_stored, "stale").otherwise("missing").alias("finding"),
        )
        .where("differs")
        .drop("differs")
    )


def resync_drivers(lake: Lake, source: DataFrame) -> DataFrame:
    """Upsert the distinct source rows of out-of-sync drivers and return them with their `finding`.

    The repair runs as an additional load of the current and masked dimensions, so their previous
    contents remain until it completes. No load is written if there are no differences. The source
    has no deletes, so stored drivers that are absent from it are retained.
    """
    dimension = GovernedDrivers(lake)
    last_load_id = dimension.table.loads.last() or str(
        LoadId(FIRST_LOAD_DATE, is_full=True)
    )
    with temporary_scratch(lake.spark):
        source = materialize(
            distinct_non_null(source.to(DRIVERS_SCHEMA), "driver_id"), "source"
        )
        differences = find_differences(dimension.table.read(), source)
        findings = lake.write_table(differences, "resync_findings")
        repairs = source.join(findings, "driver_id", "left_semi")
        run_loads(
            dimension, [DriverLoad(LoadId.parse(last_load_id).next_repair(), repairs)]
        )
    return lookup_join(
        dimension.table.read().select(*DRIVERS_SCHEMA.names), findings, ["driver_id"]
    )


def driver_dimension_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nightly loads, then resync and return the drivers left missing or stale."""
    lake = Lake.temporary(spark)
    change_log = ChangeLogFeed.stored(spark, data_dir)
    run_loads(GovernedDrivers(lake), change_log.loads())
    return resync_drivers(lake, change_log.source_rows())
