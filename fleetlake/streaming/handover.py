"""End-to-end run of the nightly and live jobs, which share data only through the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.catalog import PUBLISHED_TABLES, open_catalog
from fleetlake.plans.nightly import load_recorded_nights, measure_outputs
from fleetlake.sources.lake import Lake
from fleetlake.sources.scratch import new_scratch_path
from fleetlake.streaming.live import LiveViolationJob, Lookups
from fleetlake.streaming.replay import Replay


def nightly_live_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job, then the live job in a new session, and summarize their outputs."""
    nightly_lake = Lake.temporary(spark)
    load_recorded_nights(nightly_lake, data_dir)

    # Sessions in one application share a catalog. Use a new database to simulate the empty catalog
    # of a new process, so this session only sees what was persisted in the lake.
    live_spark = spark.newSession()
    lake = open_catalog(live_spark, nightly_lake.root, f"{nightly_lake.database}_live")
    lookups = Lookups.in_lake(lake, may_be_empty=True)
    job = LiveViolationJob(live_spark, new_scratch_path(spark, "live"), lookups)
    Replay.of_messages(live_spark, data_dir, new_scratch_path(spark, "replay")).play(
        job
    )

    table_metrics = measure_outputs(
        {name: lake.read_table(name) for name in PUBLISHED_TABLES}
    )
    index_metrics = job.result().select(
        F.lit("index"), "index_name", "merged_rows", "driver_count"
    )
    return table_metrics.select(F.lit("table").alias("kind"), "*").union(index_metrics)
