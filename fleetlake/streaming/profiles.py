"""Streaming jobs that track changes to driver records."""

from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.clock import start_of_day, utc_date
from fleetlake.functions.events import is_violation
from fleetlake.functions.masks import ssn_mask
from fleetlake.operators.joins import lookup_join
from fleetlake.plans.dimensions import CurrentDrivers
from fleetlake.plans.driver_feeds import ChangeLogFeed, LoadId
from fleetlake.plans.violations import (
    PROFILE_COLUMNS,
    get_offender_ids,
    filter_by_driver_ids,
)
from fleetlake.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from fleetlake.sources.files import create_empty_df
from fleetlake.sources.lake import Lake
from fleetlake.sources.load_tables import SnapshotTable
from fleetlake.sources.messages import parse_messages
from fleetlake.sources.scratch import cached, new_scratch_path
from fleetlake.sources.tables import load_table, stream_table
from fleetlake.streaming.job import StreamJob
from fleetlake.streaming.replay import Replay
from fleetlake.streaming.sinks import BatchLog, UpsertTable


class ViolationEnrichmentJob(StreamJob):
    """Appends violations enriched with driver profiles, picking up nightly loads once published.

    Each message is joined to the latest published load dated on or before its arrival. Processing a
    backlog or retrying a batch therefore never attaches a profile from a later load.
    """

    SCHEMA = build_schema(
        message_id=BIGINT,
        driver_id=BIGINT,
        event_type=STRING,
        **dict.fromkeys(PROFILE_COLUMNS, STRING)
    )

    def __init__(self, spark: SparkSession, root: str, dimension: SnapshotTable):
        super().__init__(spark, root)
        self._dimension = dimension
        self._log = BatchLog(spark, self.output, self.SCHEMA)

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        return (
            parse_messages(stream)
            .where(is_violation())
            .select(
                "message_id",
                "driver_id",
                "event_type",
                utc_date("received_at").alias("day"),
            )
            .writeStream.foreachBatch(self._enrich)
        )

    def result(self) -> DataFrame:
        return self._log.read()

    def _days_by_load(self, batch_df: DataFrame) -> dict[str | None, list[date]]:
        published_loads = [
            LoadId.parse(name) for name in self._dimension.loads.finished()
        ]
        days_by_load = defaultdict(list)
        for (day,) in batch_df.select("day").distinct().collect():
            eligible_load_ids = (
                str(load)
                for load in published_loads
                if load.is_full or load.load_date <= day
            )
            days_by_load[max(eligible_load_ids, default=None)].append(day)
        return days_by_load

    def _with_profiles(
        self, violations_df: DataFrame, load_id: str | None
    ) -> DataFrame:
        drivers_df = (
            self._dimension.read(load_id)
            if load_id
            else create_empty_df(self.spark, self.SCHEMA)
        )
        profiles_df = (
            filter_by_driver_ids(get_offender_ids(violations_df), drivers_df)
            .select("driver_id", *PROFILE_COLUMNS)
            .distinct()
        )
        return lookup_join(violations_df, profiles_df, ["driver_id"], "left")

    def _enrich(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            enriched_dfs = [
                self._with_profiles(batch_df.where(F.col("day").isin(days)), load_id)
                for load_id, days in self._days_by_load(batch_df).items()
            ]
            if enriched_dfs:
                self._log.append(reduce(DataFrame.unionByName, enriched_dfs), batch_id)


class DriverMaskingJob(StreamJob):
    """Upserts a stream of driver records, keeping the latest masked record for each driver.

    Records are masked before anything is written, and the job is stateless, so neither its output
    nor its checkpoint contains an SSN or an address.
    """

    SCHEMA = build_schema(
        driver_id=BIGINT,
        name=STRING,
        ssn_masked=STRING,
        certified=STRING,
        wage_plan=STRING,
        updated_at=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        ordering_columns = [
            "updated_at",
            "name",
            "ssn_masked",
            "certified",
            "wage_plan",
        ]
        self._table = UpsertTable(
            spark, self.output, self.SCHEMA, ["driver_id"], ordering_columns
        )

    def seed(self, drivers_df: DataFrame) -> None:
        """Bootstrap the table with the records that exist before the stream starts."""
        self._table.upsert(self._masked(drivers_df), -1)

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        return self._masked(stream).writeStream.foreachBatch(self._table.upsert)

    def result(self) -> DataFrame:
        return self._table.read()

    def _masked(self, drivers_df: DataFrame) -> DataFrame:
        valid_df = drivers_df.where(F.isnotnull("driver_id"))
        return valid_df.withColumn("ssn_masked", ssn_mask()).select(*self.SCHEMA.names)


def stream_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the queue in daily batches, publishing each driver load while the job is running."""
    change_feed = ChangeLogFeed.stored(spark, data_dir)
    day_boundaries = [
        int(start_of_day(day).timestamp()) for day in change_feed.run_dates
    ]
    messages_df = load_table(spark, data_dir, "event_messages")
    replay = Replay(messages_df, F.unix_seconds("received_at"), day_boundaries)
    current_drivers = CurrentDrivers(Lake.temporary(spark))
    job = ViolationEnrichmentJob(
        spark, new_scratch_path(spark, "job"), current_drivers.table
    )
    with replay.running(job) as query:
        for load in change_feed.loads():
            current_drivers.apply(load)
            replay.deliver(query)
    return job.result()


def stream_masked_driver_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked driver table after seeding it from `drivers` and upserting all updates."""
    job = DriverMaskingJob(spark, new_scratch_path(spark, "job"))
    job.seed(load_table(spark, data_dir, "drivers"))
    return job.work_off(stream_table(spark, data_dir, "driver_updates"))
