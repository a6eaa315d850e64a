"""The live job: parse queue messages, enrich the violations and publish them to search indexes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.columns import sum_columns
from fleetlake.plans import violations
from fleetlake.plans.dimensions import CurrentDrivers
from fleetlake.plans.nightly import totals_table
from fleetlake.plans.timesheets import lifetime_totals
from fleetlake.plans.violations import (
    LIFETIME_TOTAL_COLUMNS,
    VIOLATION_KEYS,
    PROFILE_COLUMNS,
)
from fleetlake.schemas import BIGINT, EVENTS_SCHEMA
from fleetlake.session import run_concurrently
from fleetlake.sources.documents import IndexStore, JsonIndexStore, document_id
from fleetlake.sources.files import create_empty_df
from fleetlake.sources.lake import Lake
from fleetlake.sources.messages import parse_messages
from fleetlake.sources.scratch import cached, materialize, new_scratch_path
from fleetlake.sources.tables import load_table
from fleetlake.streaming.job import StreamJob
from fleetlake.streaming.replay import Replay


@dataclass(frozen=True)
class Lookups:
    """Loaders for the lookup tables that enrich live events. Each is called again per batch."""

    drivers: Callable[[], DataFrame]
    totals: Callable[[], DataFrame]

    @classmethod
    def in_lake(cls, lake: Lake, may_be_empty: bool = False) -> Self:
        """Create lookups that read the nightly job's latest tables from the catalog by name.

        Unless `may_be_empty` is set, the drivers and totals tables must already be published.
        Without this check, a mistyped root would make every message's driver appear unknown.
        """
        tables = (CurrentDrivers(lake).table, totals_table(lake))
        checked_tables = (
            table if may_be_empty else table.require_loaded() for table in tables
        )
        return cls(*(table.read_by_name for table in checked_tables))

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create lookups from the `drivers` and `timesheet` inputs, materializing totals once."""

        @cache
        def load_totals() -> DataFrame:
            timesheet = load_table(spark, data_dir, "timesheet")
            return materialize(lifetime_totals(timesheet.distinct()), "totals")

        return cls(partial(load_table, spark, data_dir, "drivers"), load_totals)

    @contextmanager
    def narrowed_to(self, batch: DataFrame) -> Iterator["Lookups"]:
        """Filter lookups to the batch's drivers. Indexes share one scan and snapshot per table."""
        with ExitStack() as stack:
            driver_ids = stack.enter_context(cached(violations.get_offender_ids(batch)))

            def load_filtered(
                loader: Callable[[], DataFrame], columns: Sequence[str]
            ) -> DataFrame:
                filtered_df = violations.filter_by_driver_ids(
                    driver_ids, loader().select("driver_id", *columns)
                )
                return stack.enter_context(cached(filtered_df))

            yield Lookups(
                cache(partial(load_filtered, self.drivers, PROFILE_COLUMNS)),
                cache(partial(load_filtered, self.totals, LIFETIME_TOTAL_COLUMNS)),
            )


@dataclass(frozen=True)
class ViolationIndex:
    """Definition of a search index published by the live job.

    Attributes:
        keys: The fields that uniquely identify a document within a batch.
        build: Builds a batch's documents from its violations.
        merge: Merges the stored documents across all batches.
    """

    name: str
    keys: Sequence[str]
    build: Callable[[DataFrame, Lookups], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def documents(self, batch: DataFrame, lookups: Lookups, batch_id: int) -> DataFrame:
        """Build a batch's documents and assign their IDs."""
        return (
            self.build(batch, lookups)
            .withColumn("batch_id", F.lit(batch_id).cast(BIGINT))
            .withColumn("doc_id", document_id(["batch_id", *self.keys]))
            # `miles` distinguishes events with the same timestamp, but is not published.
            .drop("miles")
        )


def _add_up(documents: DataFrame, keys: Sequence[str], *metric_cols: str) -> DataFrame:
    latest_totals = (
        F.max_by(name, "batch_id").alias(name) for name in LIFETIME_TOTAL_COLUMNS
    )
    return documents.groupBy(*keys).agg(*latest_totals, *sum_columns(*metric_cols))


_DETAIL_KEYS = ("driver_id", *PROFILE_COLUMNS, "truck_id", "event_type")

COUNTS = ViolationIndex(
    "counts",
    keys=VIOLATION_KEYS,
    build=lambda events, lookups: violations.count_violations(events, lookups.totals()),
    merge=lambda documents: _add_up(documents, VIOLATION_KEYS, "event_count"),
)
DETAILS_INDEX = ViolationIndex(
    "details",
    keys=_DETAIL_KEYS,
    build=lambda events, lookups: violations.build_violation_details(
        events, lookups.totals(), lookups.drivers()
    ),
    merge=lambda documents: _add_up(
        documents, _DETAIL_KEYS, "event_count", "current_miles"
    ).select("*", violations.average_driven_miles()),
)
LOCATIONS_INDEX = ViolationIndex(
    "locations",
    keys=(*EVENTS_SCHEMA.names, "driver_name"),
    build=lambda events, lookups: violations.build_violation_locations(
        events, lookups.drivers()
    ),
    merge=lambda documents: documents.drop("batch_id").distinct(),
)


class LiveViolationJob(StreamJob):
    """Publishes each batch's violations to the counts, details and locations indexes.

    The job is stateless and its writes are idempotent. Document IDs derive from the batch ID and
    keys, so a batch that is retried after a restart overwrites its own documents.

    Args:
        target: The index store to publish to. Defaults to JSON directories under `root`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookups: Lookups,
        target: IndexStore | None = None,
        indexes: Sequence[ViolationIndex] = (COUNTS, DETAILS_INDEX, LOCATIONS_INDEX),
    ):
        super().__init__(spark, root)
        self.lookups = lookups
        self.target = target or JsonIndexStore(self.output)
        self.indexes = indexes
        # Deriving the schemas from an empty batch also fails fast if a lookup table is missing.
        empty_df = create_empty_df(spark, EVENTS_SCHEMA)
        self._schemas = {
            index.name: index.documents(empty_df, lookups, 0).schema
            for index in indexes
        }

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        violations_df = violations.filter_violations(parse_messages(stream)).select(
            *EVENTS_SCHEMA.names
        )
        return violations_df.writeStream.foreachBatch(self._publish)

    def merged(self, index: ViolationIndex) -> DataFrame:
        """Return an index's documents, merged as if all messages had arrived in one batch."""
        documents = self.target.read(self.spark, index.name, self._schemas[index.name])
        return index.merge(documents.drop("doc_id"))

    def result(self) -> DataFrame:
        """Return row, distinct driver and event counts for each index's merged documents."""
        summaries = []
        for index in self.indexes:
            merged = self.merged(index)
            event_count = (
                F.col("event_count") if "event_count" in merged.columns else F.lit(1)
            )
            summaries.append(
                merged.agg(
                    F.lit(index.name).alias("index_name"),
                    F.count("*").alias("merged_rows"),
                    F.count_distinct("driver_id").alias("driver_count"),
                    F.coalesce(F.sum(event_count), F.lit(0)).alias("event_count"),
                )
            )
        return reduce(DataFrame.unionByName, summaries)

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        def build_publish_task(
            index: ViolationIndex, lookups: Lookups
        ) -> Callable[[], None]:
            documents = index.documents(batch, lookups, batch_id)
            return partial(
                self.target.publish, documents, index.name, f"batch-{batch_id:012d}"
            )

        with cached(batch):
            # Counting also gives the planner the batch's actual size for choosing join strategies.
            if batch.count():
                with self.lookups.narrowed_to(batch) as lookups:
                    run_concurrently(
                        self.spark,
                        *(build_publish_task(index, lookups) for index in self.indexes),
                    )


def _run_replay(
    spark: SparkSession, data_dir: str, *indexes: ViolationIndex
) -> LiveViolationJob:
    lookups = Lookups.stored(spark, data_dir)
    job = LiveViolationJob(
        spark, new_scratch_path(spark, "live"), lookups, indexes=indexes
    )
    Replay.of_messages(spark, data_dir).play(job)
    return job


def live_violation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full live job over the recorded messages and return metrics for its three indexes."""
    return _run_replay(spark, data_dir, COUNTS, DETAILS_INDEX, LOCATIONS_INDEX).result()


def stream_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per driver, truck and type, with the driver's lifetime hours and miles."""
    return _run_replay(spark, data_dir, COUNTS).merged(COUNTS)


def stream_violation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per driver profile, truck and type, with the miles driven during them."""
    return _run_replay(spark, data_dir, DETAILS_INDEX).merged(DETAILS_INDEX)


def stream_violation_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location document per violation, with driver name, route, time and geo point."""
    return _run_replay(spark, data_dir, LOCATIONS_INDEX).merged(LOCATIONS_INDEX)
