"""Source feeds for the driver dimensions: one full extract, then nightly incremental loads."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.clock import DAY, SECOND, start_of_day, is_within
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.scd import changed_since, merge_current
from fleetlake.schemas import DRIVERS_SCHEMA
from fleetlake.sources.files import repartition_for_write, read_files
from fleetlake.sources.lake import Lake
from fleetlake.sources.load_tables import LoadStore
from fleetlake.sources.scratch import new_scratch_path
from fleetlake.sources.tables import load_table, load_tables

# The date on which the `drivers` input table was extracted from the source database.
FIRST_LOAD_DATE = date(2024, 3, 20)


@dataclass(frozen=True)
class LoadId:
    """Identifies a load. As strings, the full load sorts first, then the nightly loads by date.

    A repair sorts immediately after the load it corrects.
    """

    load_date: date
    is_full: bool = False
    repair: int = 0

    def __str__(self) -> str:
        base_id = (
            f"{'full' if self.is_full else 'nightly'}-{self.load_date.isoformat()}"
        )
        return f"{base_id}-repair{self.repair:04d}" if self.repair else base_id

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a load ID from its string representation."""
        base_id, _, repair = text.partition("-repair")
        load_type, _, date_str = base_id.partition("-")
        return cls(date.fromisoformat(date_str), load_type == "full", int(repair or 0))

    def next_repair(self) -> Self:
        """Return the ID for the next repair of this load."""
        return replace(self, repair=self.repair + 1)


@dataclass(frozen=True)
class DriverLoad:
    """The driver rows extracted for one load, with the row count if known."""

    load_id: LoadId
    rows: DataFrame
    row_count: int | None = None

    @cached_property
    def is_empty(self) -> bool:
        """Whether the load has no rows."""
        return self.rows.isEmpty() if self.row_count is None else not self.row_count


class DriverFeed(Protocol):
    """A source of driver loads."""

    def loads(self, last_load_id: LoadId | None, end_date: date) -> list[DriverLoad]:
        """Return the loads after `last_load_id`, up to and including `end_date`, oldest first."""

    def skipped_rows(self, load_id: LoadId) -> int:
        """Return the number of rows read for a load but skipped as stale."""


@dataclass(frozen=True)
class SourceTableFeed:
    """A feed backed by the live driver table or a query over it, usually read with `JdbcSource`.

    The timestamp predicate is pushed down, so the database returns only changed rows. The lookback
    window is extended to cover missed nightly runs.
    """

    drivers: DataFrame
    look_back: timedelta = DAY

    def loads(self, last_load_id: LoadId | None, end_date: date) -> list[DriverLoad]:
        """Return a full load on the first run, then one incremental load per run date."""
        if last_load_id is None:
            return [DriverLoad(LoadId(end_date, is_full=True), self.drivers)]
        if end_date <= last_load_id.load_date:
            return []
        look_back = max(self.look_back, end_date - last_load_id.load_date)
        changes = changed_since(
            self.drivers, "updated_at", start_of_day(end_date), look_back
        )
        return [DriverLoad(LoadId(end_date), changes)]

    def skipped_rows(self, load_id: LoadId) -> int:
        """Return 0, since stale rows are filtered out in the database."""
        return 0


@dataclass(frozen=True)
class ChangeLogFeed:
    """A feed backed by a driver table snapshot and a log of later changes by `run_date`."""

    drivers: DataFrame
    updates: DataFrame
    first_date: date = FIRST_LOAD_DATE
    look_back: timedelta = DAY

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a feed from the `drivers` and `driver_updates` input tables."""
        return cls(*load_tables(spark, data_dir, "drivers", "driver_updates"))

    @cached_property
    def _nights(self) -> dict[date, Row]:
        """Row counts per run date: in total (`found`) and within the load window (`taken`)."""
        counts = self.updates.groupBy("run_date").agg(
            F.count("*").alias("found"),
            F.count_if(_is_in_load_window(self.look_back)).alias("taken"),
        )
        return {row.run_date: row for row in counts.collect()}

    @cached_property
    def _delta_folder(self) -> str:
        """Path of the staged deltas, partitioned by load date to avoid a full scan per load."""
        path = new_scratch_path(self.updates.sparkSession, "deltas")
        deltas = repartition_for_write(
            get_nightly_deltas(self.updates, self.look_back), ["load_date"]
        )
        deltas.write.parquet(path, partitionBy="load_date")
        return path

    @property
    def run_dates(self) -> list[date]:
        """The run dates in the change log, in ascending order."""
        return sorted(self._nights)

    def skipped_rows(self, load_id: LoadId) -> int:
        """Return the number of rows logged for a load that fall outside its lookback window."""
        counts = None if load_id.is_full else self._nights.get(load_id.load_date)
        return counts.found - counts.taken if counts else 0

    def source_rows(self) -> DataFrame:
        """Rebuild the current source table by upserting the rows of each driver's latest run."""
        latest_runs = self.updates.groupBy("driver_id").agg(
            F.max("run_date").alias("run_date")
        )
        latest_updates = lookup_join(
            self.updates, latest_runs, ["driver_id", "run_date"]
        ).drop("run_date")
        return merge_current(self.drivers, latest_updates, ["driver_id"])

    def loads(
        self, last_load_id: LoadId | None = None, end_date: date = date.max
    ) -> list[DriverLoad]:
        """Return the full load and one incremental load per run date, within the given bounds."""
        all_loads = [DriverLoad(LoadId(self.first_date, is_full=True), self.drivers)]
        for run_date in (
            run_date for run_date in self.run_dates if run_date <= end_date
        ):
            path = f"{self._delta_folder}/load_date={run_date}"
            changes = read_files(self.updates.sparkSession, path, DRIVERS_SCHEMA)
            all_loads.append(
                DriverLoad(LoadId(run_date), changes, self._nights[run_date].taken)
            )
        return [
            load
            for load in all_loads
            if last_load_id is None or str(load.load_id) > str(last_load_id)
        ]


def get_raw_extracts(lake: Lake) -> LoadStore:
    """Return the store of driver extracts in the raw zone."""
    return LoadStore(lake.spark, lake.raw_path("drivers"))


def land_extracts(
    lake: Lake, feed: DriverFeed, end_date: date, applied: str = ""
) -> list[DriverLoad]:
    """Copy each new load to the raw zone once, and return the stored loads after `applied`.

    This gives every dimension and every rerun the same rows, even if the source has since changed.
    """
    extracts = get_raw_extracts(lake)
    last_load_id = extracts.last()
    for load in feed.loads(
        LoadId.parse(last_load_id) if last_load_id else None, end_date
    ):
        load.rows.to(DRIVERS_SCHEMA).write.parquet(
            extracts.path(str(load.load_id)), "overwrite"
        )
        extracts.finish(str(load.load_id))
    return [
        DriverLoad(
            LoadId.parse(load_id),
            read_files(lake.spark, extracts.path(load_id), DRIVERS_SCHEMA),
        )
        for load_id in extracts.finished()
        if load_id > applied
    ]


def _is_in_load_window(look_back: timedelta) -> Column:
    run_ts = F.timestamp_seconds(F.unix_date("run_date").cast("long") * (DAY // SECOND))
    return is_within("updated_at", run_ts, look_back)


def get_nightly_deltas(updates: DataFrame, look_back: timedelta = DAY) -> DataFrame:
    """Filter updates to their run's load window and rename `run_date` to `load_date`."""
    return updates.where(_is_in_load_window(look_back)).withColumnRenamed(
        "run_date", "load_date"
    )


def driver_delta_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nightly run's driver rows changed since 24 hours before its run date began.

    `SourceTableFeed` pushes the same filter down to the source database for a single run.
    """
    return get_nightly_deltas(load_table(spark, data_dir, "driver_updates"))
