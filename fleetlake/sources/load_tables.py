"""Catalog tables that are written one load at a time, with atomic commits.

Each load writes to its own directory and then creates a commit marker. A load that fails before
committing is invisible to readers and can simply be retried. Markers are stored alongside the data,
so recovery requires only the lake root.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.schemas import STRING, build_schema
from fleetlake.sources import folders
from fleetlake.sources.csv_files import LOSSLESS_READ_OPTIONS, write_delimited
from fleetlake.sources.files import repartition_for_write, create_empty_df
from fleetlake.sources.lake import Lake, quote_sql_string
from fleetlake.sources.scratch import snapshot


class LoadStore:
    """Tracks a dataset's load directories and commit markers. Load IDs sort in load order."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def path(self, load_id: str) -> str:
        """Return the data directory of a load."""
        return f"{self._root}/load_id={load_id}"

    def finished(self) -> list[str]:
        """Return the IDs of committed loads, oldest first."""
        return folders.list_dir(self._spark, f"{self._root}/_finished")

    def written(self) -> list[str]:
        """Return the IDs of loads that have a directory, committed or not, oldest first."""
        names = folders.list_dir(self._spark, self._root)
        return [
            name.removeprefix("load_id=")
            for name in names
            if name.startswith("load_id=")
        ]

    def present(self) -> list[str]:
        """Return the IDs of committed loads whose directories still exist, oldest first."""
        return sorted(set(self.finished()).intersection(self.written()))

    def row_counts(self, load_ids: Collection[str]) -> Counter[str]:
        """Count the rows in each of the given Parquet loads."""
        if not load_ids:
            return Counter()
        reader = self._spark.read.schema(build_schema(load_id=STRING)).option(
            "basePath", self._root
        )
        counts_df = reader.parquet(*map(self.path, load_ids)).groupBy("load_id").count()
        return Counter(dict(counts_df.collect()))

    def last(self) -> str:
        """Return the latest committed load ID, or an empty string (which sorts first) if none."""
        return max(self.finished(), default="")

    def next_number(self) -> str:
        """Return the next load ID for sequentially numbered loads."""
        return f"{int(self.last() or 0) + 1:08d}"

    def finish(self, load_id: str) -> None:
        """Write the commit marker for a load."""
        folders.make_dirs(self._spark, f"{self._root}/_finished/{load_id}")

    def is_due(self, load_id: str) -> bool:
        """Return whether `load_id` is newer than every committed load."""
        return load_id > self.last()


class SnapshotTable:
    """A table that is fully replaced by each load. Previous snapshots remain readable."""

    def __init__(self, lake: Lake, name: str, schema: StructType):
        self._lake = lake
        self._name = name
        self._schema = schema
        self.loads = LoadStore(lake.spark, lake.table_path(name))
        lake.ensure_table(name, schema, path=f"{lake.table_path(name)}/empty")
        self._shown = ""
        self._show(self.loads.last())

    def require_loaded(self) -> Self:
        """Return this table, or raise if no load was published (e.g. the lake root is mistyped)."""
        if not self.loads.finished():
            raise FileNotFoundError(
                f"no load was published at {self._lake.table_path(self._name)}"
            )
        return self

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read the snapshot for `load_id`, defaulting to the latest committed load."""
        load_id = load_id or self.loads.last()
        if not load_id:
            return create_empty_df(self._lake.spark, self._schema)
        return self._lake.spark.read.schema(self._schema).parquet(
            self.loads.path(load_id)
        )

    def read_by_name(self) -> DataFrame:
        """Read the latest snapshot via the catalog, even if another application published it."""
        self._show(self.loads.last())
        return self._lake.read_table(self._name)

    def stage(self, df: DataFrame, load_id: str) -> DataFrame:
        """Write a snapshot without publishing it, and read it back."""
        return snapshot(df.to(self._schema), self.loads.path(load_id))

    def publish(self, load_id: str) -> None:
        """Commit a staged snapshot and point the table at it."""
        self.loads.finish(load_id)
        self._show(load_id)

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish `df` under the next sequential load ID, and return the stored snapshot."""
        load_id = self.loads.next_number()
        staged_df = self.stage(df, load_id)
        self.publish(load_id)
        return staged_df

    def unused_folders(self) -> list[str]:
        """Return the directories of previous snapshots and uncommitted loads."""
        latest_id = self.loads.last()
        return [
            self.loads.path(load_id)
            for load_id in self.loads.written()
            if load_id != latest_id
        ]

    def _show(self, load_id: str) -> None:
        if load_id == self._shown:
            return
        table = self._lake.table_name(self._name)
        location = quote_sql_string(self.loads.path(load_id))
        self._lake.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        self._shown = load_id


class AppendTable:
    """An external CSV or Parquet table to which each load appends one partition.

    A revision rewrites a subset of loads in a separate directory and commits them with one marker.
    """

    def __init__(
        self, lake: Lake, name: str, schema: StructType, delimited: bool = True
    ):
        self._lake = lake
        self._name = name
        self._schema = schema
        self._stored = build_schema(*schema, load_id=STRING)
        self._delimited = delimited
        self.loads = LoadStore(lake.spark, lake.table_path(name))
        self._revisions = LoadStore(lake.spark, f"{lake.table_path(name)}/_revisions")
        format_args = ("csv", LOSSLESS_READ_OPTIONS) if delimited else ("parquet",)
        lake.ensure_table(name, self._stored, *format_args, partition_by=["load_id"])
        if committed_ids := self.loads.finished():
            self._show(*committed_ids)

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return self.read_with_load_ids().select(*self._schema.names)

    def read_with_load_ids(self) -> DataFrame:
        """Read all committed loads, including the `load_id` column."""
        return self._lake.read_table(self._name)

    def stage(self, df: DataFrame, load_id: str) -> None:
        """Write a load without publishing it, overwriting any failed attempt."""
        self._write(df.to(self._schema), self.loads.path(load_id))

    def publish(self, load_id: str) -> None:
        """Commit a staged load and add its partition to the table."""
        self.loads.finish(load_id)
        self._show(load_id)

    def revise(self, df: DataFrame) -> None:
        """Fully replace each committed load whose `load_id` appears in `df` with its new rows."""
        revision = self._revisions.next_number()
        self._write(df.to(self._stored), self._revisions.path(revision), ["load_id"])
        self._revisions.finish(revision)
        self._show(*self._loads_of(revision).written())

    def unused_folders(self) -> list[str]:
        """Return the directories of uncommitted writes and of loads superseded by a revision."""
        revised_paths = self._revised_paths()
        committed_revisions = self._revisions.finished()
        active_paths = {
            revised_paths.get(load_id, self.loads.path(load_id))
            for load_id in self.loads.finished()
        }
        stores = [self.loads, *map(self._loads_of, committed_revisions)]
        written_paths = {
            store.path(load_id) for store in stores for load_id in store.written()
        }
        uncommitted_paths = map(
            self._revisions.path,
            set(self._revisions.written()).difference(committed_revisions),
        )
        return sorted([*(written_paths - active_paths), *uncommitted_paths])

    def _write(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        if self._delimited:
            write_delimited(df, path, "overwrite", partition_by=partition_by)
        else:
            repartition_for_write(df, partition_by).write.parquet(
                path, "overwrite", list(partition_by)
            )

    def _loads_of(self, revision: str) -> LoadStore:
        return LoadStore(self._lake.spark, self._revisions.path(revision))

    def _revised_paths(self) -> dict[str, str]:
        """Map each revised load ID to the directory of its latest revision."""
        stores = map(self._loads_of, self._revisions.finished())
        return {
            load_id: store.path(load_id)
            for store in stores
            for load_id in store.written()
        }

    def _show(self, *load_ids: str) -> None:
        revised_paths = self._revised_paths()
        table = self._lake.table_name(self._name)

        def build_partition_clause(load_id: str, keyword: str) -> str:
            path = revised_paths.get(load_id, self.loads.path(load_id))
            return f"PARTITION (load_id = {quote_sql_string(load_id)}) {keyword} {quote_sql_string(path)}"

        partitions = " ".join(
            build_partition_clause(load_id, "LOCATION") for load_id in load_ids
        )
        self._lake.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        for load_id in revised_paths.keys() & load_ids:
            self._lake.spark.sql(
                f"ALTER TABLE {table} {build_partition_clause(load_id, 'SET LOCATION')}"
            )
