"""Idempotent Parquet sinks for `foreachBatch`. Rewriting a batch after a restart has no effect."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.operators.selection import max_row_per_key
from fleetlake.schemas import BIGINT, build_schema
from fleetlake.sources import folders
from fleetlake.sources.files import repartition_for_write, create_empty_df
from fleetlake.sources.load_tables import LoadStore

COMPACTION_INTERVAL_BATCHES = 60


class MergeOnReadTable:
    """A table that stores each batch as a delta, so write cost depends only on the batch size.

    Deltas are merged on read. An *epoch* is `compact_every` batches. After each epoch, its batches
    are compacted into a new generation of the affected partitions; other partitions are unchanged.
    Nothing is rewritten in place, and superseded directories are retained for one more epoch to
    protect concurrent readers. They are then deleted, but only if created by this table in this run.

    Args:
        merge: Reduces rows to fewer rows of the same schema. Must be associative: merging
            incrementally must give the same result as merging all at once.
        part: An integer partition key, such as a day. Rows that merge must share the same value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        part: Column | None = None,
        compact_every: int = COMPACTION_INTERVAL_BATCHES,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._part = F.lit(0) if part is None else part
        self._compact_every = compact_every
        self._generations = LoadStore(spark, f"{path}/merged")
        self._own = folders.OwnedFolders(spark)
        self._replaced: list[str] = []

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch. Negative IDs are for rows that exist before the stream starts."""
        epoch = f"{max(batch_id, 0) // self._compact_every:08d}"
        if int(epoch) and self._generations.is_due(epoch):
            self._compact(epoch)
        self._own.claim(self._turn_folder(epoch))
        batch_store = LoadStore(self._spark, self._turn_folder(epoch))
        if (batch_name := str(batch_id)) in batch_store.finished():
            # A stateful batch commits its state only if it is evaluated.
            batch_df.write.save(format="noop", mode="append")
        else:
            self._merged(batch_df.to(self._schema)).write.parquet(
                batch_store.path(batch_name), "overwrite"
            )
            batch_store.finish(batch_name)

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Return the merged rows of all committed batches, optionally filtered by partition."""
        generation = self._generations.last()
        partition_paths = self._parts(generation)
        selected_paths = [
            path
            for partition, path in partition_paths.items()
            if parts is None or partition in parts
        ]
        df = self._files(
            [*selected_paths, *self._batches(self._turns_since(generation))]
        )
        return self._merged(
            df if parts is None else df.where(self._part.isin(list(parts)))
        )

    def _turn_folder(self, epoch: str) -> str:
        return f"{self._path}/batches/{epoch}"

    def _turns_since(self, generation: str) -> list[str]:
        epochs = folders.list_dir(self._spark, f"{self._path}/batches")
        return [self._turn_folder(epoch) for epoch in epochs if epoch >= generation]

    def _batches(self, epoch_paths: list[str]) -> list[str]:
        batch_stores = (
            LoadStore(self._spark, epoch_path) for epoch_path in epoch_paths
        )
        return [store.path(name) for store in batch_stores for name in store.finished()]

    def _parts(self, generation: str) -> dict[int, str]:
        """Return the latest path of each partition as of the given generation."""
        paths = (
            self._generations.path(n)
            for n in self._generations.present()
            if n <= generation
        )
        return {
            int(name.removeprefix("part=")): f"{path}/{name}"
            for path in paths
            for name in folders.list_dir(self._spark, path)
            if name.startswith("part=")
        }

    def _files(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*self._schema.names)

    def _compact(self, epoch: str) -> None:
        """Compact the batches before `epoch` into a new generation."""
        generation = self._generations.last()
        epoch_paths = self._turns_since(generation)
        partition_paths = self._parts(generation)
        changes_df = self._files(self._batches(epoch_paths))
        affected_partitions = [
            partition
            for (partition,) in changes_df.select(self._part).distinct().collect()
        ]
        stale_paths = [
            partition_paths.pop(partition)
            for partition in affected_partitions
            if partition in partition_paths
        ]
        compacted_df = self._merged(
            changes_df.union(self._files(stale_paths))
        ).withColumn("part", self._part)
        self._own.claim(self._generations.path(epoch))
        repartition_for_write(compacted_df, ["part"]).write.parquet(
            self._generations.path(epoch), "overwrite", "part"
        )
        self._generations.finish(epoch)

        def get_generation_paths(paths: Collection[str]) -> set[str]:
            return {path.rpartition("/")[0] for path in paths}

        self._own.remove(self._replaced)
        self._replaced = [
            *epoch_paths,
            *get_generation_paths(stale_paths)
            - get_generation_paths(partition_paths.values()),
        ]


class BatchLog:
    """An append-only table. Each epoch's batches are compacted once and never rewritten."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        epoch = F.floor(F.col("batch_id") / COMPACTION_INTERVAL_BATCHES)
        storage_schema = build_schema(*schema, batch_id=BIGINT)
        self._table = MergeOnReadTable(
            spark, path, storage_schema, lambda df: df, epoch
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch to the table."""
        self._table.add(batch_df.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._table.read().drop("batch_id")


class UpsertTable:
    """A table with one row per key, where upsert cost depends only on the number of changed rows.

    Args:
        winner_by: Ordering columns for deduplication. The row with the greatest values is kept,
            which by default is the row from the latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        winner_by: Sequence[str] = ("batch_id",),
        compact_every: int = COMPACTION_INTERVAL_BATCHES,
    ):
        self._table = MergeOnReadTable(
            spark,
            path,
            build_schema(*schema, batch_id=BIGINT),
            lambda df: max_row_per_key(df, keys, winner_by),
            compact_every=compact_every,
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch by key and upsert it."""
        self._table.add(batch_df.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read().drop("batch_id")
