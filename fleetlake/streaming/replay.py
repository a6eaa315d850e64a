"""Replay a recorded feed through a streaming job as micro-batches, in its original order."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.session import using_settings
from fleetlake.settings import REPLAY_BATCHES
from fleetlake.sources import folders
from fleetlake.sources.scratch import new_scratch_path
from fleetlake.sources.tables import load_table
from fleetlake.streaming.job import StreamJob

_ROWS_PER_CORE = 5_000_000
_QUANTILES = 1200


def _get_replay_settings(spark: SparkSession) -> dict[str, str]:
    partitions_key = "spark.sql.shuffle.partitions"
    return {
        # The next batch follows immediately, so no empty batch is needed to advance the watermark.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # State store partitions are never coalesced, so default to the number of cores.
        partitions_key: spark.conf.get(
            partitions_key, str(spark.sparkContext.defaultParallelism)
        ),
    }


class Replay:
    """Splits recorded rows into batches and moves them to a watched directory one at a time.

    Args:
        arrival_order: A numeric column that increases with arrival order.
        boundaries: The `arrival_order` values at which a new batch starts. Batch `n` holds the rows
            that are at or past exactly `n` boundaries.
        root: A new directory for the batches. Defaults to one in the session's scratch directory.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_order: Column,
        boundaries: Sequence[int],
        root: str = "",
    ):
        self._spark = df.sparkSession
        root = root or new_scratch_path(self._spark, "replay")
        self._pending = f"{root}/pending"
        self._inbox = f"{root}/inbox"
        crossed_boundaries = F.filter(
            F.lit(list(boundaries)).cast("array<bigint>"),
            lambda boundary: boundary <= arrival_order,
        )
        batched_df = df.withColumn("delivery", F.size(crossed_boundaries))
        batched_df.write.parquet(self._pending, partitionBy="delivery")
        folders.make_dirs(self._spark, self._inbox)
        self._deliveries = iter(range(len(boundaries) + 1))
        self.stream = self._spark.readStream.load(
            self._inbox, "parquet", df.schema, recursiveFileLookup=True
        )

    @classmethod
    def in_order_of(cls, df: DataFrame, arrival_order: Column, root: str = "") -> Self:
        """Split rows into batches of roughly equal size, using more batches for larger inputs."""
        spark = df.sparkSession
        probabilities = F.expr(
            f"array({', '.join(f'{n / _QUANTILES}D' for n in range(_QUANTILES))})"
        )
        row_count, quantiles = df.agg(
            F.count("*"), F.percentile_approx(arrival_order, probabilities)
        ).first()
        rows_per_batch = _ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        num_batches = max(REPLAY_BATCHES.value(spark), row_count // rows_per_batch)
        quantile_indices = (
            {n * _QUANTILES // num_batches for n in range(1, num_batches)}
            if quantiles
            else ()
        )
        return cls(
            df,
            arrival_order,
            sorted({quantiles[index] for index in quantile_indices}),
            root,
        )

    @classmethod
    def of_messages(cls, spark: SparkSession, data_dir: str, root: str = "") -> Self:
        """Create a replay of the queue recorded in the `event_messages` input table."""
        messages_df = load_table(spark, data_dir, "event_messages")
        return cls.in_order_of(messages_df, F.unix_micros("received_at"), root)

    @contextmanager
    def running(self, job: StreamJob) -> Iterator[StreamingQuery]:
        """Run a job on this feed for the duration of a `with` block."""
        with using_settings(self._spark, _get_replay_settings(self._spark)):
            query = job.start(self.stream, interval=timedelta(0))
        try:
            yield query
        finally:
            query.stop()

    def deliver(self, query: StreamingQuery) -> bool:
        """Publish the next batch and wait until it is processed. Return False if none was left."""
        batch_index = next(self._deliveries, None)
        if batch_index is None:
            return False
        source_path = f"{self._pending}/delivery={batch_index}"
        if folders.exists(self._spark, source_path):
            folders.move(self._spark, source_path, f"{self._inbox}/{batch_index}")
        query.processAllAvailable()
        return True

    def play(self, job: StreamJob) -> None:
        """Run a job until it has processed any uncommitted batch and all remaining batches."""
        with self.running(job) as query:
            query.processAllAvailable()
            while self.deliver(query):
                pass


def replay_messages(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a new job over the whole recorded queue and return its result."""
    job = job_type(spark, new_scratch_path(spark, "job"))
    Replay.of_messages(spark, data_dir).play(job)
    return job.result()
