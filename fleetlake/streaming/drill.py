"""Recovery drill for the live job: inject an index outage mid-batch, then restart the job."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.sources.documents import IndexStore, JsonIndexStore
from fleetlake.sources.scratch import new_scratch_path
from fleetlake.streaming.live import COUNTS, DETAILS_INDEX, LiveViolationJob, Lookups
from fleetlake.streaming.replay import Replay

logger = logging.getLogger(__name__)


class FailingIndexStore:
    """Index store wrapper that fails all writes to the index named by `unreachable`."""

    def __init__(self, indexes: IndexStore):
        self._indexes = indexes
        self.unreachable: str | None = None
        self.was_hit = False

    def publish(self, documents: DataFrame, index: str, partition: str) -> None:
        """Publish to the wrapped store, or raise `ConnectionError` if the index is unreachable."""
        if index == self.unreachable:
            self.was_hit = True
            raise ConnectionError(f"drill: index {index} is unreachable")
        self._indexes.publish(documents, index, partition)

    def read(self, spark: SparkSession, index: str, schema: StructType) -> DataFrame:
        """Read the successfully published documents from the wrapped store."""
        return self._indexes.read(spark, index, schema)


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the live job between its counts and details writes, restart it, and total both indexes.

    The per-driver totals match those of an uninterrupted run.
    """
    root = new_scratch_path(spark, "live")
    lookups = Lookups.stored(spark, data_dir)
    replay = Replay.of_messages(spark, data_dir)
    index_store = JsonIndexStore(f"{root}/indexes")
    failing_store = FailingIndexStore(index_store)
    try:
        with replay.running(
            LiveViolationJob(spark, root, lookups, failing_store)
        ) as query:
            while replay.deliver(query):
                failing_store.unreachable = DETAILS_INDEX.name
    except StreamingQueryException:
        if not failing_store.was_hit:
            raise
        logger.warning("the live job stopped before writing its details; restarting it")

    restarted_job = LiveViolationJob(spark, root, lookups, index_store)
    replay.play(restarted_job)
    count_totals, detail_totals = (
        restarted_job.merged(index)
        .groupBy("driver_id")
        .agg(F.sum("event_count").alias(name))
        for index, name in (
            (COUNTS, "counted_events"),
            (DETAILS_INDEX, "detailed_events"),
        )
    )
    return count_totals.join(detail_totals, "driver_id", "full")
