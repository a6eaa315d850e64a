"""Base class and shared helpers for streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlake.functions.clock import (
    HOUR,
    MICROSECOND,
    SECOND,
    format_duration,
    elapsed,
)
from fleetlake.session import using_settings
from fleetlake.settings import ARRIVAL_JITTER_SECONDS
from fleetlake.sources.messages import parse_messages

BATCH_INTERVAL = 10 * SECOND

# A larger difference between event time and arrival time indicates a stale message or clock skew.
CLOCK_TOLERANCE = HOUR

# Keep hot keys from stalling a batch: split skewed joins even at the cost of an extra shuffle, and
# merge sessions within each partition before the shuffle.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# State grows with the fleet, so keep it on disk instead of the heap. Session config overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that persists its output and resumes without data loss or duplicates.

    Args:
        root: The directory for the job's checkpoint and output. Reuse it to resume.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.checkpoint = f"{root}/checkpoint"
        self.output = f"{root}/output"

    @abstractmethod
    def plan(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the input stream and return a writer for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results so far. Can be called from any session, during or after a run."""

    def start(
        self, stream: DataFrame, interval: timedelta | None = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, or if None, process available data and stop."""
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": format_duration(interval)}
        )
        writer = self.plan(stream).trigger(**trigger)
        state_settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        with using_settings(self.spark, _SKEW_SETTINGS | state_settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def work_off(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream, interval=None).awaitTermination()
        return self.result()

    def watermark(self, batch_id: int) -> Column:
        """Return a started batch's watermark. Stateful operators may drop rows at or before it."""
        _, metadata = self.spark.read.text(
            f"{self.checkpoint}/offsets/{batch_id}"
        ).take(2)
        return F.timestamp_millis(F.lit(json.loads(metadata.value)["batchWatermarkMs"]))


def get_arrival_jitter(spark: SparkSession) -> timedelta:
    """Return how far arrival times are expected to be out of order across batches."""
    return max(ARRIVAL_JITTER_SECONDS.value(spark), 1) * SECOND


def filter_within_clock_tolerance(messages: DataFrame) -> DataFrame:
    """Parse messages and keep those whose event time is within the clock tolerance of arrival."""
    delay = elapsed("event_ts", "received_at")
    return parse_messages(messages).where(
        F.abs(delay) <= CLOCK_TOLERANCE // MICROSECOND
    )


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each combination of `columns` once, in the batch where it first appears.

    Requires update mode. Unlike `dropDuplicates`, aggregation merges duplicates before the shuffle.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
