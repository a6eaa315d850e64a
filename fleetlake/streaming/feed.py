"""Ingestion jobs for the live feed: typed events, deduplicated violations and health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.clock import HOUR, MINUTE, truncate, is_within
from fleetlake.functions.columns import sum_columns
from fleetlake.functions.events import is_violation
from fleetlake.schemas import (
    BIGINT,
    EVENTS_SCHEMA,
    MESSAGES_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from fleetlake.sources.files import read_files
from fleetlake.sources.messages import decode_messages, parse_messages
from fleetlake.sources.scratch import cached, new_scratch_path
from fleetlake.sources.tables import stream_table
from fleetlake.streaming.job import StreamJob, deduplicate_stream
from fleetlake.streaming.replay import replay_messages
from fleetlake.streaming.sinks import BatchLog

LATENESS_THRESHOLD = 10 * MINUTE


class EventLogJob(StreamJob):
    """Parses valid messages into typed events and appends them to a Parquet table."""

    SCHEMA = build_schema(MESSAGES_SCHEMA["message_id"], *EVENTS_SCHEMA)

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        events = parse_messages(stream).select(*self.SCHEMA.names)
        return events.writeStream.format("parquet").option("path", self.output)

    def result(self) -> DataFrame:
        return read_files(self.spark, self.output, self.SCHEMA)


class ViolationDeduplicationJob(StreamJob):
    """Appends each violation once, regardless of how often or how late it is redelivered.

    This requires one small state entry per violation, which is never evicted.
    """

    SCHEMA = build_schema(
        driver_id=BIGINT,
        truck_id=BIGINT,
        event_type=STRING,
        route_name=STRING,
        event_ts=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._log = BatchLog(spark, self.output, self.SCHEMA)

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        new_violations = deduplicate_stream(
            parse_messages(stream).where(is_violation()), self.SCHEMA.names
        )
        return new_violations.writeStream.outputMode("update").foreachBatch(
            self._log.append
        )

    def result(self) -> DataFrame:
        return self._log.read()


def compute_hourly_health(decoded: DataFrame) -> DataFrame:
    """Count total, invalid, missing-timestamp, late and early messages per UTC arrival hour."""
    is_valid = F.col("is_valid")
    return decoded.groupBy(truncate("received_at", HOUR).alias("hour_start")).agg(
        F.count("*").alias("message_count"),
        F.count_if(~is_valid).alias("invalid_count"),
        F.count_if(is_valid & F.isnull("event_ts")).alias("untimed_count"),
        F.count_if(
            is_valid & ~is_within("event_ts", "received_at", LATENESS_THRESHOLD)
        ).alias("late_count"),
        F.count_if(is_valid & (F.col("received_at") < F.col("event_ts"))).alias(
            "early_count"
        ),
    )


class FeedHealthJob(StreamJob):
    """Records hourly data quality metrics and writes invalid messages unchanged to `quarantine`."""

    COUNTS = (
        "message_count",
        "invalid_count",
        "untimed_count",
        "late_count",
        "early_count",
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = build_schema(
            hour_start=TIMESTAMP, **dict.fromkeys(self.COUNTS, BIGINT)
        )
        self._counts = BatchLog(spark, self.output, schema)
        self.quarantine = BatchLog(spark, f"{root}/quarantine", MESSAGES_SCHEMA)

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        decoded = decode_messages(stream).select(
            *MESSAGES_SCHEMA.names, "event_ts", "is_valid"
        )
        return decoded.writeStream.foreachBatch(self._record)

    def result(self) -> DataFrame:
        return self._counts.read().groupBy("hour_start").agg(*sum_columns(*self.COUNTS))

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._counts.append(compute_hourly_health(batch), batch_id)
            self.quarantine.append(batch.where(~F.col("is_valid")), batch_id)


def stream_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded messages into typed events, dropping malformed messages."""
    job = EventLogJob(spark, new_scratch_path(spark, "job"))
    return job.work_off(stream_table(spark, data_dir, "event_messages"))


def stream_distinct_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return deduplicated violations with route and event time."""
    return replay_messages(ViolationDeduplicationJob, spark, data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return hourly data quality metrics."""
    return replay_messages(FeedHealthJob, spark, data_dir)
