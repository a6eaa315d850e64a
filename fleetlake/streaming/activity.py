"""Streaming sessionization jobs for driver shifts and truck inactivity.

Both jobs store partial sessions and merge them on read. A late message is stored as another partial
session, so it can extend or bridge existing sessions no matter how long ago they appeared to end.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetlake.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    format_duration,
    time_bucket,
    truncate,
    is_within,
)
from fleetlake.operators.sessions import session_start
from fleetlake.schemas import BIGINT, TIMESTAMP, build_schema
from fleetlake.sources import folders
from fleetlake.sources.files import create_empty_df
from fleetlake.sources.messages import decode_messages
from fleetlake.streaming.job import (
    StreamJob,
    get_arrival_jitter,
    filter_within_clock_tolerance,
)
from fleetlake.streaming.replay import replay_messages
from fleetlake.streaming.sinks import MergeOnReadTable

REST_BETWEEN_SHIFTS = 10 * HOUR
SHIFT_LIMIT = 14 * HOUR
INACTIVITY_GAP = 30 * MINUTE


class PartialSessionStore:
    """Stores partial sessions, where inactivity longer than `gap` starts a new session.

    Partial sessions that start in the same `gap`-wide time bucket are merged on write, so the row
    count per key is bounded by the number of buckets, regardless of message volume.

    Args:
        schema: The key, start time and end time columns, followed by any additional columns.
        agg_functions: The aggregate function used to merge each additional column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        gap: timedelta,
        **agg_functions: Callable[[str], Column],
    ):
        key, start_col, end_col, *_ = schema.names
        functions = {start_col: F.min, end_col: F.max, **agg_functions}
        self._key = key
        self._aggregates = [
            function(name).alias(name) for name, function in functions.items()
        ]
        self._start = session_start([key], start_col, end_col, gap)
        bucket_start = truncate(start_col, gap)
        self.table = MergeOnReadTable(
            spark,
            path,
            schema,
            lambda partials: partials.groupBy(key, bucket_start).agg(*self._aggregates),
            part=time_bucket(bucket_start, DAY),
        )

    def sessions(self, extra_df: DataFrame | None = None) -> DataFrame:
        """Merge the stored partial sessions and any in `extra_df` into complete sessions."""
        partials = (
            self.table.read()
            if extra_df is None
            else self.table.read().unionByName(extra_df)
        )
        grouped = partials.withColumn("session", self._start).groupBy(
            self._key, "session"
        )
        return grouped.agg(*self._aggregates).drop("session")


class DriverShifts(StreamJob):
    """Builds driver shifts, split at rests of over ten hours, and flags those over the limit."""

    SCHEMA = build_schema(
        driver_id=BIGINT,
        shift_start=TIMESTAMP,
        shift_end=TIMESTAMP,
        message_count=BIGINT,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._pieces = PartialSessionStore(
            spark, self.output, self.SCHEMA, REST_BETWEEN_SHIFTS, message_count=F.sum
        )

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        partials = filter_within_clock_tolerance(stream).select(
            "driver_id", "event_ts", "event_ts", F.lit(1)
        )
        return partials.toDF(*self.SCHEMA.names).writeStream.foreachBatch(
            self._pieces.table.add
        )

    def result(self) -> DataFrame:
        over_limit = ~is_within("shift_start", "shift_end", SHIFT_LIMIT)
        return self._pieces.sessions().withColumn("over_limit", over_limit)


class SilentTrucks(StreamJob):
    """Reports trucks that were last seen moving and then sent no messages for over 30 minutes.

    Inactivity is measured against the latest arrival time in the feed, not the wall clock. A gap is
    therefore detected without waiting for the truck's next message, and job downtime causes no
    false alerts. Invalid messages also advance this time and are grouped under a null truck ID.

    A session stays in the state store until the watermark passes its end, and is then written out.
    Messages behind the watermark are written directly and retract any gap they invalidate.
    """

    SCHEMA = build_schema(
        truck_id=BIGINT,
        first_heard=TIMESTAMP,
        last_heard=TIMESTAMP,
        last_moving=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._pieces = PartialSessionStore(
            spark, self.output, self.SCHEMA, INACTIVITY_GAP, last_moving=F.max
        )

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        received_at = F.col("received_at")
        heartbeats = decode_messages(stream).select(
            F.when(F.col("is_valid"), F.col("truck_id")).alias("truck_id"),
            received_at.alias("first_heard"),
            received_at.alias("last_heard"),
            F.when(F.col("miles") > 0, received_at).alias("last_moving"),
        )
        closed_sessions = (
            heartbeats.withWatermark(
                "last_heard", format_duration(get_arrival_jitter(self.spark))
            )
            .groupBy(
                "truck_id",
                F.session_window("last_heard", format_duration(INACTIVITY_GAP)),
            )
            .agg(
                F.min("first_heard"),
                F.max("last_heard"),
                F.max("last_moving"),
                F.lit(True),
            )
            .drop("session_window")
        )
        combined = heartbeats.withColumn("has_ended", F.lit(False)).union(
            closed_sessions
        )
        return combined.writeStream.foreachBatch(self._store)

    def alerts(self) -> DataFrame:
        """Return the inactivity gaps that the job has persisted as the watermark passed them."""
        join_keys = ["truck_id", "last_heard"]
        return (
            self.result()
            .join(self._pieces.table.read(), join_keys, "left_semi")
            .select(*join_keys)
        )

    def result(self) -> DataFrame:
        sessions = self._pieces.sessions(self._open_sessions())
        latest_ts = sessions.agg(F.max("last_heard")).scalar()
        truck_window = Window.partitionBy("truck_id").orderBy("last_heard")
        ends_moving = F.isnotnull("truck_id") & (
            F.col("last_moving") == F.col("last_heard")
        )
        return (
            sessions.withColumn("resumed_at", F.lead("first_heard").over(truck_window))
            .where(
                ends_moving
                & ~is_within(
                    "last_heard", F.coalesce("resumed_at", latest_ts), INACTIVITY_GAP
                )
            )
            .select("truck_id", "last_heard", "resumed_at")
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("last_heard") <= self.watermark(batch_id)
        self._pieces.table.add(batch.where(F.col("has_ended") | is_late), batch_id)

    def _open_sessions(self) -> DataFrame:
        """Read the open sessions from the state store as of the last committed batch."""
        commits = folders.list_dir(self.spark, f"{self.checkpoint}/commits")
        batch_id = max((int(name) for name in commits if name.isdigit()), default=None)
        if batch_id is None:
            return create_empty_df(self.spark, self.SCHEMA)
        # Reading state needs Spark's state coordinator, which starts on first use of `streams`.
        _ = self.spark.streams.active
        state = self.spark.read.load(self.checkpoint, "statestore", batchId=batch_id)
        # State fields are named after their aggregate functions, so cast to rename by position.
        key_field, *agg_fields = self.SCHEMA
        value_schema = build_schema(
            key_field, state.schema["value"].dataType["session_window"], *agg_fields
        )
        open_sessions = state.select(F.col("value").cast(value_schema).alias("session"))
        return open_sessions.select("session.*").to(self.SCHEMA)


def stream_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return all shifts, flagging those over 14 hours."""
    return replay_messages(DriverShifts, spark, data_dir)


def stream_silent_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return moving trucks' inactivity gaps and any end times."""
    return replay_messages(SilentTrucks, spark, data_dir)
