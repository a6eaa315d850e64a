"""Alerts for closely spaced violations, emitted in the micro-batch that detects them.

Alerts are append-only, so the cost of a batch does not grow with the job's history. Another nearby
violation may emit the same alert again, so alerts are deduplicated on read.
"""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fleetlake.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    format_duration,
    shift,
    time_bucket,
    is_within,
)
from fleetlake.functions.events import is_violation
from fleetlake.schemas import BIGINT, EVENTS_SCHEMA, STRING, TIMESTAMP, build_schema
from fleetlake.sources.scratch import cached
from fleetlake.streaming.job import (
    CLOCK_TOLERANCE,
    StreamJob,
    get_arrival_jitter,
    filter_within_clock_tolerance,
)
from fleetlake.streaming.replay import replay_messages
from fleetlake.streaming.sinks import BatchLog, MergeOnReadTable

ALERT_WINDOW = 10 * MINUTE
BURST_SIZE = 3
SPEEDING_TYPE = "Overspeed"


class AlertJob(StreamJob):
    """Base class for jobs that emit alerts from each key's recent violations, held in state.

    The watermark evicts old state, so violations are also stored in hourly partitions. A violation
    that arrives behind the watermark is matched against the stored ones around its event time.
    """

    KEYS: ClassVar[tuple[str, ...]]
    SCHEMA: ClassVar[StructType]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._alerts = BatchLog(spark, self.output, self.SCHEMA)
        self._columns = [*self.KEYS, "event_ts", "event_type"]
        schema = build_schema(*(EVENTS_SCHEMA[name] for name in self._columns))
        hour = time_bucket("event_ts", HOUR)
        self._stored = MergeOnReadTable(
            spark, f"{root}/violations", schema, DataFrame.distinct, hour
        )

    @abstractmethod
    def alerts_in(self, windows: DataFrame) -> DataFrame:
        """Return alerts for updated windows, given all `violations` and this batch's (`fresh`)."""

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        violations = (
            filter_within_clock_tolerance(stream)
            .where(is_violation())
            .select(*self._columns)
        )
        # Event time can lead or trail arrival time by at most the clock tolerance. With a delay of
        # twice the tolerance, events only fall behind the watermark when the feed itself lags.
        watermark_delay = format_duration(
            2 * CLOCK_TOLERANCE + get_arrival_jitter(self.spark)
        )
        windows = self._spans(violations.withWatermark("event_ts", watermark_delay))
        combined = windows.unionByName(violations, allowMissingColumns=True)
        return combined.writeStream.outputMode("update").foreachBatch(
            self._raise_alerts
        )

    def _spans(self, violations: DataFrame) -> DataFrame:
        """Collect distinct `violations` per key for the window at `span_start` and the one before.

        Event times are whole seconds, so a set has at most one entry per second and event type,
        regardless of the key's message volume. Sets are partially aggregated before the shuffle.
        """
        sliding_window = F.window(
            "event_ts", format_duration(2 * ALERT_WINDOW), format_duration(ALERT_WINDOW)
        )
        return (
            violations.groupBy(*self.KEYS, sliding_window)
            .agg(F.collect_set(F.struct("event_ts", "event_type")).alias("violations"))
            .select(
                *self.KEYS,
                shift("window.start", ALERT_WINDOW).alias("span_start"),
                "violations",
            )
        )

    def _raise_alerts(self, batch: DataFrame, batch_id: int) -> None:
        window_keys = [*self.KEYS, "span_start"]
        is_expired = shift("span_start", ALERT_WINDOW) <= self.watermark(batch_id)
        with cached(batch):
            violations = batch.where(F.isnull("span_start")).select(*self._columns)
            self._stored.add(violations, batch_id)
            batch_windows = self._spans(violations).withColumnRenamed(
                "violations", "fresh"
            )
            windows = batch.where(~is_expired).select(*window_keys, "violations")

            boundary_hours = (
                time_bucket(shift("span_start", sign * ALERT_WINDOW), HOUR)
                for sign in (-1, 1)
            )
            late_hours = (
                batch_windows.where(is_expired)
                .select(F.explode(F.array(*boundary_hours)))
                .distinct()
            )
            if hours := [hour for (hour,) in late_hours.collect()]:
                windows = windows.union(
                    self._spans(self._stored.read(hours)).where(is_expired)
                )
            self._alerts.append(
                self.alerts_in(windows.join(batch_windows, window_keys)), batch_id
            )


class ViolationBurstJob(AlertJob):
    """Alerts on each violation that is at least the third for a driver and truck in ten minutes."""

    KEYS = ("driver_id", "truck_id")
    SCHEMA = build_schema(
        driver_id=BIGINT, truck_id=BIGINT, alert_ts=TIMESTAMP, violation_count=BIGINT
    )

    def alerts_in(self, windows: DataFrame) -> DataFrame:
        window_keys = [*self.KEYS, "span_start"]
        window_spec = Window.partitionBy(*window_keys).orderBy(
            F.unix_seconds("event_ts")
        )
        rolling_count = F.count("*").over(
            window_spec.rangeBetween(-ALERT_WINDOW // SECOND, 0)
        )
        return (
            windows.where(F.size("violations") >= BURST_SIZE)
            .select(*window_keys, F.inline("violations"))
            .withColumns(
                {"violation_count": rolling_count, "alert_ts": F.col("event_ts")}
            )
            .where(F.col("violation_count") >= BURST_SIZE)
            .where(F.col("alert_ts") >= F.col("span_start"))
        )

    def result(self) -> DataFrame:
        alerts = self._alerts.read().groupBy(*self.KEYS, "alert_ts")
        return alerts.agg(F.max("violation_count").alias("violation_count"))


class OverspeedFollowUpJob(AlertJob):
    """Pairs speeding events with the truck's non-speeding violations in the next ten minutes."""

    KEYS = ("truck_id",)
    SCHEMA = build_schema(
        truck_id=BIGINT,
        overspeed_ts=TIMESTAMP,
        follow_up_type=STRING,
        follow_up_ts=TIMESTAMP,
    )

    def alerts_in(self, windows: DataFrame) -> DataFrame:
        follow_up = F.col("follow_up")

        def is_follow_up_candidate(violation: Column) -> Column:
            in_window = violation.event_ts >= F.col("span_start")
            return in_window & (violation.event_type != SPEEDING_TYPE)

        def is_matching_overspeed(violation: Column) -> Column:
            start = violation.event_ts
            end = follow_up.event_ts
            is_shortly_before = (start < end) & is_within(start, end, ALERT_WINDOW)
            has_new_event = F.arrays_overlap("fresh", F.array(violation, follow_up))
            return (
                is_shortly_before
                & (violation.event_type == SPEEDING_TYPE)
                & has_new_event
            )

        return (
            windows.withColumn(
                "follow_up", F.explode(F.filter("violations", is_follow_up_candidate))
            )
            .withColumn(
                "overspeed", F.explode(F.filter("violations", is_matching_overspeed))
            )
            .select(
                "truck_id",
                F.col("overspeed.event_ts").alias("overspeed_ts"),
                follow_up.event_type.alias("follow_up_type"),
                follow_up.event_ts.alias("follow_up_ts"),
            )
        )

    def result(self) -> DataFrame:
        return self._alerts.read().distinct()


def stream_violation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return violation burst alerts per driver and truck."""
    return replay_messages(ViolationBurstJob, spark, data_dir)


def stream_overspeed_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return speeding events with their follow-up violations."""
    return replay_messages(OverspeedFollowUpJob, spark, data_dir)
