"""Continuously updated tables: driver scores, truck positions and route violation rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.clock import HOUR, MINUTE, time_bucket, truncate
from fleetlake.functions.columns import sum_columns
from fleetlake.functions.events import is_idle, is_violation
from fleetlake.functions.geo import has_valid_position
from fleetlake.schemas import BIGINT, EVENTS_SCHEMA, STRING, TIMESTAMP, build_schema
from fleetlake.sources.messages import parse_messages
from fleetlake.streaming.job import (
    StreamJob,
    deduplicate_stream,
    filter_within_clock_tolerance,
)
from fleetlake.streaming.replay import replay_messages
from fleetlake.streaming.sinks import MergeOnReadTable, UpsertTable


class DriverScoreboardJob(StreamJob):
    """Maintains one cumulative safety record per driver.

    Each batch writes per-driver increments without reading existing totals. Stateful deduplication
    identifies new driver-truck pairs, which gives an exact distinct truck count without keeping a
    set of trucks per driver. For the shared login, that set would contain much of the fleet.
    """

    AMOUNTS = ("message_count", "violation_count", "truck_count", "driven_miles")
    SCHEMA = build_schema(
        driver_id=BIGINT, **dict.fromkeys(AMOUNTS, BIGINT), last_violation_ts=TIMESTAMP
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._board = MergeOnReadTable(spark, self.output, self.SCHEMA, self._add_up)

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        events = parse_messages(stream)
        message_metrics = events.select(
            "driver_id",
            F.lit(1).alias("message_count"),
            is_violation().cast("int").alias("violation_count"),
            F.greatest("miles", F.lit(0)).alias("driven_miles"),
            F.when(is_violation(), F.col("event_ts")).alias("last_violation_ts"),
        )
        new_pairs = deduplicate_stream(events, ["driver_id", "truck_id"])
        truck_counts = new_pairs.select("driver_id", F.lit(1).alias("truck_count"))
        increments = message_metrics.unionByName(
            truck_counts, allowMissingColumns=True
        ).fillna(0)
        return increments.writeStream.outputMode("update").foreachBatch(self._board.add)

    def result(self) -> DataFrame:
        return self._board.read()

    def _add_up(self, increments: DataFrame) -> DataFrame:
        last_violation_ts = F.max("last_violation_ts").alias("last_violation_ts")
        return increments.groupBy("driver_id").agg(
            *sum_columns(*self.AMOUNTS), last_violation_ts
        )


class TruckPositionJob(StreamJob):
    """Upserts each truck's latest valid position. Older events arriving late never overwrite it."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = build_schema(*EVENTS_SCHEMA, message_id=BIGINT)
        self._table = UpsertTable(
            spark,
            self.output,
            schema,
            ["truck_id"],
            winner_by=["event_ts", "message_id"],
        )

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        positions = parse_messages(stream).where(
            F.isnotnull("event_ts") & has_valid_position()
        )
        return positions.writeStream.foreachBatch(self._table.upsert)

    def result(self) -> DataFrame:
        output_cols = [
            "truck_id",
            "driver_id",
            "longitude",
            "latitude",
            "route_name",
            "event_ts",
        ]
        return self._table.read().select(*output_cols, is_idle().alias("is_idle"))


class RouteWindowJob(StreamJob):
    """Maintains each route's violation rate over one-hour windows that slide every 15 minutes.

    Each batch writes counts per 15-minute bucket, and a window sums four buckets. This needs no
    state or watermark, so arbitrarily late messages are counted. Past hours are not rewritten.
    """

    COUNTS = ("message_count", "violation_count")
    QUARTERS = build_schema(
        quarter=TIMESTAMP, route_name=STRING, **dict.fromkeys(COUNTS, BIGINT)
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._quarters = MergeOnReadTable(
            spark,
            self.output,
            self.QUARTERS,
            lambda counts: counts.groupBy("quarter", "route_name").agg(
                *sum_columns(*self.COUNTS)
            ),
            part=time_bucket("quarter", HOUR),
        )

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        counts = filter_within_clock_tolerance(stream).select(
            truncate("event_ts", 15 * MINUTE),
            "route_name",
            F.lit(1),
            is_violation().cast("int"),
        )
        return counts.toDF(*self.QUARTERS.names).writeStream.foreachBatch(
            self._quarters.add
        )

    def result(self) -> DataFrame:
        window = F.window("quarter", "1 hour", "15 minutes")
        return (
            self._quarters.read()
            .withColumn("window_start", window.start)
            .groupBy("window_start", "route_name")
            .agg(*sum_columns(*self.COUNTS))
            .where(F.col("violation_count") > 0)
            .withColumn(
                "violation_rate", F.col("violation_count") / F.col("message_count")
            )
        )


def stream_driver_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return each driver's cumulative safety record."""
    return replay_messages(DriverScoreboardJob, spark, data_dir)


def stream_truck_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return each truck's last position, driver and idle state."""
    return replay_messages(TruckPositionJob, spark, data_dir)


def stream_route_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return nonzero route violation rates per sliding window."""
    return replay_messages(RouteWindowJob, spark, data_dir)
