"""Library-specific Spark settings. Set them like any Spark config, for example with `--conf`."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer-valued Spark session setting."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count before a key may be split into slices for a window calculation.
MIN_SLICE_ROWS = IntSetting("spark.fleetlake.minSliceRows", 5000)

# Target number of rows per task for large sorts and aggregations.
ROWS_PER_TASK = IntSetting("spark.fleetlake.rowsPerTask", 250_000)

# Approximate maximum number of graph edges per task.
EDGES_PER_TASK = IntSetting("spark.fleetlake.edgesPerTask", 500_000)

# Minimum number of micro-batches used to replay a recorded feed.
REPLAY_BATCHES = IntSetting("spark.fleetlake.replayBatches", 3)

# Typical lag between queue partitions, added to watermark delays.
# Messages that arrive even later take a slower path that produces the same result.
ARRIVAL_JITTER_SECONDS = IntSetting("spark.fleetlake.arrivalJitterSeconds", 60)
