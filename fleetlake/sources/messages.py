"""Streaming sources and payload parsing for the live event queue.

Every source returns the columns `message_id`, `received_at`, `message_key` and `payload`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import with_pushdown_barrier, all_not_null
from fleetlake.functions.parsing import parse_value
from fleetlake.schemas import EVENTS_SCHEMA, MESSAGES_SCHEMA, STRING

_PARTITION_BITS = 16
_REQUIRED_FIELDS = ("driver_id", "truck_id", "longitude", "latitude")


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int = 50_000_000,
    options: Mapping[str, str] | None = None,
    connector: str = "kafka",
) -> DataFrame:
    """Subscribe to Kafka topics. Requires the `spark-sql-kafka` connector.

    Args:
        max_offsets_per_trigger: Maximum messages per micro-batch when processing a backlog.
        options: Additional connector options, such as credentials.
        connector: Name of the Spark data source.
    """
    reader = spark.readStream.format(connector).option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    kafka_df = reader.options(**(options or {})).load(
        subscribe=",".join(topics),
        startingOffsets=starting_offsets,
        maxOffsetsPerTrigger=max_offsets_per_trigger,
    )
    return from_kafka_records(kafka_df, topics)


def from_kafka_records(kafka_df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to messages with unique IDs that increase within a topic partition."""
    topic_index = F.array_position(F.lit(sorted(topics)), F.col("topic")) - 1
    sequence = F.col("offset") * len(topics) + topic_index
    return kafka_df.select(
        (F.shiftleft(sequence, _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
    )


def read_message_folder(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream recorded messages from a directory of Parquet files."""
    return spark.readStream.load(
        path, "parquet", MESSAGES_SCHEMA, recursiveFileLookup=True, **options
    )


def read_payload_folder(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream messages from a directory of text files with one payload per line.

    `received_at` is the file's modification time. Duplicate lines within a file share an ID.
    """
    lines_df = spark.readStream.load(path, "text", recursiveFileLookup=True, **options)
    return lines_df.select(
        F.xxhash64("_metadata.file_path", "value").alias("message_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit(None).cast("string").alias("message_key"),
        F.col("value").alias("payload"),
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the parsed event columns and an `is_valid` flag to a batch or streaming DataFrame.

    A payload holds comma-separated event fields, with no quoting or padding. It is valid if it has
    all eight fields, excluding trailing empty ones, and its IDs and coordinates are numeric. An
    unparseable time or distance just becomes null, and extra fields are ignored.
    """
    num_fields = len(EVENTS_SCHEMA)
    fields = F.col("_fields")
    string_cols, typed_cols = [], []
    for i, field in enumerate(EVENTS_SCHEMA):
        value = parse_value(F.get(fields, i), field.dataType, zoned_times=False)
        (string_cols if field.dataType == STRING else typed_cols).append(
            value.alias(field.name)
        )
    is_valid = (F.size(fields) >= num_fields) & all_not_null(*_REQUIRED_FIELDS)
    payload = F.expr("TRIM(TRAILING ',' FROM payload)")
    return (
        messages_df.withColumn("_fields", F.split(payload, ",", num_fields + 1))
        # Keep strings outside the barrier so event type filters are pushed down ahead of parsing.
        .select("*", *string_cols, with_pushdown_barrier(*typed_cols)).select(
            *messages_df.columns, *EVENTS_SCHEMA.names, is_valid.alias("is_valid")
        )
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse valid messages into events, keeping `message_id` and `received_at`."""
    valid_df = decode_messages(messages_df).where("is_valid")
    return valid_df.select("message_id", "received_at", *EVENTS_SCHEMA.names)
