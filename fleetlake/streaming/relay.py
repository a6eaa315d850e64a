"""Publish event files to the live queue as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.functions.clock import format_utc
from fleetlake.functions.columns import all_not_null
from fleetlake.plans.curation import EVENT_DIALECT, stored_event_files
from fleetlake.schemas import EVENTS_SCHEMA, STRING, build_schema
from fleetlake.sources.csv_files import parse_lines
from fleetlake.sources.files import read_files
from fleetlake.sources.scratch import new_scratch_path
from fleetlake.streaming.job import StreamJob


def convert_lines_to_payloads(lines_df: DataFrame) -> DataFrame:
    """Convert each well-formed `line` that has all required fields to a message `payload`.

    Numbers keep their original formatting. Messages have no quoting, so commas in strings become
    spaces. Null miles are written as `na`, because a trailing empty field would not be counted.
    """
    has_required_fields = all_not_null(
        "driver_id", "truck_id", "event_type", "longitude", "latitude"
    )
    parsed_df = parse_lines(lines_df, EVENTS_SCHEMA, EVENT_DIALECT, with_texts=True)
    valid_df = parsed_df.where(F.isnull("fault") & has_required_fields)
    fields = {
        name: F.translate(F.col("texts")[name], ",", " ")
        for name in EVENTS_SCHEMA.names
    }
    fields |= {
        "event_ts": format_utc("event_ts"),
        "miles": F.coalesce(fields["miles"], F.lit("na")),
    }
    return valid_df.select(
        F.array_join(F.array(*fields.values()), ",", "").alias("payload")
    )


def read_line_folder(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a directory of incoming event files as a stream with a single `line` column."""
    return spark.readStream.load(
        path, "text", recursiveFileLookup=True, **options
    ).toDF("line")


class FileRelayJob(StreamJob):
    """Publishes each valid line of a stream exactly once to the live job's payload directory."""

    def plan(self, stream: DataFrame) -> DataStreamWriter:
        return (
            convert_lines_to_payloads(stream)
            .writeStream.format("text")
            .option("path", self.output)
        )

    def result(self) -> DataFrame:
        return read_files(self.spark, self.output, build_schema(payload=STRING), "text")


def stream_file_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages produced by relaying the event files to the live queue."""
    job = FileRelayJob(spark, new_scratch_path(spark, "job"))
    return job.work_off(read_line_folder(spark, stored_event_files(spark, data_dir)))
