"""Readers for the fleet's input tables, each stored as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import TABLE_SCHEMAS

_BATCH_BYTES_PER_CORE = 256 << 20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table directly from its files, for jobs that do not depend on row order."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The streaming file source accepts a single file only through a glob pattern.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.load(
        pattern, "parquet", TABLE_SCHEMAS[name], maxBytesPerTrigger=batch_bytes
    )


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
