"""Helpers for partitioning output, creating small DataFrames and reading optional paths."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.sources import folders


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files and split skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so tasks do not need to start Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str
) -> DataFrame:
    """Read `path` in schema column order. Return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.load(path, file_format, schema, **options).select(*schema.names)
