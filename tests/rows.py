"""Helpers for building test rows. All names, addresses and numbers are synthetic."""

from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NOON = datetime(2024, 3, 20, 12, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_event(offset_minutes: float = 0, **overrides) -> dict:
    defaults = {
        "driver_id": 7,
        "truck_id": 3,
        "event_type": "Perfect Driving",
        "miles": 2,
    }
    location = {"longitude": -91.5, "latitude": 39.25, "route_name": "Route 7"}
    return {**defaults, **location, "event_ts": at(offset_minutes), **overrides}


def make_driver(driver_id: int | None, **overrides) -> dict:
    defaults = {
        "name": "Jo Doe",
        "ssn": 123456789,
        "location": "1 Elm St",
        "certified": "Y",
    }
    return {
        "driver_id": driver_id,
        **defaults,
        "wage_plan": "hours",
        "updated_at": NOON,
        **overrides,
    }


def frame(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from a list of dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by tuple, or by scalar for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return Counter(column_values[0] if len(column_values) == 1 else zip(*column_values))
