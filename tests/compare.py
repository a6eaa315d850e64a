"""Compare Spark results with what DuckDB computes from the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.schemas import TABLE_SCHEMAS
from fleetlake.specs import load_spec_sql


def run_sql(sql: str, data_dir: str, **results: DataFrame) -> pa.Table:
    """Run SQL in DuckDB over the input tables in `data_dir` and the given Spark results."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        for name, df in results.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_spec(df: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that a DataFrame equals the result of the SQL file `spec_name`."""
    assert_tables_equal(df.toArrow(), run_sql(load_spec_sql(spec_name), data_dir))
