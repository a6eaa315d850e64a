"""General helpers for selecting and aggregating."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*names: str) -> Column:
    """Return whether all of the named columns are non-null."""
    return reduce(and_, map(F.isnotnull, names), F.lit(True))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match `condition`, defaulting to 0."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each named column to combine partial aggregates, preserving the column names."""
    return [F.sum(name).alias(name) for name in names]


def with_pushdown_barrier(*columns: Column) -> Column:
    """Project expensive `columns` so that downstream filters reuse the computed values.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    re-parse a line for every field tested. It does not push such a filter below a generator.
    """
    return F.inline(F.array(F.struct(*columns)))
