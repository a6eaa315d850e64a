"""Sessionization: group each key's activity into sessions separated by inactivity gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import time_bucket, is_within
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.tasks import repartition_for_size
from fleetlake.sources.scratch import materialize


def session_start(
    keys: Sequence[str], start_col: str, end_col: str, gap: timedelta
) -> Column:
    """Return the session start time for each row's interval from `start_col` to `end_col`.

    Intervals may overlap. Each key's rows are sorted in one task, so each key must have few rows.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(
        F.when(is_within(prev_max_end, start_col, gap), None).otherwise(
            F.col(start_col)
        )
    ).over(window)


def with_session_start(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add each row's session start time. Inactivity longer than `gap` starts a new session.

    A row's `start_col` and `end_col` must fall in the same `time_bucket` of width `gap`; for point
    events, pass the same column for both. Rows in a bucket always share a session, so only the
    buckets are sorted. The bucket count per key is bounded by the time range, regardless of volume.

    Args:
        row_count: Estimated number of rows, used for repartitioning. Omit it if a (key, bucket)
            pair may be skewed, so that Spark can still split that partition.
    """
    bucketed = materialize(df.withColumn("_slot", time_bucket(start_col, gap)), "slots")
    buckets = bucketed.groupBy(*keys, "_slot").agg(
        F.min(start_col).alias("_first"), F.max(end_col).alias("_last")
    )
    sessions = buckets.select(
        *keys, "_slot", session_start(keys, "_first", "_last", gap).alias(output_col)
    )
    if row_count is not None:
        bucketed = repartition_for_size(bucketed, [*keys, "_slot"], row_count)
    return lookup_join(bucketed, sessions, [*keys, "_slot"], "left").select(
        *df.columns, output_col
    )
