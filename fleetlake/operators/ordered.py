"""Skew-tolerant window functions over each key's ordered rows.

A standard window sorts all rows for a key in one task, and the shared login alone accounts for a
large share of the fleet's events. `OrderedGroups` detects such hot keys by sampling and splits them
into contiguous slices, each sized for about one task. Windows then run per slice. One summary row
per slice is broadcast back to carry state across slices, so the results are exact. Other keys are
not split and need the same single shuffle as a standard window. The number of tasks that sort the
slices scales with the row count.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetlake.functions.columns import all_not_null
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.tasks import repartition_for_size, estimate_partition_count
from fleetlake.settings import MIN_SLICE_ROWS
from fleetlake.sources.scratch import materialize

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32
_SLICE = "_slice"


@dataclass(frozen=True)
class _WindowOrdering:
    groups: Sequence[str]
    order_by: Sequence[str]

    def forward(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*self.order_by)

    def backward(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(*map(F.desc, self.order_by))


class WindowScan(ABC):
    """A window function that can be computed per slice and combined across slices."""

    @abstractmethod
    def inside(self, row_order: _WindowOrdering) -> Column:
        """Return the partial result within the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the state that other slices need. `sort_key` orders its rows."""

    @abstractmethod
    def carried(self, summary: Column, slice_order: _WindowOrdering) -> Column:
        """Return the state carried into this slice from the other slices' summaries."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result with `carry`, which is null if no other slice contributes."""


class Lag(WindowScan):
    """A struct of the given columns from the previous row; null for a key's first row."""

    def __init__(self, *columns: str):
        self._values = F.struct(*columns)

    def inside(self, row_order):
        return F.lag(self._values).over(row_order.forward())

    def summary(self, sort_key):
        return F.max_by(self._values, sort_key)

    def carried(self, summary, slice_order):
        return F.lag(summary).over(slice_order.forward())

    def combine(self, partial, carry):
        return F.coalesce(partial, carry)


class Lead(WindowScan):
    """A struct of the given columns from the next row; null for a key's last row."""

    def __init__(self, *columns: str):
        self._values = F.struct(*columns)

    def inside(self, row_order):
        return F.lead(self._values).over(row_order.forward())

    def summary(self, sort_key):
        return F.min_by(self._values, sort_key)

    def carried(self, summary, slice_order):
        return F.lead(summary).over(slice_order.forward())

    def combine(self, partial, carry):
        return F.coalesce(partial, carry)


class RunningSum(WindowScan):
    """The cumulative sum of a non-null value up to the current row, including ties."""

    def __init__(self, value: Column):
        self._value = value

    def inside(self, row_order):
        return F.sum(self._value).over(row_order.forward())

    def summary(self, sort_key):
        return F.sum(self._value)

    def carried(self, summary, slice_order):
        return F.sum(summary).over(
            slice_order.forward().rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial, carry):
        return partial + F.coalesce(carry, F.lit(0))


class RunningMax(WindowScan):
    """The cumulative maximum up to the current row, including ties."""

    def __init__(self, value: Column):
        self._value = value

    def inside(self, row_order):
        return F.max(self._value).over(row_order.forward())

    def summary(self, sort_key):
        return F.max(self._value)

    def carried(self, summary, slice_order):
        return F.max(summary).over(
            slice_order.forward().rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial, carry):
        return F.greatest(partial, carry)


class ReverseRunningMin(WindowScan):
    """The minimum over the current and all following rows, including ties."""

    def __init__(self, value: Column):
        self._value = value

    def inside(self, row_order):
        return F.min(self._value).over(row_order.backward())

    def summary(self, sort_key):
        return F.min(self._value)

    def carried(self, summary, slice_order):
        return F.min(summary).over(
            slice_order.backward().rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial, carry):
        return F.least(partial, carry)


def _sample_slice_boundaries(
    df: DataFrame, ordering: _WindowOrdering, row_count: int
) -> list[Row]:
    """Sample the boundaries at which to split hot keys: a few per task, regardless of data size.

    The boundaries affect only load balancing, never the results.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = _SLICES_PER_TASK * max(
        num_partitions, estimate_partition_count(spark, row_count)
    )
    min_rows = MIN_SLICE_ROWS.value(spark)
    if row_count <= min_rows:
        return []
    rows_per_slice = max(row_count // num_slices, min_rows)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return (
        df.sample(fraction=samples_per_slice / rows_per_slice, seed=0)
        .withColumn("_place", F.row_number().over(ordering.forward()))
        .where(F.col("_place") % samples_per_slice == 0)
        .select(
            F.xxhash64(*ordering.groups).alias("key_hash"),
            F.to_json(F.struct(*df.columns)).alias("json"),
        )
        .collect()
    )


class OrderedGroups:
    """A skew-tolerant window, partitioned by `keys` and sorted by `order_by` ascending, nulls first.

    `df` is used only for counting and sampling. It can be a cheaper approximation of the data
    scanned later, such as the same table before deduplication. Pass an estimated `row_count` to
    skip the count.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys = list(keys)
        self._order_by = list(order_by)
        sort_keys = df.select(*keys, *order_by)
        self._cut_type = ArrayType(sort_keys.schema)
        self._size = row_count or sort_keys.count()
        self._cuts = _sample_slice_boundaries(
            sort_keys, _WindowOrdering(keys, order_by), self._size
        )

    @property
    def is_cut(self) -> bool:
        """Whether any key is split across multiple slices."""
        return bool(self._cuts)

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one window result column per keyword argument.

        Rows of split keys are read twice, so `df` must be deterministic. If any key is split, the
        result keeps a `_slice` column, which lets a subsequent scan avoid another shuffle.
        """
        if not self.is_cut:
            per_key = _WindowOrdering(self._keys, self._order_by)
            return self._inside(df, per_key, scans)

        if _SLICE not in df.columns:
            df = df.withColumn(_SLICE, self._slice_number())
        per_slice = _WindowOrdering([*self._keys, _SLICE], self._order_by)
        partial = self._inside(df, per_slice, scans)
        # Safe to broadcast: at most two rows per slice boundary.
        carry = F.broadcast(self._carried(df, scans))
        joined = partial.join(
            carry, F.struct(*per_slice.groups) == F.col("_carried_to"), "left"
        )
        results = (
            scan.combine(F.col(name), F.col("_carried")[name]).alias(name)
            for name, scan in scans.items()
        )
        return joined.select(*df.columns, *results)

    def _inside(
        self, df: DataFrame, ordering: _WindowOrdering, scans: dict[str, WindowScan]
    ) -> DataFrame:
        partitioned = repartition_for_size(df, ordering.groups, self._size)
        return partitioned.withColumns(
            {name: scan.inside(ordering) for name, scan in scans.items()}
        )

    def _has_cuts(self) -> Column:
        hashes = ",".join({str(boundary.key_hash) for boundary in self._cuts})
        keys = ", ".join(f"`{key}`" for key in self._keys)
        return F.expr(f"xxhash64({keys}) IN ({hashes})")

    def _slice_number(self) -> Column:
        """Count the boundaries at or before the row by binary search; 0 for an unsplit key."""
        boundaries_json = ",".join(boundary.json for boundary in self._cuts)
        boundaries = F.sort_array(
            F.from_json(F.lit(f"[{boundaries_json}]"), self._cut_type)
        )
        sort_key = F.struct(*self._keys, *self._order_by)
        steps = [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]

        def advance(acc: Column, step: Column) -> Column:
            return acc + F.when(
                F.get(boundaries, acc + step - 1) <= sort_key, step
            ).otherwise(0)

        return F.when(
            self._has_cuts(), F.aggregate(F.lit(steps), F.lit(0), advance)
        ).otherwise(0)

    def _carried(self, df: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        sort_key = F.struct(*self._order_by)
        summaries = (
            df.where(self._has_cuts())
            .groupBy(*self._keys, _SLICE)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        slice_order = _WindowOrdering(self._keys, [_SLICE])
        values = (
            scan.carried(F.col(name), slice_order).alias(name)
            for name, scan in scans.items()
        )
        return summaries.select(
            F.struct(*self._keys, _SLICE).alias("_carried_to"),
            F.struct(*values).alias("_carried"),
        )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key, breaking ties arbitrarily."""
    with_row_id = df.withColumn("_row", F.monotonically_increasing_id())
    groups = OrderedGroups(with_row_id, keys, [*order_by, "_row"], row_count)
    if groups.is_cut:
        with_row_id = materialize(with_row_id, "numbering")
    numbered = groups.scan(with_row_id, **{output_col: RunningSum(F.lit(1))})
    return numbered.select(*df.columns, output_col)


def rank_descending(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add a global descending rank by `column`, with gaps after ties. Null values get a null rank.

    `df` is read several times, so it should be materialized or cheap to recompute.
    """
    values = df.select(
        F.isnotnull(column).alias("_known"), (-F.col(column)).alias("_opposite")
    )
    value_counts = values.groupBy("_known", "_opposite").agg(
        F.count("*").alias("_ties")
    )
    cumulative_counts = OrderedGroups(values, ["_known"], ["_opposite"]).scan(
        value_counts, _reached=RunningSum(F.col("_ties"))
    )
    ranks = cumulative_counts.select(
        (-F.col("_opposite")).alias(column),
        (F.col("_reached") - F.col("_ties") + 1).alias(output_col),
    )
    return lookup_join(df, ranks, [column], "left").select(*df.columns, output_col)


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Join each row to its key's latest state at or before `time_col`, with nulls if none exists.

    The inputs are unioned into one timeline per key, so the cost scales with the sum of a key's
    rows and states rather than their product. `states` must be unique by key and `state_time_col`.
    """
    state_cols = [
        state_time_col,
        *(name for name in states.columns if name not in (*keys, state_time_col)),
    ]
    changes = states.where(all_not_null(*keys, state_time_col)).select(
        *keys,
        F.col(state_time_col).alias(time_col),
        F.struct(*state_cols).alias("_state"),
    )
    timeline = materialize(
        df.unionByName(changes, allowMissingColumns=True), "timeline"
    )
    filled = OrderedGroups(timeline, keys, [time_col]).scan(
        timeline, _known=RunningMax(F.col("_state"))
    )
    return filled.where(F.isnull("_state")).select(*df.columns, "_known.*")
