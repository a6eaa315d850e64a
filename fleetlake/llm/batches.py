"""Apply vectorised functions to a DataFrame in Arrow chunks of bounded size.

A chunk holds about `CHUNK_BYTES` of input, or one row if that is larger. Task memory therefore
scales with the longest text rather than with the partition size.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.llm.arrays import run_starts

CHUNK_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]
Kernel = Callable[..., Sequence]

_ROW_OVERHEAD_BYTES = 64
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())


class _PickleByValue:
    """Wrapper that cloudpickles `value`, since broadcasts otherwise pickle classes by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, so that each executor receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def chunks(batches: Batches, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their string and binary columns."""
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*run_starts(np.cumsum(row_sizes) // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric `key` so that no group is split across batches.

    The caller must ensure that group sizes are bounded.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `partition_fn` to each partition's batches. It must yield column lists for `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to each chunk's columns. Its output columns may have any common length."""
    return map_partitions(
        df,
        lambda batches: (
            kernel(*chunk.columns) for chunk in chunks(batches, max_bytes)
        ),
        schema,
    )


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Kernel,
    schema: str,
    drop: Sequence[str] = (),
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, which `kernel` computes from `inputs`, one row per input row.

    Existing columns with the same names are replaced. Others pass through unless listed in `drop`.
    """
    kernel_schema = StructType.fromDDL(schema)
    num_inputs = len(inputs)
    aliased_inputs = [
        column.alias(f"input{index}") for index, column in enumerate(inputs)
    ]
    input_df = df.select(*aliased_inputs, "*").drop(*kernel_schema.names, *drop)
    return map_chunks(
        input_df.toDF(*(f"column{index}" for index in range(len(input_df.columns)))),
        lambda *columns: [*columns[num_inputs:], *kernel(*columns[:num_inputs])],
        StructType(input_df.schema.fields[num_inputs:] + kernel_schema.fields),
        max_bytes,
    )
