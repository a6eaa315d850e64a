"""Size shuffle partitions by row count.

Adaptive query execution (AQE) coalesces partitions by compressed size. Narrow rows take ten times
that space in a sort or hash table, and more if the task explodes them first, so a few tasks end up
with millions of rows each. AQE never coalesces a shuffle with an explicit partition count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlake.settings import ROWS_PER_TASK

# Above this partition count, Spark sorts each map task's output in memory by default.
_SHUFFLE_BYPASS_THRESHOLD = 200


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count needed to use all cores and stay within `ROWS_PER_TASK`.

    The row-based estimate is capped at the greater of 200 and `spark.sql.shuffle.partitions`.
    """
    target_partitions = math.ceil(row_count / ROWS_PER_TASK.value(spark))
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _SHUFFLE_BYPASS_THRESHOLD
    )
    return max(
        min(target_partitions, max_partitions), spark.sparkContext.defaultParallelism
    )


def repartition_for_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition `df` by `keys` for a stage of about `row_count` rows, unless one task suffices.

    Aggregates and windows whose keys include `keys`, and joins on them, need no further shuffle.
    All rows for a key go to one partition, so the keys must not be skewed.
    """
    spark = df.sparkSession
    if row_count <= ROWS_PER_TASK.value(spark):
        return df
    return df.repartition(estimate_partition_count(spark, row_count), *keys)
