"""Joins compatible with skew handling in adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table aggregated by the join key.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate on the
    join key is already partitioned, which would prevent the split. Rebalancing it allows the split
    at the cost of one extra shuffle of the smaller side. No join strategy is forced: the lookup is
    broadcast only if Spark finds it below the session's broadcast threshold.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)
