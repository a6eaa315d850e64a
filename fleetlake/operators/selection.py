"""Per-key row selection. Map-side reduction keeps the shuffle small even for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import all_not_null


def distinct_non_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of `required_cols`, then deduplicate."""
    return df.where(all_not_null(*required_cols)).distinct()


def select_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns`, dropping rows where any of them is null."""
    return df.where(all_not_null(*columns)).select(*columns)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by `order_by`. Other columns break ties; nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`.

    For `n` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)
