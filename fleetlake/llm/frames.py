"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import using_settings
from fleetlake.sources.scratch import (
    materialize,
    new_scratch_path,
    snapshot,
    temporary_scratch,
)

ROW_KEY = ["row_id", "row_hash"]

_MAX_ID = 2**63 - 1
_STORAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitise_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(column_name).cast("string")), F.lit("")
    ).alias(column_name)


def row_key(id_column: str, *content_columns: str) -> list[Column]:
    """Build the `ROW_KEY` columns, which distinguish rows even when ids are duplicated or null.

    Rows with the same id and content have the same key. Null ids sort last.
    """
    row_id = F.coalesce(F.col(id_column).cast("bigint"), F.lit(_MAX_ID))
    row_hash = F.xxhash64(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in content_columns)
    )
    return [row_id.alias("row_id"), row_hash.alias("row_hash")]


def join_on_row_key(
    df: DataFrame, join_key: list[Column], lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `lookup_df`, which must be unique by `ROW_KEY`, replacing same-named non-key columns."""
    value_columns = [name for name in lookup_df.columns if name not in ROW_KEY]
    join_condition = [
        key_expr == F.col(f"facts.{name}") for key_expr, name in zip(join_key, ROW_KEY)
    ]
    joined = (
        df.drop(*value_columns)
        .alias("given")
        .join(lookup_df.alias("facts"), join_condition, how)
    )
    return joined.select("given.*", *value_columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, releasing upstream shuffle files."""
    with using_settings(df.sparkSession, _STORAGE_SETTINGS):
        return materialize(df, label)


def materialise_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of `build`, then delete the intermediate tables it wrote."""
    output_path = new_scratch_path(spark, label)
    with temporary_scratch(spark):
        df = build()
        with using_settings(spark, _STORAGE_SETTINGS):
            return snapshot(df, output_path)
