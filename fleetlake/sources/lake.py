"""Data lake with a raw zone of files and a curated zone of catalog tables under a single root."""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.schemas import DATE, build_schema
from fleetlake.sources import folders
from fleetlake.sources.csv_files import LOSSLESS_READ_OPTIONS, write_delimited
from fleetlake.sources.files import repartition_for_write
from fleetlake.sources.scratch import new_scratch_path


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


class Lake:
    """Resolves raw and curated zone paths and keeps the catalog in sync with storage."""

    def __init__(self, spark: SparkSession, root: str, database: str = "fleet"):
        self.spark = spark
        self.root = folders.qualify_path(spark, str(root))
        self.database = database
        self._is_temporary = False
        location = quote_sql_string(f"{self.root}/curated")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lake with its own database in the shared scratch directory."""
        lake = cls(spark, new_scratch_path(spark, "lake"), f"fleet_{uuid.uuid4().hex}")
        lake._is_temporary = True
        return lake

    def discard(self, paths: Iterable[str]) -> list[str]:
        """Clean up directories that no table references, and return the paths that still exist.

        Directories are deleted only from a temporary lake, whose contents were all created by this
        run. Under a user-supplied root, deletion is left to the lake's owner.
        """
        remaining_paths = []
        for path in paths:
            fs, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
            if self._is_temporary and hadoop_path.toString().startswith(
                f"{self.root}/"
            ):
                fs.delete(hadoop_path, True)
            if fs.exists(hadoop_path):
                remaining_paths.append(path)
        return remaining_paths

    def raw_path(self, name: str) -> str:
        """Return the path of a dataset in the raw zone."""
        return f"{self.root}/raw/{name}"

    def table_path(self, name: str) -> str:
        """Return the path of a curated table."""
        return f"{self.root}/curated/{name}"

    def table_name(self, name: str) -> str:
        """Return the database-qualified name of a curated table."""
        return f"`{self.database}`.`{name}`"

    def read_table(self, name: str) -> DataFrame:
        """Read a curated table through the catalog."""
        return self.spark.read.table(self.table_name(name))

    def write_table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a curated Parquet table, and read it back."""
        repartition_for_write(df, partition_by).write.saveAsTable(
            self.table_name(name),
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by),
            path=self.table_path(name),
            partitionOverwriteMode="static",
        )
        return self.read_table(name).select(*df.columns)

    def open_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read a curated Parquet table, first registering it over any existing files if needed."""
        if not self.spark.catalog.tableExists(self.table_name(name)):
            self.ensure_table(name, schema, partition_by=partition_by)
            if partition_by:
                self.spark.catalog.recoverPartitions(self.table_name(name))
        return self.read_table(name)

    def append_table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a curated Parquet table. Partitions without new rows are not touched."""
        columns = self.open_table(name, df.schema, partition_by).columns
        repartition_for_write(df.select(*columns), partition_by).write.insertInto(
            self.table_name(name)
        )

    def replace_partition(
        self, df: DataFrame, name: str, date_col: str, day: date
    ) -> None:
        """Overwrite the partition for `day` in a Parquet table partitioned by `date_col`."""
        self.open_table(name, build_schema(*df.schema, **{date_col: DATE}), [date_col])
        df.write.parquet(f"{self.table_path(name)}/{date_col}={day}", "overwrite")
        table = self.table_name(name)
        self.spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({date_col} = '{day}')"
        )

    def detach_dates(self, name: str, date_col: str, before: date) -> list[str]:
        """Drop catalog partitions older than `before` and return their paths. Files are kept."""
        table_path = self.table_path(name)
        pattern = re.compile(rf"{date_col}=(-?\d{{4,}}-\d\d-\d\d)")
        matches = map(pattern.fullmatch, folders.list_dir(self.spark, table_path))
        days = [match[1] for match in matches if match and match[1] < str(before)]
        if days:
            partitions = ", ".join(f"PARTITION ({date_col} = '{day}')" for day in days)
            self.spark.sql(
                f"ALTER TABLE {self.table_name(name)} DROP IF EXISTS {partitions}"
            )
        return [f"{table_path}/{date_col}={day}" for day in days]

    def ensure_table(
        self,
        name: str,
        schema: StructType,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        path: str | None = None,
    ) -> None:
        """Create an external table if it does not exist. Files at its location are preserved."""
        path = path or self.table_path(name)
        folders.make_dirs(self.spark, path)
        table_options = {**(options or {}), "path": path}
        options_sql = ", ".join(
            f"{key} {quote_sql_string(value)}" for key, value in table_options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({schema.toDDL()}) "
            f"USING {file_format} OPTIONS ({options_sql}) {partition_clause}"
        )

    def append_delimited(self, df: DataFrame, name: str) -> None:
        """Append rows to an external CSV table, creating it if needed."""
        self.ensure_table(name, df.schema, "csv", LOSSLESS_READ_OPTIONS)
        write_delimited(df, self.table_path(name), "append")
        self.spark.catalog.refreshTable(self.table_name(name))
