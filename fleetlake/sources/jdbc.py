"""Parallel extracts from a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source.

    Attributes:
        url: The JDBC URL.
        options: Additional Spark JDBC options, such as `user` and `password`.
        connections: Maximum number of concurrent connections per extract.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_col: str,
        bounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read a table range-partitioned by an integer column, and lowercase its column names.

        `bounds` only determines the partition ranges: rows with out-of-range or null values are
        still read. If omitted, the bounds are queried from the database. Filters on the result are
        pushed down to the database.
        """
        lower, upper = bounds or self._bounds(spark, table, partition_col)
        df = self._reader(spark).load(
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=self.connections,
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def read_query(
        self,
        spark: SparkSession,
        sql: str,
        partition_col: str,
        bounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read its result with `read_table`."""
        return self.read_table(spark, f"({sql}) extracted", partition_col, bounds)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options, "url": self.url}
        return spark.read.format("jdbc").options(**options)

    def _bounds(self, spark: SparkSession, table: str, column: str) -> tuple[int, int]:
        sql = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        lower, upper = self._reader(spark).load(query=sql).collect()[0]
        return int(lower or 0), int(upper or 0)
