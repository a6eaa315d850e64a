"""Search indexes of flat documents, backed by Elasticsearch or JSON Lines directories."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.sources.files import read_files

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def document_id(key_cols: Sequence[str]) -> Column:
    """Hash the key columns into a deterministic ID that distinguishes nulls from empty strings."""
    return F.sha2(F.to_json(F.struct(*key_cols), _JSON_OPTIONS), 256)


class IndexStore(Protocol):
    """Storage backend for search indexes. Each index is created on first use."""

    def publish(self, documents_df: DataFrame, index: str, part: str) -> None:
        """Write a named part of an index. Each document must have a unique `doc_id`.

        Writes are idempotent: republishing a part does not create duplicates.
        """

    def read(self, spark: SparkSession, index: str, schema: StructType) -> DataFrame:
        """Read an index with the given schema. Return an empty DataFrame if it does not exist."""


@dataclass(frozen=True)
class JsonIndexStore:
    """Index store with one directory per index and one JSON Lines subdirectory per part."""

    root: str

    def publish(self, documents_df: DataFrame, index: str, part: str) -> None:
        """Overwrite the part's directory."""
        documents_df.write.options(**_JSON_OPTIONS).json(
            f"{self.root}/{index}/{part}", "overwrite"
        )

    def read(self, spark: SparkSession, index: str, schema: StructType) -> DataFrame:
        """Read all parts."""
        path = f"{self.root}/{index}"
        return read_files(
            spark, path, schema, "json", recursiveFileLookup="true", **_JSON_OPTIONS
        )


@dataclass(frozen=True)
class ElasticsearchIndexStore:
    """Index store backed by Elasticsearch. Requires the `elasticsearch-spark` connector.

    Attributes:
        nodes: Comma-separated `host:port` pairs.
        prefix: Prefix added to every index name.
        options: Additional connector options, such as credentials.
        connector: Name of the Spark data source.
    """

    nodes: str
    prefix: str = "violation-"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "org.elasticsearch.spark.sql"

    def publish(self, documents_df: DataFrame, index: str, part: str) -> None:
        """Upsert documents by `doc_id`, so repeated writes are idempotent."""
        options = {
            "es.index.auto.create": "true",
            **self._settings(),
            "es.mapping.id": "doc_id",
        }
        documents_df.write.options(**options).save(
            self.prefix + index, self.connector, "append"
        )

    def read(self, spark: SparkSession, index: str, schema: StructType) -> DataFrame:
        """Scan the whole index."""
        options = {"es.index.read.missing.as.empty": "true", **self._settings()}
        return spark.read.options(**options).load(
            self.prefix + index, self.connector, schema
        )

    def _settings(self) -> dict[str, str]:
        return {"es.nodes": self.nodes, **self.options}
