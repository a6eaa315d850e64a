"""Schemas and loaders for the corpus input tables, each a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Extra columns are ignored; missing ones are null."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark as completion tasks, with `text` as the `question` and a null `answer`."""
    items = load_corpus_table(spark, data_dir, "benchmark")
    return items.selectExpr("item_id", "text AS question", "string(NULL) AS answer")
