"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import frame

TEXTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_id row_hash row input0 column0 count host node size digest first word bucket anchor "
    "kept removed removed_lines spans ids n_tokens score item_id tokens words key repeats status "
    "given facts a.b"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_TO_LOWER if lower else {}))


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat across calls."""
    letters = string.ascii_lowercase + "éñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(num_words)
    )


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, TEXTS_SCHEMA, list(enumerate(texts))).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
