"""Tokenize raw documents for training: filter, deduplicate, decontaminate, redact, encode.

Each stage consumes the output of the previous one. All but the last return exactly the columns
of `documents`, so any extra columns are dropped, regardless of name. A stage that modifies the
text also recomputes `n_chars`. Texts are never truncated, empty input produces empty output, and
nulls in `doc_id`, `lang` and `source` pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.bpe import BytePairCodec
from fleetlake.llm.decontamination import drop_contaminated
from fleetlake.llm.frames import stored, materialise_with_cleanup
from fleetlake.llm.near_duplicates import drop_near_duplicates
from fleetlake.llm.pii import redact_personal_data
from fleetlake.llm.quality import filter_by_quality
from fleetlake.llm.tables import load_corpus_table, load_test_items

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts count as too short. Duplicate rows are all kept or all dropped.
    """
    return _recompute_n_chars(filter_by_quality(docs.select(*COLUMNS)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster sharing 80% of its five-word shingles.

    Duplicate rows collapse to one. Texts without words, including null, never match and are kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak an item from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs.select(*COLUMNS), load_test_items(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and obfuscated PII with placeholders, preserving all rows and null texts."""
    return _recompute_n_chars(redact_personal_data(docs.select(*COLUMNS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token `ids` and add digests for round-trip verification.

    All rows are kept. A null or empty text produces no token ids.
    """
    return BytePairCodec(spark).encode_with_digests(docs.select(*COLUMNS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materialising each result in the shared directory.

    Intermediate results are cleaned up, so no unredacted copy of a text outlives the run.
    """
    *upstream_stages, (final_name, final_stage) = STAGES

    def apply_stages() -> DataFrame:
        docs = load_corpus_table(spark, sf_dir, "documents")
        for name, stage in upstream_stages:
            docs = stored(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialise_with_cleanup(spark, apply_stages, final_name)
