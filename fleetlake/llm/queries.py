"""Predefined queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.bpe import BytePairCodec
from fleetlake.llm.class_model import ClassBigramModel
from fleetlake.llm.decontamination import find_contamination
from fleetlake.llm.main_text import extract_main_text
from fleetlake.llm.near_duplicates import SimilarityRule, group_near_duplicates
from fleetlake.llm.pii import PII_KINDS, find_personal_data
from fleetlake.llm.quality import evaluate_quality
from fleetlake.llm.repeats import remove_repeats
from fleetlake.llm.tables import load_corpus_table, load_test_items
from fleetlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedPrefix,
    classify_urls,
    mine_url_rules,
)
from fleetlake.llm.urls import url_path

LISTED_PREFIXES = (
    ListedPrefix(BLOCK, "net"),
    ListedPrefix(ALLOW, "example.net", "/en/"),
    ListedPrefix(BLOCK, "example.com", "/de/"),
    ListedPrefix(ALLOW, "org", "/fr/"),
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return (
        BytePairCodec(spark)
        .encode_with_digests(_load_texts(spark, data_dir))
        .drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return counts and a digest of the remaining text."""
    return remove_repeats(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by `LISTED_PREFIXES`, falling back to rules mined from the labels.

    Pages are joined to labels using the last number in the URL path as `doc_id`. A page is
    labelled as blocked if that document is toxic or of low quality.
    """
    pages = load_corpus_table(spark, data_dir, "pages")
    last_number = F.regexp_extract(url_path(), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1)
    labelled = pages.withColumn("doc_id", last_number.try_cast("bigint")).join(
        load_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    is_blocked = (F.col("toxic") == 1) | (F.col("quality") == 0)
    rules = mine_url_rules(labelled.select("url", is_blocked.alias("blocked")))
    return classify_urls(pages, rules, LISTED_PREFIXES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-matching item."""
    return find_contamination(
        _load_texts(spark, data_dir), load_test_items(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained on about 6/7 of the documents."""
    docs = _load_texts(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = ClassBigramModel.fit(docs.where(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load_corpus_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII spans, and all spans as a string."""
    plain_spans = F.filter("spans", lambda span: span.plain)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(_load_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using `source` as the host."""
    quality = evaluate_quality(load_corpus_table(spark, data_dir, "documents"))
    n_removed_lines = F.size("removed_lines").cast("bigint")
    return quality.withColumn("n_removed_lines", n_removed_lines).drop("removed_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 85% Jaccard similarity on 3-word shingles."""
    return group_near_duplicates(
        _load_texts(spark, data_dir), SimilarityRule(shingle_words=3, min_percent=85)
    )
