"""Test quality metrics against brute force, and line-frequency filtering on hand-computed cases."""

import random
from collections import Counter

from pyspark.sql import functions as F

from fleetlake.llm import queries
from fleetlake.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from fleetlake.llm.tables import load_corpus_table
from tests.llm.corpus import (
    collect_by_id,
    create_docs_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import count_row_occurrences, frame

DOCS_SCHEMA = "doc_id bigint, source string, text string"
COOKIE_NOTICE = "We use 3 cookies to make this site work, and by reading on you agree to all of them."


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        position + n
        for position, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def assert_metrics_match(quality_results, docs):
    expected = Counter(
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in count_row_occurrences(docs, "doc_id", "text")
    )
    assert (
        count_row_occurrences(quality_results, "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = [*" \n\n\t\r\v\xa0\x1c#<é🚚\0", "a ", "a ", "A ", "a long word"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    ngram = generate_random_text(rng, 5)
    texts += [None, "", "a " * 6, generate_random_text(rng, 200_000)]
    texts += [
        f"{ngram} {generate_random_text(rng, n_filler_words)} {ngram}"
        for n_filler_words in (39, 40)
    ]
    docs = create_docs_df(spark, texts).withColumn("source", F.lit(None).cast("string"))
    assert_metrics_match(evaluate_quality(docs), docs)


def test_report_evaluates_all_documents_and_keeps_those_passing(spark, fleet_dir):
    quality_results = queries.document_quality(spark, fleet_dir)
    assert_metrics_match(
        quality_results, load_corpus_table(spark, fleet_dir, "documents")
    )
    assert set(count_row_occurrences(quality_results, "base_failed", "kept")) == {
        (True, False),
        (False, True),
    }


def test_removes_frequent_lines_and_drops_documents_left_too_short(spark):
    rng = random.Random(1)
    unique_texts = [generate_random_text(rng, 30) for _ in range(20)]
    notice_variant = "  " + COOKIE_NOTICE.upper().replace("3", "7").replace(",", "")
    rows = [(n, "a", f"{COOKIE_NOTICE}\n{unique_texts[n]}") for n in range(4)]
    rows += [
        (4, "a", f"{unique_texts[4]}\n\n{notice_variant}"),
        (5, "a", f"{COOKIE_NOTICE}\n{generate_random_text(rng, 9)}"),
    ]
    # Host b stays within the line-frequency limit because duplicate texts count only once.
    rows += [
        (n, "b", f"{COOKIE_NOTICE}\n{unique_texts[min(n, 14)]}") for n in range(10, 30)
    ]
    docs = frame(spark, DOCS_SCHEMA, rows).repartition(3)

    quality_by_id = collect_by_id(evaluate_quality(docs))
    assert [quality_by_id[n]["removed_lines"] for n in (0, 4, 5, 10, 29)] == [
        [0],
        [2],
        [0],
        [],
        [],
    ]
    assert [n for n, row in quality_by_id.items() if not row["kept"]] == [5]
    assert (quality_by_id[5]["base_failed"], quality_by_id[5]["n_words_left"]) == (
        False,
        9,
    )

    filtered_by_id = collect_by_id(filter_by_quality(docs))
    assert [filtered_by_id[n]["text"] for n in (0, 4, 10)] == [
        unique_texts[0],
        f"{unique_texts[4]}\n",
        rows[6][2],
    ]
    assert filtered_by_id.keys() == quality_by_id.keys() - {5}


def test_line_is_removed_only_above_max_share_of_host_documents(spark):
    rng = random.Random(2)
    rows = [
        (n, "a", generate_random_text(rng, 12) + f"\n{COOKIE_NOTICE}" * (n < 10))
        for n in range(100)
    ]
    docs = frame(spark, DOCS_SCHEMA, rows)
    for max_share, expected_count in ((0.1, 0), (0.09, 10)):
        quality_results = evaluate_quality(
            docs, rules=QualityRules(max_line_share=max_share)
        )
        assert (
            quality_results.where("size(removed_lines) > 0").count() == expected_count
        )


def test_handles_duplicates_nulls_extra_columns_and_empty_input(spark):
    text = generate_random_text(random.Random(3), 20)
    rows = [
        (1, "a", text),
        (1, "a", text),
        (1, "a", "short"),
        (None, None, text),
        (2, "a", None),
    ]
    docs = with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows))
    assert count_row_occurrences(evaluate_quality(docs), "doc_id", "kept") == Counter(
        (r[0], r[2] == text) for r in rows
    )
    assert count_row_occurrences(filter_by_quality(docs), "doc_id", "host") == {
        (1, "extra"): 2,
        (None, "extra"): 1,
    }
    assert filter_by_quality(frame(spark, DOCS_SCHEMA, [])).count() == 0
