"""Test BM25 retrieval against exhaustive scoring, and contamination detection on injected leaks."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm import queries
from fleetlake.llm.bm25 import FULL_SCORE, BlockMaxIndex, bm25_postings
from fleetlake.llm.decontamination import drop_contaminated, find_contamination
from fleetlake.llm.tables import load_corpus_table
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    collect_by_id,
    create_docs_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.rows import count_row_occurrences, frame

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_search_returns_exactly_the_entries_meeting_threshold(block_size, threshold):
    rng = np.random.default_rng(threshold)
    term_probs = 1 / np.arange(1, 41) ** 0.7
    impacts = rng.integers(1, 100, (300, 40)) * (rng.random((300, 40)) < term_probs)
    query_mask = rng.random((200, 40)) < term_probs
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms * 7, entries, impacts[entries, terms], block_size)

    query_ids, query_terms = np.tile(np.nonzero(query_mask), 2)
    matches = index.search(query_ids, index.lookup(query_terms * 7), threshold)
    scores = query_mask @ impacts.T
    expected = [[*pair, scores[*pair]] for pair in np.argwhere(scores >= threshold)]
    assert expected and sorted(matches.tolist()) == expected


def test_impacts_are_normalized_bm25_scores(spark):
    entries = frame(spark, "entry int, terms array<bigint>", [(0, [1, 1, 2]), (1, [2])])
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_score = math.log(2) * 2 / (2 + length_norm)
    common_score = math.log(1.2) / (1 + length_norm)
    impacts = {
        row[:2]: row[2] / FULL_SCORE
        for row in count_row_occurrences(bm25_postings(entries, ["entry"]))
    }
    expected = {
        (0, 1): rare_score / (rare_score + common_score),
        (0, 2): common_score / (rare_score + common_score),
        (1, 2): 1,
    }
    assert impacts == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("shard_words", [1_000_000, 500])
def test_detects_injected_leaks_and_ignores_near_misses(spark, shard_words):
    rng = random.Random(0)
    question = "Which river flows through the old town of Exampleton?"
    passage = generate_random_text(rng, 300)
    words = passage.split()
    items = [
        (1, question, "The Lorem"),
        (2, passage, None),
        (3, None, None),
        (4, "Yes?", "No"),
    ]
    items += [
        (5, "北京是中国的首都和第二大城市", None),
        *((n, generate_random_text(rng, 25), "") for n in range(6, 40)),
    ]
    item_id_by_snippet = {
        f"Q: “{question.upper()}” Answer: the lorem!": 1,
        passage: 2,
        " ".join(
            word if position % 9 else "changed" for position, word in enumerate(words)
        ): 2,
        " ".join(words[100:115]): 2,
        "据说北京是中国的首都和第二大城市。": 5,
        f"{question} Nobody knows.": None,
        " ".join(words[100:110]): None,
        " ".join(sorted(words)): None,
        "Yes? No": None,
    }
    texts = [
        f"{generate_random_text(rng, offset)} {snippet} {generate_random_text(rng, 9)}"
        for offset in range(50)
        for snippet in item_id_by_snippet
    ]
    texts.append(f"{generate_random_text(rng, 200_000)} {question} The Lorem")
    items_df = frame(spark, ITEMS_SCHEMA, items * 2)
    rows_by_id = collect_by_id(
        find_contamination(
            create_docs_df(spark, texts), items_df, shard_words=shard_words
        )
    )
    for doc_id, item_id in enumerate([*item_id_by_snippet.values()] * 50 + [1]):
        row = rows_by_id[doc_id]
        assert row["item_id"] == item_id
        assert row["contaminated"] == row["n_items"] == (item_id is not None)
    assert (
        rows_by_id[1]["score"]
        == rows_by_id[1]["question_overlap"]
        == rows_by_id[1]["answer_overlap"]
        == 1
    )


def test_short_question_and_answer_require_contiguous_match(spark):
    items = [
        (1, "Capital of Zembla?", "Onhava by sea"),
        (2, "time of the essence", None),
    ]
    item_id_by_text = {
        "We learn: capital of Zembla, Onhava by sea.": 1,
        "It was a time of the essence, too.": 2,
        "The capital of Zembla is far, so go to Onhava by sea.": None,
        "The essence of it is the time of day.": None,
    }
    result = find_contamination(
        create_docs_df(spark, list(item_id_by_text)), frame(spark, ITEMS_SCHEMA, items)
    )
    assert count_row_occurrences(result, "doc_id", "item_id") == Counter(
        enumerate(item_id_by_text.values())
    )


def test_handles_duplicates_nulls_extra_columns_and_empty_input(spark):
    leak = generate_random_text(random.Random(1), 20)
    items = with_conflicting_columns(frame(spark, ITEMS_SCHEMA, [(None, leak, None)]))
    rows = [
        (1, leak),
        (1, leak),
        (1, "clean"),
        (None, leak),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs = with_conflicting_columns(frame(spark, TEXTS_SCHEMA, rows))
    actual = count_row_occurrences(find_contamination(docs, items), "doc_id", "n_items")
    assert actual == Counter((doc_id, int(text == leak)) for doc_id, text in rows)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert count_row_occurrences(clean_docs, "doc_id", "text") == Counter(
        row for row in rows if row[1] != leak
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert find_contamination(docs.limit(0), items).count() == 0


def test_report_flags_only_documents_containing_benchmark_items(spark, fleet_dir):
    items = [
        text.upper()
        for text in count_row_occurrences(
            load_corpus_table(spark, fleet_dir, "benchmark"), "text"
        )
    ]
    docs = count_row_occurrences(
        load_corpus_table(spark, fleet_dir, "documents"), "doc_id", "text"
    )
    expected = Counter(
        (doc_id, any(map(text.upper().count, items))) for doc_id, text in docs
    )
    assert (
        count_row_occurrences(
            queries.benchmark_leaks(spark, fleet_dir), "doc_id", "contaminated"
        )
        == expected
    )
