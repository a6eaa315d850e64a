"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import near_duplicates, queries
from fleetlake.llm.minhash import shingle_sets, minhash_signatures
from fleetlake.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    group_near_duplicates,
)
from fleetlake.llm.tables import load_corpus_table
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    create_docs_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import count_row_occurrences, frame

STRICT_SIMILARITY = SimilarityRule(shingle_words=3, min_percent=85)


def brute_force_near_duplicates(docs, rule):
    def hash_shingles(text):
        words = split_words(text, lower=True)
        width = rule.shingle_words
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        return {hash(tuple(words[start : start + width])) for start in starts}

    shingles = {
        doc_id: hash_shingles(text)
        for doc_id, text in count_row_occurrences(docs, "doc_id", "text")
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= rule.min_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["", "x", generate_random_text(rng, 1)])
    return " ".join(words)


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_match_rate_approximates_jaccard_similarity(size):
    rng, match_rates = random.Random(size), []
    for _ in range(20):
        words = generate_random_text(rng, size).split()
        texts = pa.array(
            [" ".join(words[: 3 * size // 4]), " ".join(words[size // 4 :])]
        )
        signature_a, signature_b = minhash_signatures(shingle_sets(texts, 1), 256)
        assert signature_a.all()
        match_rates.append(np.mean(signature_a == signature_b))
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("rule", [STRICT_SIMILARITY, SimilarityRule()])
def test_groups_match_brute_force(spark, rule):
    rng = random.Random(0)
    base_text = generate_random_text(rng, 120)
    passage = generate_random_text(rng, 100)
    chain_words = generate_random_text(rng, 400).split()
    long_text = generate_random_text(rng, 30_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "One",
        "one",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a a a a a a a",
    ]
    texts += [apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(200)]
    texts += [
        f"{passage} {generate_random_text(rng, rng.randrange(5, 25))}"
        for _ in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [long_text, apply_random_edits(rng, long_text, 300), long_text[:100_000]]
    rng.shuffle(texts)
    docs = create_docs_df(spark, texts)
    assert count_row_occurrences(
        group_near_duplicates(docs, rule)
    ) == brute_force_near_duplicates(docs, rule)


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(1)
    words_a = generate_random_text(rng, 102).split()
    words_b = generate_random_text(rng, 102).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:87], words_b, words_b[:86])
    ]
    assert count_row_occurrences(
        group_near_duplicates(create_docs_df(spark, texts), STRICT_SIMILARITY),
        "component_id",
    ) == Counter([0, 0, 2, 3])


def test_finds_all_pairs_when_bucket_centre_has_no_match(spark):
    nodes = range(13)
    shingle_rows = [
        (node, [100 * ((node + 1) // 2) + n for n in range(10)]) for node in nodes
    ]
    members = frame(
        spark, "bucket bigint, node bigint, centre bigint", [(7, n, 0) for n in nodes]
    )
    shingles = frame(spark, "node bigint, shingles array<bigint>", shingle_rows)
    leaders = near_duplicates._find_component_leaders(members, shingles, 85)
    assert sorted(map(sorted, count_row_occurrences(leaders))) == [
        [node, node + 1] for node in range(1, 13, 2)
    ]


def test_groups_match_brute_force_with_limited_centres_per_step(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_CENTRES_PER_STEP", 4)
    rng = random.Random(3)
    sentences = [generate_random_text(rng, 12) for _ in range(24)]
    sampled_indices = (sorted(rng.sample(range(24), 19)) for _ in range(150))
    docs = create_docs_df(
        spark, [" ".join(sentences[n] for n in indices) for indices in sampled_indices]
    )
    assert count_row_occurrences(
        group_near_duplicates(docs, STRICT_SIMILARITY)
    ) == brute_force_near_duplicates(docs, STRICT_SIMILARITY)


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    rng = random.Random(2)
    text = generate_random_text(rng, 50)
    other_text = generate_random_text(rng, 50)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, text),
        (4, other_text),
        (None, "alone"),
        (5, None),
    ]
    docs = with_conflicting_columns(frame(spark, TEXTS_SCHEMA, rows))
    assert count_row_occurrences(
        group_near_duplicates(docs), "doc_id", "component_id"
    ) == Counter([(None, 3), (3, 3), (3, 3), (4, 3), (4, 4), (None, None), (5, 5)])
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert count_row_occurrences(deduplicated_docs, "doc_id", "text") == Counter(
        [rows[1], *rows[4:]]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(frame(spark, TEXTS_SCHEMA, [])).count() == 0


def test_report_matches_brute_force(spark, fleet_dir):
    expected = brute_force_near_duplicates(
        load_corpus_table(spark, fleet_dir, "documents"), STRICT_SIMILARITY
    )
    assert (
        count_row_occurrences(queries.near_duplicate_groups(spark, fleet_dir))
        == expected
    )
