"""Test the class bigram model against a brute-force reference and on held-out text."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import queries
from fleetlake.llm.class_model import END_OF_TEXT, ClassBigramModel, _get_clustering_ids
from fleetlake.llm.exchange import class_gains, log_likelihood
from fleetlake.llm.tables import load_corpus_table
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    collect_by_id,
    create_docs_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import count_row_occurrences, frame

# The parts of speech of a synthetic language, which always appear in this order.
WORD_CLASSES = [
    [f"{prefix}{index}" for index in range(12)]
    for prefix in ("the", "cat", "eats", "well")
]


def tokenize_text(text):
    return [*split_words(text, lower=True), END_OF_TEXT]


def generate_sentences(rng, count):
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


def assert_base_scores(scores, texts, training_texts):
    unigram_counts = Counter(
        token for text in training_texts for token in tokenize_text(text)
    )
    total_tokens = unigram_counts.total()
    for doc_id, text in texts.items():
        row, token_counts = scores[doc_id], [
            unigram_counts[token] for token in tokenize_text(text)
        ]
        assert row["n_tokens"] == len(token_counts)
        assert (row["n_known"], row["train_tokens"]) == (
            np.count_nonzero(token_counts),
            total_tokens,
        )
        expected_score = sum(
            math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(expected_score, rel=1e-10)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        *(generate_sentences(rng, 8) for _ in range(300)),
        None,
        "",
        " \tÉa\xa0B  </s> ",
        generate_random_text(rng, 30),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return ClassBigramModel.fit(
        with_conflicting_columns(create_docs_df(spark, training)), n_classes=8
    )


def test_class_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    bigram_counts = np.zeros((12, 12))
    token_ids = rng.integers(0, 12, 150)
    np.add.at(bigram_counts, (np.roll(token_ids, 1), token_ids), 1)
    classes = rng.integers(0, 4, 12)

    def count_transitions(assignments):
        return np.eye(5)[assignments].T @ bigram_counts @ np.eye(5)[assignments]

    membership = np.eye(5)[classes]
    gains = class_gains(
        count_transitions(classes),
        classes,
        bigram_counts.T @ membership,
        bigram_counts @ membership,
        np.diag(bigram_counts),
    )
    for word_id, target_class in np.ndindex(gains.shape):
        new_classes = np.where(np.arange(12) == word_id, target_class, classes)
        expected_delta = log_likelihood(
            count_transitions(new_classes)
        ) - log_likelihood(count_transitions(classes))
        assert gains[word_id, target_class] - gains[
            word_id, classes[word_id]
        ] == pytest.approx(expected_delta, abs=1e-8)


def test_classes_separate_parts_of_speech(model):
    class_id_sets = [
        set(model.classes[_get_clustering_ids(model.frequent, pa.array(word_class))])
        for word_class in WORD_CLASSES
    ]
    assert sum(map(len, class_id_sets)) == len(set().union(*class_id_sets))


def test_scores_match_brute_force(spark, model, training):
    rng = random.Random(1)
    texts = [*training[-6:], "never SEEN the1", generate_sentences(rng, 50_000)]
    scores = collect_by_id(model.score(create_docs_df(spark, texts)))
    assert_base_scores(scores, dict(enumerate(texts)), training)

    words = sorted(
        {token for text in training + texts for token in tokenize_text(text)}
    )
    class_by_word = dict(
        zip(
            words,
            model.classes[
                _get_clustering_ids(model.frequent, pa.array(words))
            ].tolist(),
        )
    )
    training_tokens = [
        END_OF_TEXT,
        *(token for text in training for token in tokenize_text(text)),
    ]
    unigram_counts = Counter(training_tokens[1:])
    transition_counts = Counter(pairwise(map(class_by_word.get, training_tokens)))
    class_token_counts = Counter(map(class_by_word.get, training_tokens[1:]))
    class_vocab_sizes = Counter(map(class_by_word.get, unigram_counts))

    def compute_probability(previous_word, word):
        source_class = class_by_word[previous_word]
        target_class = class_by_word[word]
        emission = (unigram_counts[word] + 1) / (
            class_token_counts[target_class] + class_vocab_sizes[target_class] + 1
        )
        return (
            (transition_counts[source_class, target_class] + 1)
            / (class_token_counts[source_class] + 8)
            * emission
        )

    for doc_id, text in enumerate(texts):
        bigrams = pairwise([END_OF_TEXT, *tokenize_text(text)])
        log_probs = [math.log10(compute_probability(*bigram)) for bigram in bigrams]
        assert scores[doc_id]["score"] == pytest.approx(sum(log_probs), rel=1e-10)
        assert scores[doc_id]["perplexity"] == pytest.approx(10 ** -np.mean(log_probs))


def test_word_order_affects_perplexity_and_every_row_is_scored(spark, model):
    text = generate_sentences(random.Random(2), 8)
    rows = [(None, text), (None, text), (1, " ".join(reversed(text.split())))]
    score_counts = count_row_occurrences(
        model.score(with_conflicting_columns(frame(spark, TEXTS_SCHEMA, rows))),
        "doc_id",
        "perplexity",
    )
    (_, original_perplexity), (_, reversed_perplexity) = sorted_rows = sorted(
        score_counts, key=lambda row: row[1]
    )
    assert [(row[0], score_counts[row]) for row in sorted_rows] == [(None, 2), (1, 1)]
    assert original_perplexity < 14 and reversed_perplexity > 1000
    assert model.score(frame(spark, TEXTS_SCHEMA, [])).count() == 0


def test_model_trained_on_empty_corpus_returns_scores(spark):
    model = ClassBigramModel.fit(frame(spark, TEXTS_SCHEMA, []), n_classes=10, passes=1)
    (row,) = model.score(create_docs_df(spark, ["a b"])).collect()
    assert row[:6] == pytest.approx((0, 3, 0, 0, 0.0, -3.0))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, fleet_dir):
    texts = dict(
        count_row_occurrences(
            load_corpus_table(spark, fleet_dir, "documents"), "doc_id", "text"
        ).keys()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores = collect_by_id(queries.language_model_scores(spark, fleet_dir))
    assert {doc_id for doc_id, row in scores.items() if row["held_out"]} == held_out_ids
    assert_base_scores(
        scores, texts, [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    # Junk text has no predictable word order, so only high-quality documents must all beat the baseline.
    high_quality_ids = count_row_occurrences(
        load_corpus_table(spark, fleet_dir, "labels").where("quality = 1"), "doc_id"
    )
    gains = {
        doc_id: scores[doc_id]["score"] - scores[doc_id]["base_score"]
        for doc_id in held_out_ids
    }
    assert min(gains[doc_id] for doc_id in held_out_ids & high_quality_ids.keys()) > 0
    assert sum(gains.values()) / sum(
        scores[doc_id]["n_tokens"] for doc_id in held_out_ids
    ) > math.log10(2)
