"""Test the corpus pipeline end to end. All data, including addresses, is synthetic."""

import random

import pytest

import corpus_pipeline
from fleetlake.llm.bpe import BytePairCodec
from fleetlake.llm.tables import TABLES
from tests.llm.corpus import (
    collect_by_id,
    generate_random_text,
    with_conflicting_columns,
)
from tests.rows import count_row_occurrences, frame

BENCHMARK_ITEM = generate_random_text(random.Random(9), 25)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    frame(spark, TABLES["benchmark"], [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def documents(spark, id_text_pairs):
    rows = [
        (doc_id, text, "en", "a", len(text or "")) for doc_id, text in id_text_pairs
    ]
    return frame(spark, TABLES["documents"], rows)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    rng = random.Random(0)
    boilerplate = generate_random_text(rng, 12)
    unique_texts = [generate_random_text(rng, 100) for _ in range(9)]
    texts = [f"{text}\n{boilerplate}" for text in unique_texts[:7]]
    texts += [
        f"{unique_texts[7]} jo [at] example.com",
        None,
        "too short",
        boilerplate,
        "again and " * 40,
    ]
    texts += [
        unique_texts[0],
        f"{unique_texts[1]} more",
        f"{unique_texts[8]} {BENCHMARK_ITEM}",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{corpus_dir}/documents.parquet")

    result = collect_by_id(
        BytePairCodec(spark).decode(corpus_pipeline.run(spark, corpus_dir))
    )
    expected = [*unique_texts[:7], f"{unique_texts[7]} [EMAIL]"]
    assert {doc_id: row["text"] for doc_id, row in result.items()} == dict(
        enumerate(expected)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in result.values())


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", {None: 1, 3: 2}),
        ("near_dedup", {None: 2, 2: 1, 3: 1}),
        ("decontamination", {None: 2, 2: 1, 3: 2}),
        ("pii", {None: 2, 2: 1, 3: 2}),
        ("bpe", {None: 2, 2: 1, 3: 2}),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, kept):
    rng = random.Random(1)
    duplicate_text = generate_random_text(rng, 30)
    docs = documents(
        spark,
        [
            (None, generate_random_text(rng, 150_000)),
            (2, ""),
            (3, duplicate_text),
            (3, duplicate_text),
        ],
    )
    docs = docs.union(frame(spark, TABLES["documents"], [(None,) * 5]))
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, with_conflicting_columns(docs), corpus_dir)
    assert count_row_occurrences(result, "doc_id") == kept
    assert name == "bpe" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), corpus_dir).count() == 0
