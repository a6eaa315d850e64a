"""Test suffix arrays and repeated-substring removal against brute-force implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import queries
from fleetlake.llm.repeats import remove_repeats
from fleetlake.llm.suffix_arrays import longest_previous_factors, sort_byte_suffixes
from fleetlake.llm.tables import load_corpus_table
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    collect_by_id,
    create_docs_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.rows import count_row_occurrences, frame


def brute_force_remove_repeats(texts, width):
    """Yield the remaining bytes and the number of removed spans for each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        remaining_bytes = bytes(
            value for value, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield remaining_bytes, sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=20).map(bytes), st.integers(1, 20)
)
def test_longest_previous_factors(data, depth):
    starts = np.arange(len(data) - depth + 1)
    suffix_array, lcp = sort_byte_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in starts]
    assert [windows[start] for start in suffix_array] == sorted(windows)
    assert longest_previous_factors(suffix_array, lcp).tolist() == [
        max(
            (
                len(commonprefix([windows[start], previous]))
                for previous in windows[:start]
            ),
            default=0,
        )
        for start in suffix_array
    ]


@pytest.mark.parametrize(("width", "slice_pieces"), [(100, 4096), (100, 4), (7, 50)])
def test_removal_matches_brute_force(spark, width, slice_pieces):
    rng = random.Random(width)
    passage = generate_random_text(rng, 60)
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab" * 400,
        "🚚é" * 90,
        "\0" * 150,
    ]
    texts += [
        passage[:70],
        passage[70:],
        passage,
        passage,
        generate_random_text(rng, 9000) + passage * 2,
    ]
    texts += [generate_random_text(rng, period) * 30 for period in range(1, 15)]
    for _ in range(80):
        start = rng.randrange(200)
        excerpt = passage[start : start + rng.randint(85, 130)]
        texts.append(
            generate_random_text(rng, rng.randrange(9))
            + excerpt
            + generate_random_text(rng, rng.randrange(9))
        )
    texts += ["".join(rng.choices("ab", weights=[40, 1], k=600)) for _ in range(10)]

    rows_by_id = collect_by_id(
        remove_repeats(create_docs_df(spark, texts), width, slice_pieces)
    )
    for doc_id, (remaining_bytes, n_spans) in enumerate(
        brute_force_remove_repeats(texts, width)
    ):
        row = rows_by_id[doc_id]
        assert (row["kept"], len(row["removed"])) == (remaining_bytes, n_spans)
        assert row["n_bytes"] - len(remaining_bytes) == row["n_removed"]
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed"]
        )


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    text = generate_random_text(random.Random(0), 40)
    rows = [(None, text), (5, text), (5, text), (9, text), (9, "other")]
    result = remove_repeats(with_conflicting_columns(frame(spark, TEXTS_SCHEMA, rows)))
    expected = [
        (None, b""),
        (5, text.encode()),
        (5, text.encode()),
        (9, b""),
        (9, b"other"),
    ]
    assert count_row_occurrences(result, "doc_id", "kept") == Counter(expected)
    assert count_row_occurrences(result, "row_id") == {"extra": 5}


def test_handles_empty_input(spark):
    assert remove_repeats(frame(spark, TEXTS_SCHEMA, [])).count() == 0


def test_report_matches_brute_force(spark, fleet_dir):
    docs = sorted(
        count_row_occurrences(
            load_corpus_table(spark, fleet_dir, "documents"), "doc_id", "text"
        )
    )
    expected = Counter()
    for (doc_id, text), (remaining_bytes, n_spans) in zip(
        docs, brute_force_remove_repeats([text for _, text in docs], 100)
    ):
        n_bytes = len(text.encode())
        expected[
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        ] += 1
    assert (
        count_row_occurrences(queries.repeated_passages(spark, fleet_dir)) == expected
    )
