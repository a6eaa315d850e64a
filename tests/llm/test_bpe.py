"""Test BPE against the tokenizers library. All texts, including malformed ones, are synthetic."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlake.llm import queries
from fleetlake.llm.arrays import unpack_binary
from fleetlake.llm.bpe import DEFAULT_FILE, BytePairCodec, encode_texts
from fleetlake.llm.pretokens import PreTokenizer
from fleetlake.llm.tables import load_corpus_table
from fleetlake.llm.vocabulary import NO_TOKEN, Vocabulary
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    collect_by_id,
    generate_random_text,
    with_conflicting_columns,
)
from tests.rows import count_row_occurrences, frame

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'stdm1²é🚚中.!\0",
    "  ",
    "'ll",
    "'re",
    "'VE",
    "the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|"]


def get_tokenizer_path(name=DEFAULT_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path())


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark)


def assert_encodings_match(vocabulary, reference_tokenizer, texts):
    token_ids, offsets = encode_texts(
        vocabulary, PreTokenizer(), pa.array(texts, pa.string())
    )
    actual = [text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, library, texts):
    assert_encodings_match(vocabulary, library, texts)


def test_pretokenization_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = (
        code_point
        for code_point in range(0, 0x32000, 3)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_encodings_match(
        vocabulary,
        library,
        [" ".join(f"{chr(code_point)}'s" for code_point in code_points)],
    )


def test_merges_match_reference_for_long_and_repetitive_words(vocabulary, library):
    long_word = generate_random_text(random.Random(0), 20_000).replace(" ", "")
    repetitive_texts = [
        pattern * count
        for pattern in ("a", "ab", "-", "0", " ", "=-")
        for count in range(1, 140, 3)
    ]
    assert_encodings_match(
        vocabulary, library, [long_word, "a" * 100_001, *repetitive_texts]
    )


def test_refute_flags_exactly_the_incorrect_encodings(vocabulary, library):
    words = [
        f" {word}" for word in generate_random_text(random.Random(1), 3000).split()
    ]
    data, offsets = unpack_binary(pa.array(words))
    proposed_ids = vocabulary.propose(data, offsets)
    candidates = [
        word_ids[word_ids != NO_TOKEN].tolist()
        for word_ids in np.split(proposed_ids, offsets[1:-1])
    ]
    is_incorrect = [
        candidate != library.encode(word).ids
        for candidate, word in zip(candidates, words)
    ]
    assert vocabulary.refute(proposed_ids, offsets).tolist() == is_incorrect
    assert 0 < sum(is_incorrect) < len(is_incorrect)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, packed):
    long_text = generate_random_text(random.Random(2), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "a <|endoftext|>b"),
        *[(3, "twin")] * 2,
        (4, long_text),
    ]
    decoded_df = codec.decode(
        codec.encode(with_conflicting_columns(frame(spark, TEXTS_SCHEMA, rows)), packed)
    )
    expected = Counter((doc_id, text or "", "extra") for doc_id, text in rows)
    assert count_row_occurrences(decoded_df, "doc_id", "text", "`a.b`") == expected
    assert (
        codec.decode(codec.encode(frame(spark, TEXTS_SCHEMA, []), packed)).count() == 0
    )


def test_decoding_matches_reference_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(3)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 70000], k=rng.randrange(8))
        for _ in range(500)
    ]
    encoded_df = frame(
        spark,
        "doc_id int, ids array<int>",
        list(enumerate([*id_sequences, None, [None, -1]])),
    )
    expected = [
        library.decode(token_ids, skip_special_tokens=False)
        for token_ids in id_sequences
    ] + ["", ""]
    assert count_row_occurrences(codec.decode(encoded_df), "doc_id", "text") == Counter(
        enumerate(expected)
    )


def test_round_trip_report_hashes_match_reference(spark, fleet_dir, library):
    def build_expected_row(doc_id, text):
        token_ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        digests = (
            hashlib.sha256(value).hexdigest()
            for value in (token_ids.tobytes(), text.encode())
        )
        return doc_id, len(token_ids), *digests

    docs = collect_by_id(load_corpus_table(spark, fleet_dir, "documents"))
    expected = Counter(
        build_expected_row(doc_id, row["text"]) for doc_id, row in docs.items()
    )
    assert count_row_occurrences(queries.token_round_trip(spark, fleet_dir)) == expected
