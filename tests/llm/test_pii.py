"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import queries
from fleetlake.llm.pii import find_personal_data, redact_personal_data, find_pii_spans
from fleetlake.llm.tables import load_corpus_table
from tests.llm.corpus import TEXTS_SCHEMA, collect_by_id, with_conflicting_columns
from tests.rows import count_row_occurrences, frame

CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a.@+- (0159é\u200b",
    "255",
    "256",
    "1.2.",
    "b.org",
    CARD_NUMBER,
    " dot ",
    "[at]",
    "one ",
    "ﬁ",
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    values = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_plain_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if span.plain] == find_reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)example(DOT)org"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "jo @ example.com"),
        ("email", "jо＠ехаmple．com"),
        ("email", "j\u200bo@exam\u00adple\u200d.com"),
        ("email", "oﬃce[at]example.com"),
        ("ip", "one nine two dot one six eight dot zero dot one"),
        ("email", "jo AT example.com"),
        ("email", "jo -at- example -dot- org"),
        ("email", "jo @ example . com"),
        ("email", "&#106;o&#x40;example&period;co&#109;"),
        ("email", "jo%40example.com"),
        ("ip", "10[.]0[.]0[.]7"),
        ("ip", "10 . 0 . 0 . 7"),
        ("ip", "١٩٢.١٦٨.٠.١"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("phone", "plus four nine, three zero five five five zero one"),
        ("phone", "fünf fünf fünf null eins null zwei drei vier fünf"),
        ("phone", "triple five, oh one oh, double two three four"),
        ("phone", "＋1 555‑010‑2345"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguised):
    prefix = "🚚 two ﬁne\u200b cafés [dot] say: "
    text = f"{prefix}{disguised}; three more"
    assert find_pii_spans(text) == [(kind, len(prefix), len(prefix + disguised), False)]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. Look at example.com for one, two or three ideas.",
        "Stare at the dot above the line.",
        "Version 1.2.3 of 300.1.1.1, order 4111111111111112, year 2024 plus 1.",
        "Count one two three four five six seven eight nine.",
        "Привет, мир at Москва.",
        "Oh, a double one! LOOK AT EXAMPLE.COM . Net prices are 10%40 &amp; more.",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a@",
        "+1 ",
        " at a",
        "one ",
        "é",
        "(",
        "a.",
        "&#1;",
        "%40",
        "oh ",
    ],
)
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_pii_spans(unit * 100_000 + "; jo@example.com")[0].kind == "email"


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    redacted_by_text = {
        None: None,
        "": "",
        f"+1 (555) 010-2345 {CARD_NUMBER.replace(' ', '')}!": "[PHONE] [CARD]!",
        "renée@example.com or jo [at] example.org, 10.0.0.1": "[EMAIL] or [EMAIL], [IP]",
    }
    docs = with_conflicting_columns(
        frame(spark, TEXTS_SCHEMA, [(None, text) for text in redacted_by_text] * 2)
    )
    assert count_row_occurrences(redact_personal_data(docs), "text", "spans") == {
        (text, "extra"): 2 for text in redacted_by_text.values()
    }
    assert count_row_occurrences(
        find_personal_data(docs).selectExpr("size(spans)")
    ) == {0: 4, 2: 2, 4: 2}
    assert find_personal_data(docs.limit(0)).count() == 0
    assert redact_personal_data(docs.limit(0)).count() == 0


def test_report_counts_plain_spans_and_finds_none_in_clean_texts(spark, fleet_dir):
    rows_by_id = collect_by_id(queries.personal_data(spark, fleet_dir))
    for doc_id, text in count_row_occurrences(
        load_corpus_table(spark, fleet_dir, "documents"), "doc_id", "text"
    ):
        row, spans = rows_by_id[doc_id], find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert extract_digits(text) or not row["spans"]
