"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The raw text is scanned first. Transducers then normalise escapes, homoglyphs, spelled-out digits
and "at"/"dot" obfuscation, and matches in the normalised text are mapped back to source offsets.
Every scan runs in linear time, and no shuffle is required.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import with_kernel_columns
from fleetlake.llm.frames import sanitise_text
from fleetlake.llm.transducers import DEOBFUSCATORS, NormalisedText

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Stricter patterns that still match a number directly adjacent to another one.
_GROUPED_CARD = re.compile(
    r"\b(?:[0-9]{16,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
)
_GROUPED_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![0-9])")
# A number without a country code is reported only if its digits were spelled out.
_NATIONAL_PHONE = re.compile(r"(?<![0-9+])[0-9]{10,15}(?![0-9])")
_TOP_LEVEL_DOMAIN = re.compile(
    r"\.(?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|app|dev)$", re.I
)

_DIGIT = re.compile("[0-9]")
_LETTER = re.compile("[A-Za-z]")


class Span(NamedTuple):
    """A PII match, as code point offsets into the source text. `end` is exclusive."""

    kind: str
    start: int
    end: int
    plain: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, extending left from each @ to avoid rescanning long words."""
    position = 0
    for domain in _DOMAIN.finditer(text):
        start = position + len(
            text[position : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        position = domain.start()
        if start < position:
            position = domain.end()
            yield start, position


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in _DIGIT.findall(found)]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_DIGIT.findall(found)) <= 15


_NUMBER_DETECTORS = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)
_GROUPED_NUMBER_DETECTORS = (
    ("card", _GROUPED_CARD, _is_card),
    ("phone", _GROUPED_PHONE, _is_phone),
)


def _find_identifiers(
    text: str, number_detectors: Iterable[tuple]
) -> Iterator[tuple[str, int, int]]:
    for start, end in _find_emails(text):
        yield "email", start, end
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in number_detectors:
            for match in pattern.finditer(text):
                if is_valid(match[0]):
                    yield kind, *match.span()


def _find_deobfuscated_spans(text: str) -> Iterator[Span]:
    """Yield the source spans of PII detected after deobfuscating `text`."""
    normalised = NormalisedText(text, DEOBFUSCATORS)
    number_detectors = (
        *_NUMBER_DETECTORS,
        *_GROUPED_NUMBER_DETECTORS,
        ("phone", _NATIONAL_PHONE, _is_phone),
    )
    for kind, match_start, match_end in _find_identifiers(
        normalised.text, number_detectors
    ):
        start, end = normalised.source_span(match_start, match_end)
        matched_text = normalised.text[match_start:match_end]
        source_text = text[start:end]
        # Avoid false positives on prose such as "look at the dot above".
        if (
            kind == "email"
            and source_text.replace(" ", "").isalnum()
            and not _TOP_LEVEL_DOMAIN.search(matched_text)
        ):
            continue
        if (
            kind != "phone"
            or matched_text.startswith("+")
            or _LETTER.search(source_text)
        ):
            yield Span(kind, start, end, False)


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in `text`, sorted by kind in `PII_KINDS` order and then by position."""
    plain_spans = [
        Span(*match, True) for match in _find_identifiers(text, _NUMBER_DETECTORS)
    ]
    spans = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(
        [*plain_spans, *_find_deobfuscated_spans(text)],
        key=lambda s: (s.start, -s.end, not s.plain),
    ):
        if span.plain or span.end > max_end_by_kind[span.kind]:
            spans.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _redact_text(text: str | None) -> str | None:
    if text is None:
        return None
    parts, position = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace `text` with `spans`, an array of (kind, start, end, plain) in `find_pii_spans` order.

    Plain spans are the leftmost matches of each kind in the raw text: an email address with a
    dotted domain, four octets up to 255, 16 to 19 digits that pass the Luhn check, or a + followed
    by 8 to 15 digits. Other spans are obfuscated or adjacent identifiers, and never replace a plain
    span.

    Null or empty text has no spans, and long texts are not truncated. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output. Other columns
    pass through, including nulls, except that an existing `spans` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [[find_pii_spans(text) for text in texts.to_pylist()]]

    schema = (
        "spans array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>"
    )
    return with_kernel_columns(
        docs, [sanitise_text()], detect_batch, schema, drop=["text"]
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans merge into one placeholder, and null text stays null. Other edge cases are
    handled as in `find_personal_data`.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [[_redact_text(text) for text in texts.to_pylist()]]

    return with_kernel_columns(
        docs, [F.make_valid_utf8("text")], redact_batch, "text string"
    )
