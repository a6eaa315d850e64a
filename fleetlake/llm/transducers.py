"""Normalise obfuscated text and map offsets in the result back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from html import unescape
from typing import NamedTuple

# Homoglyphs, such as Cyrillic and Greek letters and punctuation, mapped to their ASCII equivalents.
_CONFUSABLES = {
    **dict(zip("аеіјкмопрсѕтухһԁԛԝ", "aeijkmonpcstyxhdqw")),
    **dict(zip("АВЕІЈКМНОРСЅТУХ", "ABEIJKMHOPCSTYX")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("ıłøɑɡ", "iloag")),
    **dict.fromkeys("‐‑‒–−", "-"),
    "。": ".",
    "ß": "ss",
}

# The names of the digits 0 to 9 in English, German, French and Spanish, without accents.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier funf sechs sieben acht neun",
    "zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}
# Digit multipliers in spoken English: "double five oh" is 550.
_MULTIPLES = {"double": 2, "triple": 3}

# Spelled-out forms of "@" and "." in addresses, in the same languages.
_AT = "(?:at|arobase|arroba)"
_DOT = "(?:dot|punkt|point|punto)"


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of `pattern` with `output(match)`."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]


class RewrittenText:
    """The result of applying one transducer, with an offset mapping back to the source."""

    def __init__(self, source: str, transducer: Transducer) -> None:
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        shift = 0

        def replace(match: re.Match) -> str:
            nonlocal shift
            replacement = transducer.output(match)
            start, end = match.span()
            if len(replacement) != 1 or end - start != 1:
                self._starts.append(start + shift)
                shift += len(replacement) - (end - start)
                self._edits.append((end + shift, start, end))
            return replacement

        self.text = transducer.pattern.sub(replace, source)

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the character at `position`."""
        edit_idx = bisect_right(self._starts, position) - 1
        output_end, start, end = self._edits[edit_idx] if edit_idx >= 0 else (0, 0, 0)
        if position < output_end:
            return start, end
        source_position = end + position - output_end
        return source_position, source_position + 1


class NormalisedText:
    """The result of applying a sequence of transducers in order."""

    def __init__(self, source: str, transducers: Sequence[Transducer]) -> None:
        self.text = source
        self._steps = []
        for transducer in transducers:
            self._steps.append(step := RewrittenText(self.text, transducer))
            self.text = step.text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of `text` back to its source span."""
        for step in reversed(self._steps):
            start = step.origin(start)[0]
            end = step.origin(end - 1)[1]
        return start, end


class _AsciiFoldingMap(dict):
    """An ASCII folding cache that drops invisible characters and preserves unmappable ones."""

    def __missing__(self, character: str) -> str:
        decomposed = unicodedata.normalize("NFKD", character)
        folded = "".join(
            str(unicodedata.decimal(part, _CONFUSABLES.get(part, part)))
            for part in decomposed
            if unicodedata.category(part) not in ("Mn", "Me", "Cf")
        )
        self[character] = folded if folded.isascii() else character
        return self[character]


def _alternation_pattern(words: Sequence[str]) -> str:
    """Build a regex alternation of `words`, grouped by first letter so mismatches fail fast."""
    initials = sorted({word[0] for word in words})
    suffix_patterns = (
        "|".join(word[1:] for word in words if word[0] == initial)
        for initial in initials
    )
    return (
        "(?:"
        + "|".join(
            f"{initial}(?:{suffixes})"
            for initial, suffixes in zip(initials, suffix_patterns)
        )
        + ")"
    )


def _bracketed_pattern(pattern: str) -> str:
    return rf" ?[\[({{<] ?{pattern} ?[\])}}>] ?"


_ASCII_FOLDING_MAP = _AsciiFoldingMap()
_DIGIT = _alternation_pattern(list(_DIGITS))
_DOMAIN_LABEL = "[a-z0-9-]++"

ESCAPES = Transducer(
    re.compile(r"%40|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);"),
    lambda match: "@" if match[0] == "%40" else unescape(match[0]),
)

HOMOGLYPHS = Transducer(
    re.compile(r"[^\x00-\x7f]"), lambda match: _ASCII_FOLDING_MAP[match[0]]
)

# The separator between two spelled-out digits is consumed with the first, so "one nine two" becomes
# 192. "oh" is treated as zero only after another digit.
_DIGIT_SEPARATOR = "(?:, |[ -])"
_MULTIPLIER_PATTERN = "|".join(_MULTIPLES)
_SPOKEN_DIGITS = re.compile(
    rf"\b(?:({_MULTIPLIER_PATTERN})[ -])?({_DIGIT})\b((?:{_DIGIT_SEPARATOR}oh\b)*+)"
    rf"(?:{_DIGIT_SEPARATOR}(?=(?:(?:{_MULTIPLIER_PATTERN})[ -])?{_DIGIT}\b))?",
    re.ASCII | re.IGNORECASE,
)


def _spoken_to_digits(match: re.Match) -> str:
    multiplier, digit_name, zeros = (group.lower() for group in match.groups(""))
    return _DIGITS[digit_name] * _MULTIPLES.get(multiplier, 1) + "0" * zeros.count("oh")


SPELLED_DIGITS = Transducer(_SPOKEN_DIGITS, _spoken_to_digits)

_SIGNS = {"at": "@", "dot": ".", "plus": "+"}
_SIGN_NAMES = re.compile(
    r"(?=[ _\[({<p])(?:" rf"(?P<at>{_bracketed_pattern(f'(?:{_AT}|@)')}|_at_| -at- | @ "
    # Treat uppercase "AT" as "@" when the surrounding text is lowercase.
    r"|(?-i:(?<=[a-z0-9]) AT (?=[a-z]))"
    # A bare "at" is ordinary prose unless the following domain is also obfuscated.
    rf"| {_AT} (?=(?:{_DOMAIN_LABEL}\.)*+{_DOMAIN_LABEL}(?: dot |{_bracketed_pattern(_DOT)})[a-z]))"
    rf"|(?P<dot>{_bracketed_pattern(rf'(?:{_DOT}|[.])')}|_dot_| -dot- | dot "
    rf"| (?<=[0-9] )(?:{_DOT}|[.]) (?=[0-9])| [.] (?=(?:com|org|net|edu|gov)\b))"
    r"|(?P<plus>\bplus ?(?=[0-9])))",
    re.ASCII | re.IGNORECASE,
)
SPELLED_SIGNS = Transducer(_SIGN_NAMES, lambda match: _SIGNS[match.lastgroup])

DEOBFUSCATORS = (ESCAPES, HOMOGLYPHS, SPELLED_DIGITS, SPELLED_SIGNS)
