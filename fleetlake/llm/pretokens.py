"""Split texts into pre-tokens, the units within which a byte-level BPE tokenizer applies merges.

A pre-token is an English contraction; a run of letters, of digits or of other symbols with an
optional leading space; or a run of whitespace. Each boundary depends only on neighbouring
characters, so boundary detection is vectorised over a whole chunk.
"""

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# Suffixes that form a contraction after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_CHARACTER_CLASSES = (r"\s", r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
_BLANK, _UNSEEN = 0, len(_CHARACTER_CLASSES)


class PreTokenizer:
    """Finds pre-token boundaries, caching each code point's character class on first use."""

    def __init__(self) -> None:
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds[code_points]
        uncached = np.unique(code_points[char_classes == _UNSEEN])
        if not len(uncached):
            return char_classes
        # Classify with the tokenizers library's Unicode tables, which differ from Python's.
        for char_class, pattern in enumerate(_CHARACTER_CLASSES):
            remove_matches = Split(Regex(pattern), "removed").pre_tokenize_str
            self._kinds[
                [
                    code_point
                    for code_point in uncached.tolist()
                    if not remove_matches(chr(code_point))
                ]
            ] = char_class
        return self._kinds[code_points]

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return pre-token byte offsets in UTF-8 `data`, where `text_offsets` delimit the texts."""
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        is_text_boundary = np.zeros(len(byte_offsets), bool)
        is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True

        char_classes = self._kinds_of(code_points)
        is_token_boundary = is_text_boundary.copy()
        is_token_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word. A plain space attaches to the word.
        is_whitespace = char_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_token_boundary[last_whitespace] = True
        is_token_boundary[
            last_whitespace[code_points[last_whitespace] == ord(" ")] + 1
        ] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_token_boundary[matches + 1] = False
            is_token_boundary[matches + 1 + len(suffix)] = True
        return byte_offsets[is_token_boundary]
