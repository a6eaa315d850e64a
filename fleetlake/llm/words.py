"""Vectorised 64-bit hashing of words and word n-grams over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetlake.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary,
)

WHITESPACE = b" \t\n\v\f\r"


class HashSequences(NamedTuple):
    """Ordered hashes for a batch of texts. Text `i` spans `hashes[offsets[i] : offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, index: int) -> np.ndarray:
        """Return the hashes of the text at `index`."""
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a mask of the bytes in `data` that appear in `values`."""
    lookup_table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word, splitting on `separators` and at `offsets`."""
    in_word = ~bytes_isin(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> HashSequences:
    """Split each text into words and hash them."""
    data, offsets = unpack_binary(texts)
    starts, lengths = word_spans(data, offsets, separators)
    return HashSequences(
        hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)


def word_ngrams(words: HashSequences, n: int) -> HashSequences:
    """Hash the word n-grams of each text. Texts with fewer than `n` words produce none."""
    counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
    windows = window_hashes(words.hashes, n)
    return HashSequences(
        windows[concat_ranges(words.offsets[:-1], counts)], lengths_to_offsets(counts)
    )
