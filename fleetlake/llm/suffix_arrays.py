"""Suffix arrays with their longest common prefix (LCP) and longest previous factor (LPF) arrays.

Suffixes are sorted only to the depth the caller requests, so the cost does not depend on the length
of repeated substrings in the text.
"""

import numpy as np

from fleetlake.llm.arrays import sliding_uint64

_BYTE_STEPS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def _argsort_within_groups(groups: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Argsort by group, then by key. Two single-key sorts are much faster than `np.lexsort`."""
    key_order = np.argsort(keys)
    return key_order[
        np.sort(groups[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    ]


def sort_suffixes(
    symbols: np.ndarray, starts: np.ndarray, depth: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` symbols, spaced `stride` apart.

    Each step sorts only the groups that are still tied and differ in their next symbol.

    Returns:
        The suffix array and the LCP array (symbols shared with the preceding suffix).
    """
    suffix_array = starts.copy()
    lcp = np.full(len(suffix_array), depth)
    lcp[:1] = 0
    is_tied = lcp[1:] == depth
    for step in range(depth):
        keys = symbols[step * stride :][suffix_array]
        mismatches = np.flatnonzero(is_tied & (keys[1:] != keys[:-1]))
        if not len(mismatches):
            continue
        group_ids = np.append(0, np.cumsum(~is_tied))
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[mismatches]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = unsorted_idx[
            _argsort_within_groups(group_ids[unsorted_idx], keys[unsorted_idx])
        ]
        suffix_array[unsorted_idx], keys[unsorted_idx] = (
            suffix_array[sorted_idx],
            keys[sorted_idx],
        )
        split_points = np.flatnonzero(is_tied & (keys[1:] != keys[:-1]))
        lcp[split_points + 1], is_tied[split_points] = step, False
    return suffix_array, lcp


def sort_byte_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run `sort_suffixes` eight bytes at a time. Each suffix must have at least `depth` bytes."""
    words = sliding_uint64(data, ">").astype(np.uint64)
    word_depth = -(-depth // 8)
    suffix_array, lcp = sort_suffixes(words, starts, word_depth, stride=8)
    matched_bytes = 8 * np.minimum(lcp[1:], word_depth - 1)
    diff_bits = (
        words[suffix_array[1:] + matched_bytes]
        ^ words[suffix_array[:-1] + matched_bytes]
    )
    lcp[1:] = matched_bytes + 8 - np.searchsorted(_BYTE_STEPS, diff_bits, "right")
    return suffix_array, np.minimum(lcp, depth)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    The search is vectorised across all suffixes using pointer jumping.
    """
    match_lengths = lcp.copy()
    pointers = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        predecessors = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[predecessors]
        )
        pointers[active] = pointers[predecessors]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix that also starts earlier.

    The longest match is with the previous or next smaller position in suffix order (Crochemore and
    Ilie, "Computing longest previous factor in linear time and applications", 2008). Factors
    shorter than `min_length`, which must be positive, are pruned and reported as 0.
    """
    previous_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), min_length
    )
    return np.maximum(previous_lcp, next_lcp[::-1])
