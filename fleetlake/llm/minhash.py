"""Compute shingle sets and their MinHash signatures using one-permutation hashing.

Each shingle is hashed once. The hash determines its bin, and each bin stores its minimum hash.
Empty bins are filled by optimal densification (Shrivastava, "Optimal densification for fast and
accurate minwise hashing", 2017), so the probability that two sets collide in a given bin equals
their Jaccard similarity.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts,
)
from fleetlake.llm.words import HashSequences, hash_words, word_ngrams


def shingle_sets(texts: pa.Array, width: int) -> HashSequences:
    """Return each text's sorted, distinct `width`-word shingle hashes, ignoring ASCII case.

    A text shorter than `width` words produces a single shingle. A text with no words produces none.
    """
    words = hash_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    shingles, offsets = word_ngrams(
        HashSequences(padded_hashes, lengths_to_offsets(word_counts + padding)), width
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_starts(shingles, offsets_to_segment_ids(offsets))
    return HashSequences(
        shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def minhash_signatures(sets: HashSequences, bins: int) -> np.ndarray:
    """Return a signature of length `bins` per set from `shingle_sets`. Empty sets get all zeros."""
    set_ids = offsets_to_segment_ids(sets.offsets)
    bin_ids = (
        (sets.hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    ).astype(np.int64)
    bin_starts = run_starts(set_ids, bin_ids)
    signatures = np.zeros((len(sets.offsets) - 1, bins), np.uint64)
    signatures[set_ids[bin_starts], bin_ids[bin_starts]] = sets.hashes[bin_starts]

    # Each bin probes itself, then the other bins in its own pseudorandom order, and copies the
    # first non-empty one. probe_ranks[j, i] is the position of bin j in bin i's probe sequence.
    sort_keys = mix64(np.arange(1, bins * bins + 1)).reshape(bins, bins)
    np.fill_diagonal(sort_keys, 0)
    probes = np.argsort(sort_keys, axis=1)
    probe_ranks = np.argsort(probes, axis=1).T.astype(np.int16, order="C")
    all_bins = np.arange(bins)
    filled_bins_by_set = np.split(
        bin_ids[bin_starts], np.searchsorted(bin_starts, sets.offsets[1:-1])
    )
    for signature, filled_bins in zip(signatures, filled_bins_by_set):
        if 0 < len(filled_bins) < bins:
            signature[:] = signature[
                probes[all_bins, probe_ranks[filled_bins].min(axis=0)]
            ]
    return signatures


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each signature to one LSH bucket per band. Buckets are not shared across bands."""
    salted_hashes = mix64(signatures + mix64(np.arange(signatures.shape[1])))
    return (
        salted_hashes.reshape(len(signatures), bands, -1)
        .sum(axis=2, dtype=np.uint64)
        .view(np.int64)
    )
