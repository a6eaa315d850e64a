"""BM25 weights and an inverted index with block-max WAND search.

The search follows Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011),
with a fixed score threshold instead of top-k. It is vectorised across all queries in a chunk.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.arrays import concat_ranges, run_starts
from fleetlake.operators.joins import lookup_join

# The score of a query that contains every term of a document. Integer scores keep sums exact.
FULL_SCORE = 1_000_000

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75


def bm25_postings(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row of `keys`, `term` and `impact` per distinct term in each document's `terms`.

    An impact is the term's BM25 weight, normalised so that a document's impacts sum to
    `FULL_SCORE`. A single threshold then works regardless of length. Documents must be short.
    """
    num_docs, mean_length = docs.agg(F.count("*"), F.avg(F.size("terms"))).first()
    terms = docs.select(
        *keys, F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    term_freqs = terms.groupBy(*keys, "length", "term").agg(F.count("*").alias("times"))
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))

    idf = F.log1p((num_docs - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") / (mean_length or 1))
    weight = idf * F.col("times") * (_K1 + 1) / (F.col("times") + length_norm)
    impact = F.ceil(FULL_SCORE * weight / F.sum(weight).over(Window.partitionBy(*keys)))
    return lookup_join(term_freqs, doc_freqs, ["term"]).select(
        *keys, "term", impact.alias("impact")
    )


class BlockMaxIndex:
    """Inverted index that stores the maximum impact of each posting list and each of its blocks.

    Args:
        terms, doc_ids, impacts: The postings, in any order. Document ids start at 0.
        block_size: Number of postings per block.
    """

    def __init__(
        self,
        terms: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> None:
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._terms = pd.Index(vocabulary)
        # Each posting list ends with a sentinel past the last document id, where its cursor stops.
        self._end = int(doc_ids.max(initial=-1)) + 1
        sentinel_keys = self._key(np.arange(len(vocabulary)), self._end)
        keys = np.concatenate([self._key(term_ids, doc_ids), sentinel_keys])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.concatenate([impacts, np.zeros_like(sentinel_keys)])[order]
        term_ids, self._entries = np.divmod(self._keys, self._end + 1)

        self._list_starts = run_starts(term_ids)
        self._list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        lengths = np.diff(self._list_starts, append=len(term_ids))
        block_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(lengths), lengths) % block_size == 0
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last_key = np.maximum.reduceat(self._keys, block_starts)
        self._block_last_entry = np.maximum.reduceat(self._entries, block_starts)

    def _key(self, term_ids: np.ndarray, doc_ids: np.ndarray | int) -> np.ndarray:
        return term_ids * (self._end + 1) + doc_ids

    def lookup(self, terms: np.ndarray) -> np.ndarray:
        """Return the posting list id of each term, or -1 if the term is not indexed."""
        return self._terms.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return all (query, document, score) rows that reach `threshold`, which must be positive.

        Args:
            query_ids, list_ids: The query id and posting list id for each term of each query.
        """
        cursors = np.sort(query_ids * len(self._terms) + list_ids)
        cursor_queries, term_ids = np.divmod(
            cursors[run_starts(cursors)], max(len(self._terms), 1)
        )
        positions = self._list_starts[term_ids]
        results = [np.zeros((0, 3), np.int64)]
        while len(cursor_queries):
            order = np.argsort(self._key(cursor_queries, self._entries[positions]))
            term_ids, positions = term_ids[order], positions[order]
            doc_ids = self._entries[positions]
            query_starts = run_starts(cursor_queries)
            cursor_counts = np.diff(query_starts, append=len(cursor_queries))

            # The pivot is the first document whose cumulative upper bound reaches the threshold.
            max_impacts = self._list_max[term_ids]
            cumulative_bounds = np.cumsum(max_impacts)
            meets_threshold = (
                cumulative_bounds
                - np.repeat(
                    (cumulative_bounds - max_impacts)[query_starts], cursor_counts
                )
                >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, doc_ids, self._end), query_starts
            )
            cursor_pivots = np.repeat(pivots, cursor_counts)
            up_to_pivot = doc_ids <= cursor_pivots

            # Block maxima at the pivot give a tighter bound. Skip the blocks if it is too low.
            block_ids = np.searchsorted(
                self._block_last_key, self._key(term_ids, cursor_pivots)
            )
            is_candidate = (
                np.add.reduceat(self._block_max[block_ids] * up_to_pivot, query_starts)
                >= threshold
            )
            skip_targets = np.where(
                up_to_pivot, self._block_last_entry[block_ids] + 1, doc_ids
            )
            is_aligned = is_candidate & (doc_ids[query_starts] == pivots)
            scores = np.add.reduceat(
                self._impacts[positions] * up_to_pivot, query_starts
            )
            hits = is_aligned & (scores >= threshold)
            results.append(
                np.column_stack(
                    [cursor_queries[query_starts[hits]], pivots[hits], scores[hits]]
                )
            )

            targets = np.where(
                is_candidate,
                pivots + is_aligned,
                np.minimum.reduceat(skip_targets, query_starts),
            )
            targets = np.maximum(np.repeat(targets, cursor_counts), doc_ids)
            cursor_queries, term_ids, targets = (
                array[targets < self._end]
                for array in (cursor_queries, term_ids, targets)
            )
            positions = np.searchsorted(self._keys, self._key(term_ids, targets))
        return np.concatenate(results)
