"""Train a class-based bigram language model (Brown et al., 1992) and score texts with it.

    P(word | previous word) = P(word class | previous class) * P(word | word class)

Both factors use add-one smoothing, and each class reserves probability mass for out-of-vocabulary
words. The model stores a count for every word in the corpus. Frequent words are bounded in number
and are broadcast. Rare words are looked up with a join, where their low counts prevent skew.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    hash_spans,
    lists,
    lengths_to_offsets,
    segment_sums,
    unpack_binary,
)
from fleetlake.llm.batches import with_kernel_columns, map_chunks, broadcast_value
from fleetlake.llm.exchange import cluster_words
from fleetlake.llm.frames import stored, sanitise_text
from fleetlake.llm.word_pairs import neighbour_counts

# Words are lowercased, so they cannot collide with this token.
END_OF_TEXT = "</S>"

# Rare words have too few neighbours to cluster individually, so they are bucketed by suffix.
_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 2048

# Longer words are treated as rare, which also bounds the broadcast size in bytes.
_MAX_FREQUENT_WORD_BYTES = 64

_CHUNK_BYTES = 4 << 20


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the vocabulary, each token's index in it, and per-text offsets."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), END_OF_TEXT, " ")
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy().astype(np.intp)
    return (
        tokens.dictionary,
        token_ids,
        lengths_to_offsets(token_lists.value_lengths().to_numpy()),
    )


def _get_suffix_buckets(words: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(words)
    lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
    return (hash_spans(data, offsets[1:] - lengths, lengths) % _SUFFIX_BUCKETS).astype(
        np.int64
    )


def _get_clustering_ids(frequent_words: pa.Array, words: pa.Array) -> np.ndarray:
    """Map each word to its index in `frequent_words`, or to a suffix bucket id after that range."""
    indices = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
    return np.where(
        indices >= 0, indices, len(frequent_words) + _get_suffix_buckets(words)
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.Array) -> list:
        vocab, token_ids, _ = _tokens(chunk)
        return [vocab, _get_suffix_buckets(vocab), np.bincount(token_ids)]

    partial_counts = map_chunks(
        texts, count_chunk, "word string, ending int, count bigint", 2 * _CHUNK_BYTES
    )
    return stored(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained class-based bigram model.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with `END_OF_TEXT`.

    Attributes:
        counts: Every `word` in the training corpus with its `count`.
        frequent, frequent_counts: The individually clustered words and their counts.
        classes: Class assignments for the frequent words, followed by those for the suffix buckets.
        transitions: The matrix of class bigram counts.
        class_words: The number of distinct words in each class.
    """

    counts: DataFrame
    frequent: pa.Array
    frequent_counts: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 64,
        passes: int = 8,
        min_frequency: float = 2e-6,
    ) -> Self:
        """Train on the full `text` of each row, including duplicates. Nulls are treated as empty.

        Args:
            passes: The number of exchange clustering passes. Each reassigns up to half the words.
            min_frequency: The minimum relative frequency of a frequent word, which must also occur
                at least five times. At most 1 / `min_frequency` words are collected or broadcast.
        """
        texts = docs.select(sanitise_text())
        counts = _count_words(texts)
        is_end_token = F.col("word") == END_OF_TEXT
        total_tokens, n_end_tokens = counts.agg(
            F.sum("count"), F.sum(F.when(is_end_token, F.col("count")))
        ).first()
        is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
        is_frequent = is_short & (
            F.col("count") >= max(5, min_frequency * (total_tokens or 0))
        )
        words = counts.where(~is_end_token)

        sort_keys = [("count", "descending"), ("word", "ascending")]
        top_words = words.where(is_frequent).toArrow().sort_by(sort_keys)
        frequent_words = pa.concat_arrays(
            [pa.array([END_OF_TEXT]), *top_words["word"].chunks]
        )
        frequent_broadcast = broadcast_value(docs.sparkSession, frequent_words)

        def encode_tokens(chunk: pa.Array) -> np.ndarray:
            vocab, token_ids, _ = _tokens(chunk)
            return _get_clustering_ids(frequent_broadcast.value, vocab)[token_ids]

        vocab_size = len(frequent_words) + _SUFFIX_BUCKETS
        neighbours = stored(
            neighbour_counts(texts, encode_tokens, vocab_size), "word-neighbours"
        )
        classes, transitions = cluster_words(neighbours, vocab_size, n_classes, passes)

        frequent_counts = np.append(n_end_tokens or 0, top_words["count"].to_numpy())
        suffix_counts = words.where(~is_frequent).groupBy("ending").count().toArrow()
        words_per_id = np.append(frequent_counts > 0, np.zeros(_SUFFIX_BUCKETS))
        words_per_id[len(frequent_words) + suffix_counts["ending"].to_numpy()] = (
            suffix_counts["count"].to_numpy()
        )
        words_per_class = np.bincount(classes, words_per_id, n_classes)
        return cls(
            counts,
            frequent_words,
            frequent_counts,
            classes,
            transitions,
            words_per_class,
        )

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        """Compute the map-side score terms, and list the `rare` words whose counts need a join."""
        class_counts = self.transitions.sum(axis=1)
        transition_probs = (self.transitions + 1) / (
            class_counts[:, None] + len(class_counts)
        )
        transition_scores = np.log10(
            transition_probs / (class_counts + self.class_words + 1)
        )
        counts_by_id = np.append(self.frequent_counts, np.zeros(_SUFFIX_BUCKETS))
        model_broadcast = broadcast_value(
            docs.sparkSession,
            (self.frequent, counts_by_id, self.classes, transition_scores),
        )

        def score_batch(texts: pa.Array) -> list:
            frequent_words, counts, classes, log_transitions = model_broadcast.value
            vocab, token_ids, offsets = _tokens(texts)
            clustering_ids = _get_clustering_ids(frequent_words, vocab)
            token_classes = classes[clustering_ids][token_ids]
            rare_positions = np.flatnonzero(
                (clustering_ids >= len(frequent_words))[token_ids]
            )
            return [
                np.diff(offsets),
                segment_sums((counts[clustering_ids] > 0)[token_ids], offsets),
                segment_sums(np.log10(counts[clustering_ids] + 1)[token_ids], offsets),
                segment_sums(
                    log_transitions[np.roll(token_classes, 1), token_classes], offsets
                ),
                lists(
                    vocab.take(token_ids[rare_positions]),
                    np.searchsorted(rare_positions, offsets),
                ),
            ]

        totals_schema = (
            "n_tokens bigint, known bigint, log_counts double, log_steps double"
        )
        score_terms = with_kernel_columns(
            docs.select("doc_id", "text"),
            [sanitise_text()],
            score_batch,
            f"{totals_schema}, rare array<string>",
            drop=["text"],
            max_bytes=_CHUNK_BYTES,
        )
        return stored(
            score_terms.withColumn("row", F.monotonically_increasing_id()),
            "score-terms",
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full `text` of each row.

        A null or empty text contains only the end token. Every row gets a result, including rows
        with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
        A model trained on no rows has an empty vocabulary and uniform class probabilities.

        Returns:
            `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
            (log10 probability under an add-one unigram model), `score` (log10 probability under
            this model) and per-token `perplexity`.
        """
        score_terms = self._score_in_place(docs)
        rare_counts = score_terms.select("row", F.explode("rare").alias("word")).join(
            self.counts, "word"
        )
        rare_terms = rare_counts.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
        total_tokens = int(self.transitions.sum())
        log_normaliser = float(np.log10(total_tokens + self.class_words.sum() + 1))
        log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
        score = log_counts + F.col("log_steps")
        return score_terms.join(rare_terms, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.lit(total_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_normaliser).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )
