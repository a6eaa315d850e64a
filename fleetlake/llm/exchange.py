"""Exchange clustering: reassign words to classes to maximise the class bigram likelihood.

As in Uszkoreit and Brants, "Distributed word clustering for large scale class-based language
modeling in machine translation" (2008), many words are reassigned in parallel, using the class
counts from the start of the pass. Only class assignments and class counts are sent between nodes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import offsets_to_segment_ids, unpack_binary
from fleetlake.llm.batches import Batches, chunks, map_chunks, map_partitions
from fleetlake.llm.word_pairs import KEY_COUNT_DTYPE

# Word id of the end-of-text token. The class with the same id is reserved for it.
END_OF_TEXT_ID = 0

_WORD_BATCH_SIZE = 32


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return float(
        _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()
    )


def _count_neighbours_by_class(
    word_ids: np.ndarray,
    packed_neighbours: pa.Array,
    classes: np.ndarray,
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's neighbour counts by class and its self-loop count."""
    data, offsets = unpack_binary(packed_neighbours)
    neighbours = data.view(KEY_COUNT_DTYPE)
    row_indices = offsets_to_segment_ids(offsets // KEY_COUNT_DTYPE.itemsize)
    neighbour_ids = neighbours["key"].astype(np.intp)
    counts = neighbours["count"].astype(float)
    totals = np.bincount(
        row_indices * n_classes + classes[neighbour_ids],
        counts,
        len(word_ids) * n_classes,
    )
    is_self_loop = neighbour_ids == word_ids[row_indices]
    return totals.reshape(-1, n_classes), np.bincount(
        row_indices[is_self_loop], counts[is_self_loop], len(word_ids)
    )


def _one_sided_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    row_counts: np.ndarray,
    column_counts: np.ndarray,
) -> np.ndarray:
    """Compute the gain from adding each word's `row_counts` to each row of `transitions`.

    The word is first removed from its current class, including its `column_counts` in that column.
    """
    word_indices, neighbour_classes = np.nonzero(row_counts)
    counts = row_counts[word_indices, neighbour_classes]
    columns = transitions.T[neighbour_classes]
    columns[np.arange(len(word_indices)), current_classes[word_indices]] -= counts
    is_current_class = neighbour_classes == current_classes[word_indices]
    columns[is_current_class] -= column_counts[word_indices[is_current_class]]
    deltas = _n_log_n(columns + counts[:, None]) - _n_log_n(columns)
    gains = np.zeros_like(row_counts)
    nonzero_rows, row_starts = np.unique(word_indices, return_index=True)
    gains[nonzero_rows] = np.add.reduceat(deltas, row_starts)
    return gains


def class_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the `log_likelihood` of assigning each word to each class, up to a per-word constant.

    Args:
        current_classes: The current class of each word.
        left_counts, right_counts: How often each class precedes and follows each word.
        self_loops: How often each word follows itself.
    """
    one_hot = np.eye(len(transitions))[current_classes]
    self_loops = self_loops[:, None]
    non_self_left = left_counts - one_hot * self_loops
    non_self_right = right_counts - one_hot * self_loops
    gains = _one_sided_gains(transitions, current_classes, non_self_right, left_counts)
    gains += _one_sided_gains(
        transitions.T, current_classes, non_self_left, right_counts
    )

    # Correct the diagonal, which receives counts from both the row and the column update.
    within_class_counts = non_self_left + non_self_right + self_loops
    diagonal = np.diag(transitions) - one_hot * within_class_counts
    gains += _n_log_n(diagonal + within_class_counts) + _n_log_n(diagonal)
    gains -= _n_log_n(diagonal + non_self_left) + _n_log_n(diagonal + non_self_right)

    word_counts = right_counts.sum(axis=1, keepdims=True)
    class_counts = transitions.sum(axis=1) - one_hot * word_counts
    return gains - 2 * (_n_log_n(class_counts + word_counts) - _n_log_n(class_counts))


def _count_transitions(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the matrix of class bigram counts."""

    def count_partition(batches: Batches) -> list[list]:
        totals = np.zeros((n_classes, n_classes))
        for chunk in chunks(batches):
            word_ids = chunk["word"].to_numpy()
            right_counts, _ = _count_neighbours_by_class(
                word_ids, chunk["after"], classes, n_classes
            )
            np.add.at(totals, classes[word_ids], right_counts)
        return [[np.flatnonzero(totals), totals[totals > 0]]]

    partial_counts = map_partitions(
        neighbours.select("word", "after"), count_partition, "cell int, count double"
    )
    cell_counts = partial_counts.groupBy("cell").sum("count").toArrow()
    totals = np.zeros(n_classes * n_classes)
    totals[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    return totals.reshape(n_classes, n_classes)


def _reassign_classes(
    neighbours: DataFrame, classes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return new assignments with each word in `neighbours` moved to its highest-gain class."""

    def select_best_classes(
        word_ids: pa.Array, left_counts: pa.Array, right_counts: pa.Array
    ) -> list:
        word_ids = word_ids.to_numpy()
        left_counts, _ = _count_neighbours_by_class(
            word_ids, left_counts, classes, len(transitions)
        )
        right_counts, self_loops = _count_neighbours_by_class(
            word_ids, right_counts, classes, len(transitions)
        )
        best_classes = classes[word_ids]
        for start in range(0, len(word_ids), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            gains = class_gains(
                transitions,
                best_classes[batch],
                left_counts[batch],
                right_counts[batch],
                self_loops[batch],
            )
            gains[:, END_OF_TEXT_ID] = -np.inf
            best_classes[batch] = gains.argmax(axis=1)
        return [word_ids, best_classes]

    assignments = map_chunks(
        neighbours, select_best_classes, "word int, class int"
    ).toArrow()
    new_classes = classes.copy()
    new_classes[assignments["word"].to_numpy()] = assignments["class"].to_numpy()
    return new_classes


def cluster_words(
    neighbours: DataFrame, vocab_size: int, n_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster `vocab_size` words and return their class assignments and the class bigram counts.

    Simultaneous moves can cancel out each other's gains, so each pass updates one hash bucket of
    words. A pass that does not improve the likelihood is discarded and the bucket count is doubled.

    Args:
        neighbours: Materialised `neighbour_counts` output, with the lowest ids for frequent words.
        n_classes: The number of classes. Must be at least 2.
    """
    classes = (1 + np.arange(-1, vocab_size - 1) % (n_classes - 1)).astype(np.int16)
    classes[END_OF_TEXT_ID] = END_OF_TEXT_ID
    transitions = _count_transitions(neighbours, classes, n_classes)
    movable_words = neighbours.where(F.col("word") != END_OF_TEXT_ID)
    n_buckets = 2
    for pass_idx in range(passes):
        in_bucket = F.pmod(F.xxhash64("word"), F.lit(n_buckets)) == pass_idx % n_buckets
        new_classes = _reassign_classes(
            movable_words.where(in_bucket), classes, transitions
        )
        if np.array_equal(new_classes, classes):
            continue
        new_transitions = _count_transitions(neighbours, new_classes, n_classes)
        if log_likelihood(new_transitions) > log_likelihood(transitions):
            classes = new_classes
            transitions = new_transitions
        else:
            n_buckets *= 2
    return classes, transitions
