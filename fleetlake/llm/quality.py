"""Evaluate document quality from internal repetition and lines shared across a host.

A single pass over the texts builds a compact profile of each document: its metrics and the hashes
of its normalised lines. All counting runs on the profiles with partial aggregation, so a large host
or a very frequent line does not skew a single task.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    hash_spans,
    lists,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    make_struct_array,
    unpack_binary,
)
from fleetlake.llm.batches import with_kernel_columns
from fleetlake.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    stored,
    sanitise_text,
)
from fleetlake.llm.words import (
    WHITESPACE,
    HashSequences,
    bytes_isin,
    word_ngrams,
    word_spans,
)
from fleetlake.operators.joins import lookup_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_IGNORED_BYTES = string.punctuation.encode() + WHITESPACE


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Attributes:
        min_words: Minimum word count, both before and after common lines are removed.
        max_repeat_percent: Maximum percentage of words covered by 5-grams repeated in the text.
        max_line_docs: Number of a host's distinct texts a line must exceed to count as common.
        max_line_share: Fraction of the host's distinct texts a common line must also exceed.
        min_share_left: Minimum fraction of words that must remain after common lines are removed.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_docs: int = 5
    max_line_share: float = 0.01
    min_share_left: float = 0.2


def _count_repeated_words(words: HashSequences) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = word_ngrams(words, REPEAT_WIDTH)
    text_ids = offsets_to_segment_ids(ngrams.offsets)
    keys = ngrams.hashes + mix64(text_ids)
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_ngrams = order[
        np.concatenate([duplicate_positions, duplicate_positions + 1])
    ]
    ngram_starts = (
        repeated_ngrams + (words.offsets - ngrams.offsets)[text_ids[repeated_ngrams]]
    )
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WIDTH):
        is_covered[ngram_starts + offset] = True
    return segment_sums(is_covered, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _profile_lines(texts: pa.Array, word_starts: np.ndarray) -> pa.Array:
    """Return the number, hash and word count of each line that is non-empty after normalisation."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lengths_to_offsets(lines_by_text.value_lengths().to_numpy())
    line_lengths = pc.binary_length(lines).to_numpy() + 1
    line_lengths[offsets[1:] - 1] -= 1
    word_counts = np.diff(
        np.searchsorted(word_starts, lengths_to_offsets(line_lengths))
    )
    lowercased = pc.utf8_lower(lines).cast(pa.binary()).to_pylist()
    normalised = [
        line.translate(_DIGITS_TO_ZERO, _IGNORED_BYTES) for line in lowercased
    ]
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(line) for line in normalised if line], np.uint64
    )
    non_empty_indices = np.flatnonzero([bool(line) for line in normalised])
    line_numbers = (
        non_empty_indices - offsets[offsets_to_segment_ids(offsets)[non_empty_indices]]
    )
    profiles = make_struct_array(
        number=line_numbers,
        line_hash=hashes.view(np.int64),
        words=word_counts[non_empty_indices],
    )
    return lists(profiles, np.searchsorted(non_empty_indices, offsets))


def _profile_texts(texts: pa.Array) -> list:
    data, offsets = unpack_binary(texts)
    starts, lengths = word_spans(data, offsets)
    words = HashSequences(
        hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )
    continuation_bytes = np.diff(offsets) - pc.utf8_length(texts).to_numpy()
    return [
        np.diff(words.offsets),
        segment_sums(lengths, words.offsets) - continuation_bytes,
        np.diff(np.searchsorted(np.flatnonzero(bytes_isin(data, SYMBOLS)), offsets)),
        [_count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()],
        _count_repeated_words(words),
        _profile_lines(texts, starts),
    ]


def _key(host: str) -> list[Column]:
    return row_key("doc_id", host, "text")


def _profile_documents(docs: DataFrame, host: str) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id", *_key(host), sanitise_text(host).alias("host"), "text"
    )
    metric_fields = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    schema = f"{metric_fields}, lines array<struct<number: int, line_hash: bigint, words: int>>"
    return stored(
        with_kernel_columns(
            keyed_docs, [sanitise_text()], _profile_texts, schema, drop=["text"]
        ),
        "line-profiles",
    )


def _find_common_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the (host, line_hash) pairs above both thresholds. Duplicate texts count once."""
    distinct_text_count = F.count_distinct("row_hash")
    host_counts = profiles.groupBy("host").agg(distinct_text_count.alias("host_docs"))
    lines = profiles.select(
        "host", "row_hash", F.explode("lines.line_hash").alias("line_hash")
    )
    line_counts = lines.groupBy("host", "line_hash").agg(
        distinct_text_count.alias("docs")
    )
    candidate_lines = lookup_join(
        line_counts.where(F.col("docs") > rules.max_line_docs), host_counts, ["host"]
    )
    is_common = F.col("docs") > rules.max_line_share * F.col("host_docs")
    return candidate_lines.where(is_common).select("host", "line_hash")


def _compute_verdicts(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    profiles = _profile_documents(docs, host)
    common_lines = stored(_find_common_lines(profiles, rules), "common-lines")
    lines = profiles.select(*ROW_KEY, "host", F.inline("lines"))
    removals = (
        lines.join(common_lines, ["host", "line_hash"], "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.array_sort(F.collect_set(F.struct("number", "words"))).alias("removed"))
    )
    doc_metrics = profiles.drop("lines").join(
        stored(removals, "removed-lines"), ROW_KEY, "left"
    )

    n_words = F.col("n_words")
    n_words_removed = F.coalesce(
        F.aggregate("removed.words", F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    min_words_left = F.greatest(F.lit(rules.min_words), rules.min_share_left * n_words)
    return doc_metrics.select(
        *ROW_KEY,
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (n_words - n_words_removed >= min_words_left)).alias("kept"),
        (n_words - n_words_removed).alias("n_words_left"),
        F.coalesce("removed.number", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def evaluate_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail result for each row of `docs`.

    The input needs `doc_id`, `text` and the column named by `host`. Words are split on ASCII
    whitespace. Lines are normalised for comparison by lowercasing, stripping whitespace and ASCII
    punctuation, and mapping all digits to zero.

    Null text is treated as empty and fails the minimum word count. Rows with a null or empty host
    are grouped as one host. Every row produces a result, even with a null or duplicate id, and
    duplicate texts count once towards line frequency. Long texts are not truncated, other columns
    are ignored, and empty input produces empty output.

    Returns:
        `doc_id`; `n_words`; `word_chars`, the number of code points in words; `n_symbols`;
        `n_dup_lines`, the number of non-blank lines that duplicate an earlier one;
        `n_repeat_words`; `base_failed`, true if the text is too short or too repetitive; `kept`,
        true if it passes those checks and enough words remain after removing common lines;
        `n_words_left`; and `removed_lines`, the zero-based numbers of its common lines.
    """
    return _compute_verdicts(docs, host, rules).drop(*ROW_KEY)


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with common lines removed from `text`.

    The removed line numbers are added as `removed_lines`, overwriting any column of that name.
    All other columns pass through.
    """
    passing_results = (
        _compute_verdicts(docs, host, rules)
        .where("kept")
        .select(*ROW_KEY, "removed_lines")
        .distinct()
    )
    passing_docs = join_on_row_key(docs, _key(host), passing_results, "inner")

    def clean_batch(texts: pa.Array, line_numbers: pa.Array) -> list:
        def remove_lines(text: str, removed_lines: set[int]) -> str:
            return "\n".join(
                line
                for index, line in enumerate(text.split("\n"))
                if index not in removed_lines
            )

        return [
            list(
                map(remove_lines, texts.to_pylist(), map(set, line_numbers.to_pylist()))
            )
        ]

    return with_kernel_columns(
        passing_docs,
        [sanitise_text(), F.col("removed_lines")],
        clean_batch,
        "text string",
    )
