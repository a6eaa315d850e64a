"""Exact substring deduplication across all documents in a corpus.

A *window* is the substring of length `min_bytes` at a given position. It is a duplicate if its
longest previous factor is at least that long. The suffix array is built in independent partitions:

1. A window's *anchor* is its minimizer, the smallest hash of its byte n-grams, so equal windows
   have equal anchors. Consecutive windows sharing an anchor form a *segment*. A segment whose
   anchor occurs only once has no duplicates, so its bytes are never shuffled.
2. The remaining segments are shuffled by anchor. Each task sorts its suffixes and finds earlier
   matches using the previous and next smaller positions in suffix order.
3. Skewed anchors are salted, with the number of salts in the `slices` column. The first occurrence
   of a window in each salted bucket repeats step 2, now keyed by its own bytes with fewer salts.

Hashes are used only for partitioning. Matches are always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    lists,
    merge_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack,
    segment_sums,
    concat_ranges,
    run_starts,
    make_struct_array,
    unpack_binary,
)
from fleetlake.llm.batches import (
    Batches,
    chunks,
    with_kernel_columns,
    map_chunks,
    map_partitions,
    rebatch_by_key,
)
from fleetlake.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    stored,
    sanitise_text,
)
from fleetlake.llm.suffix_arrays import longest_previous_factors, sort_byte_suffixes
from fleetlake.operators.joins import lookup_join

_LOCATION_SCHEMA = "row_id bigint, row_hash bigint, start int"

# Sized so that the working arrays fit in the CPU cache.
_SCAN_BYTES = 1 << 15
_SORT_BYTES = 1 << 17
_SEGMENT_BATCH_SIZE = 4096

_BYTE_HASHES = mix64(np.arange(1, 257))


def _find_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in `data` where the anchor position changes, and their anchors."""
    hashes, ngram_size = _BYTE_HASHES[data], 1
    while 2 * ngram_size <= width // 3:
        hashes = (
            hashes[:-ngram_size] * (_BYTE_HASHES[ngram_size.bit_length()] | 1)
            + hashes[ngram_size:]
        )
        ngram_size *= 2
    min_hashes, n_covered = hashes, 1
    while (step := min(n_covered, width - ngram_size + 1 - n_covered)) > 0:
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    anchor_expires = hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    starts = np.flatnonzero(
        np.append(True, anchor_expires | (min_hashes[1:] != min_hashes[:-1]))
    )
    anchors = min_hashes[starts]

    # In periodic text the anchor position keeps changing. Two segments suffice to detect a repeat.
    keep_mask = np.ones(len(starts), bool)
    is_new = anchors[1:] != anchors[:-1]
    keep_mask[2:] = is_new[1:] | is_new[:-1] | (np.diff(starts // width)[1:] > 0)
    return starts[keep_mask], anchors[keep_mask]


def _list_segments(
    width: int, ids: pa.Array, hashes: pa.Array, texts: pa.Array
) -> list:
    """Return the location, window count and anchor of every segment in `texts`."""
    data, offsets = unpack_binary(texts)
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for block_start in range(0, len(data) - width + 1, _SCAN_BYTES):
        block_changes, block_anchors = _find_anchors(
            data[block_start : block_start + _SCAN_BYTES + width - 1], width
        )
        change_points.append(block_start + block_changes)
        anchors.append(block_anchors)
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors).view(np.int64)

    boundaries = np.sort(np.concatenate([change_points, offsets]))
    starts = boundaries[:-1][np.diff(boundaries) > 0]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    n_windows = (
        np.minimum(np.append(starts[1:], len(data)), offsets[text_idx + 1] - width + 1)
        - starts
    )
    starts, text_idx, n_windows = (
        column[n_windows > 0] for column in (starts, text_idx, n_windows)
    )
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    return [
        ids.take(text_idx),
        hashes.take(text_idx),
        starts - offsets[text_idx],
        n_windows,
        anchors,
    ]


def _extract_segments(width: int, batches: Batches) -> Iterator[list]:
    """Yield each text's candidate segments and bytes, in small batches because segments overlap."""
    for chunk in chunks(batches):
        ids, hashes, texts, candidates = chunk.columns
        data, offsets = unpack_binary(texts)
        text_idx = offsets_to_segment_ids(
            lengths_to_offsets(candidates.value_lengths().to_numpy())
        )
        columns = [
            text_idx,
            *(field.to_numpy() for field in candidates.flatten().flatten()),
        ]
        for batch_start in range(0, len(text_idx), _SEGMENT_BATCH_SIZE):
            row_idx, starts, n_windows, n_salts, buckets = (
                c[batch_start:][:_SEGMENT_BATCH_SIZE] for c in columns
            )
            sizes = n_windows + width - 1
            segments = pack(
                data[concat_ranges(offsets[row_idx] + starts, sizes)],
                lengths_to_offsets(sizes),
            )
            yield [
                ids.take(row_idx),
                hashes.take(row_idx),
                starts,
                n_salts,
                buckets,
                segments,
            ]


def _salted_bucket(key: Column, n_salts: Column, start: Column) -> Column:
    return F.xxhash64(key, F.pmod(F.xxhash64("row_id", start), n_salts)).alias("bucket")


def _find_candidate_segments(
    texts: DataFrame, width: int, segments_per_bucket: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, each with its salted bucket."""
    schema = f"{_LOCATION_SCHEMA}, windows int, anchor bigint"
    segments = map_chunks(texts, partial(_list_segments, width), schema)
    repeated_anchors = segments.groupBy("anchor").count().where(F.col("count") > 1)
    n_salts = F.ceil(F.col("count") / segments_per_bucket).alias("slices")
    segment = F.struct(
        "start",
        "windows",
        n_salts,
        _salted_bucket(F.col("anchor"), n_salts, F.col("start")),
    )
    candidates = (
        lookup_join(segments, repeated_anchors, ["anchor"])
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(segment).alias("wanted"))
    )
    candidate_texts = texts.join(
        stored(candidates, "shared-pieces"), ROW_KEY
    ).dropDuplicates(ROW_KEY)
    schema = f"{_LOCATION_SCHEMA}, slices bigint, bucket bigint, piece binary"
    return map_partitions(candidate_texts, partial(_extract_segments, width), schema)


def _find_duplicates_in_block(block: pa.RecordBatch, width: int) -> list:
    """Return runs of duplicate windows, plus runs that may still match in another salted bucket.

    `block` must contain complete buckets.
    """
    ids, hashes, starts, n_salts = (column.to_numpy() for column in block.columns[:4])
    data, offsets = unpack_binary(block["piece"])
    n_windows = np.diff(offsets) - width + 1
    segment_idx = offsets_to_segment_ids(lengths_to_offsets(n_windows))
    suffixes = concat_ranges(offsets[:-1], n_windows)
    window_starts = concat_ranges(starts, n_windows)

    row_order = np.lexsort((hashes, ids))
    row_rank = np.empty(len(block), np.int64)
    row_rank[row_order] = offsets_to_segment_ids(
        np.append(run_starts(ids[row_order], hashes[row_order]), len(block))
    )
    positions = np.empty(len(data), np.int64)
    positions[suffixes] = row_rank[segment_idx] << 32 | window_starts

    suffix_array, lcp = sort_byte_suffixes(data, suffixes, width)
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = (
        longest_previous_factors(positions[suffix_array], lcp, width) >= width
    )
    is_duplicate = is_duplicate[suffixes]

    runs = run_starts(segment_idx, is_duplicate)
    sizes = np.diff(runs, append=len(segment_idx)) + width - 1
    should_emit = is_duplicate[runs] | (n_salts[segment_idx[runs]] > 1)
    runs = runs[should_emit]
    sizes = sizes[should_emit]
    unresolved_sizes = np.where(is_duplicate[runs], 0, sizes)
    unresolved_bytes = pack(
        data[concat_ranges(suffixes[runs], unresolved_sizes)],
        lengths_to_offsets(unresolved_sizes),
    )
    row_idx = segment_idx[runs]
    return [
        ids[row_idx],
        hashes[row_idx],
        window_starts[runs],
        sizes,
        is_duplicate[runs],
        n_salts[row_idx],
        unresolved_bytes,
    ]


def _find_duplicate_runs(segments: DataFrame, width: int) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[list]:
        for block in rebatch_by_key(chunks(batches, _SORT_BYTES), "bucket"):
            yield _find_duplicates_in_block(block, width)

    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    schema = (
        f"{_LOCATION_SCHEMA}, size int, is_copy boolean, slices bigint, piece binary"
    )
    return stored(
        map_partitions(partitioned, process_partition, schema), "judged-pieces"
    )


def _explode_windows(
    runs: DataFrame, width: int, segments_per_bucket: int
) -> DataFrame:
    """Explode `runs` into one segment per window.

    Each window now occurs at most once per salted bucket, so fewer salts are needed.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.col("size") - width)).alias("step")
    window = F.col("piece").substr(F.col("step") + 1, F.lit(width)).alias("piece")
    start = (F.col("start") + F.col("step")).alias("start")
    n_salts = F.ceil(F.col("slices") / segments_per_bucket).alias("slices")
    bucket = _salted_bucket(window, n_salts, start)
    return runs.select("*", offsets).select(*ROW_KEY, start, n_salts, bucket, window)


def _find_duplicate_spans(
    texts: DataFrame, width: int, segments_per_bucket: int
) -> DataFrame:
    """Return the duplicate spans of each text that has any. Spans may overlap."""
    passes = [
        _find_duplicate_runs(
            _find_candidate_segments(texts, width, segments_per_bucket), width
        )
    ]
    while not (unresolved := passes[-1].where(~F.col("is_copy"))).isEmpty():
        passes.append(
            _find_duplicate_runs(
                _explode_windows(unresolved, width, segments_per_bucket), width
            )
        )
    duplicates = reduce(DataFrame.union, passes).where("is_copy").repartition(*ROW_KEY)
    return duplicates.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "size")).alias("removed")
    )


def _remove_spans(texts: pa.Array, copies: pa.Array) -> list:
    data, offsets = unpack_binary(texts)
    text_idx = offsets_to_segment_ids(
        lengths_to_offsets(copies.value_lengths().fill_null(0).to_numpy())
    )
    starts, sizes = (field.to_numpy() for field in copies.flatten().flatten())
    # Pad each text by one position so that spans do not merge across texts.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(
        padded_offsets[text_idx] + starts, padded_offsets[text_idx] + starts + sizes
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_idx = offsets_to_segment_ids(span_offsets)

    boundaries = np.column_stack([starts - text_idx, ends - text_idx]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed = segment_sums(ends - starts, span_offsets)
    spans = lists(
        make_struct_array(
            start=starts - padded_offsets[text_idx], end=ends - padded_offsets[text_idx]
        ),
        span_offsets,
    )
    return [
        np.diff(offsets),
        n_removed,
        spans,
        pack(data[keep_mask], offsets - lengths_to_offsets(n_removed)),
    ]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, segments_per_bucket: int = 4096
) -> DataFrame:
    """Remove from each `text` every substring of length `min_bytes` that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same one.
    Substrings are compared as UTF-8 bytes, may overlap, never cross document boundaries, and are
    matched against the original input.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id and text
    count as one document and get the same result. Different texts sharing an id are ordered by
    hash, and null ids sort last. Empty input produces empty output.

    Args:
        segments_per_bucket: Approximate number of segments with the same anchor that are sorted
            together. Bounds task memory without affecting the result.

    Returns:
        The input rows without `text`, plus `n_bytes`, `n_removed`, the maximal `removed` spans as
        (start, end) byte offsets, and `kept`, which is binary because a span boundary may split a
        multi-byte character. Existing columns with these names are overwritten.
    """
    if min_bytes < 1 or segments_per_bucket < 2:
        raise ValueError("min_bytes must be at least 1, and slice_pieces at least 2")
    key = row_key("doc_id", "text")
    duplicate_spans = _find_duplicate_spans(
        docs.select(*key, sanitise_text()), min_bytes, segments_per_bucket
    )
    spans_field = "removed array<struct<start: bigint, end: bigint>>"
    schema = f"n_bytes bigint, n_removed bigint, {spans_field}, kept binary"
    inputs = [sanitise_text(), F.col("removed")]
    return with_kernel_columns(
        join_on_row_key(docs, key, duplicate_spans),
        inputs,
        _remove_spans,
        schema,
        drop=["text"],
    )
