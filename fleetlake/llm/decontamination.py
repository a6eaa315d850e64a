"""Detect documents contaminated with test items.

Questions and answers are split into short segments and indexed with BM25. Every passage of every
document is used as a query. All segments above the score threshold are retrieved, then verified by
comparing the passage and its context with the item's full question and answer.

The index is broadcast in shards of bounded size, and the corpus is scanned once per shard without
a shuffle. Term weights are computed over all items, so the result is independent of the sharding.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import lengths_to_offsets
from fleetlake.llm.batches import with_kernel_columns, map_chunks, broadcast_value
from fleetlake.llm.bm25 import FULL_SCORE, BlockMaxIndex, bm25_postings
from fleetlake.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    stored,
    sanitise_text,
)
from fleetlake.llm.words import HashSequences, hash_words, window_hashes, word_ngrams

SEGMENT_WORDS = 16
# Passages overlap by one segment length, so any copied segment is fully contained in a passage.
PASSAGE_WORDS = 64
PASSAGE_STRIDE = PASSAGE_WORDS - SEGMENT_WORDS
# Shorter questions and answers are too generic to index, so they are only used for verification.
# If both are this short, they are indexed together and the full item must match verbatim.
MIN_SEARCHED_WORDS = 4

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_CHUNK_BYTES = 4 << 20
_EVIDENCE_COLUMNS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class ContaminationRules:
    """N-gram sizes and thresholds for contamination detection.

    Attributes:
        term_words: The number of words per index term.
        min_score: The retrieval threshold, as a fraction of a segment's BM25 score against itself.
        gram_words: The n-gram size for overlap. An item word matches if it is in a shared n-gram.
        min_overlap: The fraction of both the question and the answer that must match for a leak.
        verbatim_words: The length of a verbatim match that is a leak regardless of `min_overlap`.
    """

    term_words: int = 2
    min_score: float = 0.35
    gram_words: int = 3
    min_overlap: float = 0.5
    verbatim_words: int = 13


def _hash_normalised_words(texts: pa.Array) -> HashSequences:
    """Hash lowercased alphanumeric tokens. Each Han, Hiragana or Katakana character is a token."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return hash_words(pc.replace_substring(texts, "ß", "ss"), _SEPARATORS)


def _get_searchable_parts(words: np.ndarray, answer_start: int) -> list[np.ndarray]:
    return [
        part
        for part in (words[:answer_start], words[answer_start:])
        if len(part) >= MIN_SEARCHED_WORDS
    ]


def _prepare_items(term_words: int, questions: pa.Array, answers: pa.Array) -> list:
    """Return each item's word hashes, answer start offset and per-segment index terms."""
    question_words = _hash_normalised_words(questions)
    answer_words = _hash_normalised_words(answers)
    rows = []
    for i in range(len(questions)):
        words = np.concatenate([question_words.of(i), answer_words.of(i)])
        answer_start = (
            len(question_words.of(i))
            if len(answer_words.of(i))
            else (len(words) + 1) // 2
        )
        segments = [
            window_hashes(segment, term_words).view(np.int64)
            for part in _get_searchable_parts(words, answer_start)
            or _get_searchable_parts(words, 0)
            for segment in np.array_split(part, math.ceil(len(part) / SEGMENT_WORDS))
        ]
        rows.append((words.view(np.int64), answer_start, segments))
    return list(map(list, zip(*rows)))


def _ngram_overlap(words: np.ndarray, context: np.ndarray, ngram_size: int) -> float:
    """Return the fraction of `words` covered by n-grams that also occur in `context`."""
    if len(words) < ngram_size or not ngram_size:
        return float(not ngram_size)
    is_shared = np.isin(
        window_hashes(words, ngram_size),
        window_hashes(context, ngram_size),
        kind="sort",
    )
    return np.count_nonzero(np.convolve(is_shared, np.ones(ngram_size))) / len(words)


class _IndexShard:
    """A shard of the test items and the BM25 index over their segments."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, rules: ContaminationRules
    ) -> None:
        items = items.sort_by("item")
        words = items["words"].combine_chunks()
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        self._splits = items["split"].to_numpy()
        self._words = HashSequences(
            words.flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(words.value_lengths().to_numpy()),
        )
        item_keys, segment_ids, terms, impacts = (
            column.to_numpy() for column in postings.columns
        )
        item_keys = np.searchsorted(items["item"].to_numpy(), item_keys)
        segment_keys, entry_ids = np.unique(
            item_keys << 32 | segment_ids, return_inverse=True
        )
        self._item_of = segment_keys >> 32
        self._index = BlockMaxIndex(terms, entry_ids, impacts)

    def _retrieve(self, words: HashSequences) -> list[tuple[int, int, int, int]]:
        """Return (doc index, passage start, item index, score) for each hit above the threshold."""
        terms = word_ngrams(words, self._rules.term_words)
        posting_list_ids = self._index.lookup(terms.hashes.view(np.int64))
        match_positions = np.flatnonzero(posting_list_ids >= 0)
        doc_indices = np.searchsorted(terms.offsets, match_positions, "right") - 1
        passage_in_doc, offset_in_passage = np.divmod(
            match_positions - terms.offsets[doc_indices], PASSAGE_STRIDE
        )
        passage_offsets = lengths_to_offsets(
            np.diff(terms.offsets) // PASSAGE_STRIDE + 1
        )
        passage_ids = passage_offsets[doc_indices] + passage_in_doc
        in_overlap = (passage_in_doc > 0) & (offset_in_passage < SEGMENT_WORDS)
        passage_ids, entry_ids, scores = self._index.search(
            np.append(passage_ids, passage_ids[in_overlap] - 1),
            posting_list_ids[np.append(match_positions, match_positions[in_overlap])],
            math.ceil(self._rules.min_score * FULL_SCORE),
        ).T
        doc_indices = np.searchsorted(passage_offsets, passage_ids, "right") - 1
        starts = (passage_ids - passage_offsets[doc_indices]) * PASSAGE_STRIDE
        hits = np.column_stack(
            [
                doc_indices,
                starts,
                self._item_of[entry_ids],
                np.minimum(scores, FULL_SCORE),
            ]
        )
        return sorted(map(tuple, hits.tolist()), key=lambda hit: (-hit[3], hit))

    def _verify(
        self, item_idx: int, doc_words: np.ndarray, start: int
    ) -> tuple[float, float] | None:
        """Return the question and answer overlaps around a passage, or None if it is not a leak."""
        rules = self._rules
        item_words = self._words.of(item_idx)
        answer_start = self._splits[item_idx]
        context = doc_words[
            max(start - 2 * len(item_words), 0) : start
            + PASSAGE_WORDS
            + 2 * len(item_words)
        ]
        question_overlap, answer_overlap = (
            _ngram_overlap(part, context, min(rules.gram_words, len(part)))
            for part in np.split(item_words, [answer_start])
        )
        is_verbatim = (
            _ngram_overlap(
                item_words, context, min(rules.verbatim_words, len(item_words))
            )
            > 0
        )
        is_fuzzy_match = min(
            question_overlap, answer_overlap
        ) >= rules.min_overlap and bool(_get_searchable_parts(item_words, answer_start))
        return (
            (question_overlap, answer_overlap)
            if is_verbatim or is_fuzzy_match
            else None
        )

    def leaks(self, row_ids: pa.Array, row_hashes: pa.Array, texts: pa.Array) -> list:
        """Return one row per document and leaked item, with the highest-scoring evidence."""
        words = _hash_normalised_words(texts)
        checked_regions, best_matches = set(), {}
        for doc_idx, start, item_idx, score in self._retrieve(words):
            region = (doc_idx, item_idx, start // len(self._words.of(item_idx)))
            if region not in checked_regions and (
                overlaps := self._verify(item_idx, words.of(doc_idx), start)
            ):
                evidence = (score / FULL_SCORE, *overlaps)
                best_matches[doc_idx, item_idx] = max(
                    best_matches.get((doc_idx, item_idx), ()), evidence, key=sum
                )
            checked_regions.add(region)
        doc_idx, item_idx = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        evidence = (
            np.array(list(best_matches.values())).reshape(-1, len(_EVIDENCE_COLUMNS)).T
        )
        return [
            row_ids.take(doc_idx),
            row_hashes.take(doc_idx),
            self._ids.take(item_idx),
            *evidence,
        ]


def _find_leaks(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules, shard_words: int
) -> DataFrame:
    """Return at least one row for each pair of document `ROW_KEY` and leaked `item_id`."""
    items = items.select(
        "item_id", sanitise_text("question"), sanitise_text("answer")
    ).distinct()
    schema = "words array<bigint>, split int, segments array<array<bigint>>"
    text_columns = ["question", "answer"]
    prepare = partial(_prepare_items, rules.term_words)
    items = with_kernel_columns(
        items, [*map(F.col, text_columns)], prepare, schema, drop=text_columns
    )
    items = stored(
        items.withColumn("item", F.monotonically_increasing_id()), "test-items"
    )
    segments = items.select("item", F.posexplode("segments").alias("segment", "terms"))
    postings = stored(bm25_postings(segments, ["item", "segment"]), "test-postings")

    n_shards = (items.agg(F.sum(F.size("words"))).first()[0] or 0) // shard_words + 1
    texts = docs.select(*row_key("doc_id", "text"), sanitise_text())
    evidence_schema = ", ".join(f"{name} double" for name in _EVIDENCE_COLUMNS)
    schema = f"row_id bigint, row_hash bigint, item_id {dict(items.dtypes)['item_id']}, {evidence_schema}"

    def scan_shard(shard_id: int) -> DataFrame:
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard_id
        shard_items = items.where(in_shard).drop("segments").toArrow()
        shard = broadcast_value(
            docs.sparkSession,
            _IndexShard(shard_items, postings.where(in_shard).toArrow(), rules),
        )
        leaks = map_chunks(
            texts, lambda *chunk: shard.value.leaks(*chunk), schema, _CHUNK_BYTES
        )
        try:
            return stored(leaks, "leaks")
        finally:
            shard.destroy()

    return reduce(DataFrame.union, map(scan_shard, range(n_shards)))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Report whether the `text` of each row in `docs` is contaminated with any test `items`.

    Matching ignores case, punctuation and whitespace, and long texts are not truncated. An item
    without an answer is treated as a completion task, with its second half as the answer. Items
    with fewer than `MIN_SEARCHED_WORDS` words in total are too generic and never match.

    Null texts are treated as empty and never match. Every row gets a result, including rows with
    null or duplicate ids, and items are deduplicated. Other columns are ignored. If `items` is
    empty every document is clean, and if `docs` is empty so is the result.

    Args:
        items: Test items with `item_id`, `question` and `answer` columns.
        shard_words: The approximate number of item words per broadcast shard, at 100 bytes each.

    Returns:
        `doc_id`, `contaminated`, `n_items`, the `item_id` with the most overlap (highest id on
        ties), and its `score`, `question_overlap` and `answer_overlap`, each in the range 0 to 1.
    """
    total_overlap = F.col("question_overlap") + F.col("answer_overlap")
    leaks_by_doc = (
        _find_leaks(docs, items, rules, shard_words).distinct().groupBy(*ROW_KEY)
    )
    leak_summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        F.max(F.struct(total_overlap, "item_id", *_EVIDENCE_COLUMNS)).alias("best"),
    )
    doc_keys = docs.select(*row_key("doc_id", "text"), "doc_id")
    return doc_keys.join(leak_summary, ROW_KEY, "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        *(F.zeroifnull(F.col("best")[name]).alias(name) for name in _EVIDENCE_COLUMNS),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    contaminated_keys = _find_leaks(docs, items, rules, shard_words).select(*ROW_KEY)
    return join_on_row_key(docs, row_key("doc_id", "text"), contaminated_keys, "anti")
