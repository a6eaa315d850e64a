"""Byte-level BPE vocabulary that encodes words by greedy matching followed by verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap
candidate encoding can therefore be verified, and only the words that fail need full BPE merging.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetlake.llm.arrays import offsets_to_segment_ids, run_starts

NO_TOKEN = -1

# Tokenizer files store these bytes as their own code points. The rest map to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))

# Vectorised merging takes one iteration per byte of the longest word, so longer words use a heap.
_MAX_VECTORISED_WORD_BYTES = 48


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class Vocabulary:
    """Tokens and merge rules loaded from a Hugging Face `tokenizers` JSON file.

    Attributes:
        pieces: The bytes of each token id, plus a trailing empty entry for unknown ids.
        special: The added tokens, which are matched before a text is split into words.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        ids = spec["model"]["vocab"]
        to_bytes = dict(enumerate(_UNPRINTABLE, 0x100))
        pieces = {
            token: text.translate(to_bytes).encode("latin-1")
            for text, token in ids.items()
        }
        byte_to_token = {
            piece[0]: token for token, piece in pieces.items() if len(piece) == 1
        }
        added = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        pieces |= added
        ordered_pieces = [pieces.get(token, b"") for token in range(max(pieces) + 2)]

        self.pieces = pa.array(ordered_pieces, pa.large_binary())
        self.special = sorted(added.values(), key=len, reverse=True)
        self._lengths = np.array([len(piece) for piece in ordered_pieces])
        self._byte_tokens = np.array([byte_to_token[byte] for byte in range(256)])
        self._index_merges(ids, spec["model"]["merges"])
        self._index_prefixes(
            {token: pieces[token] for token in [*self._producible(), *added]}
        )

    def _index_merges(self, ids: dict[str, int], merges: list) -> None:
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        table = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        self._left, self._right, self._merged = table.T.copy()
        self._never = len(table)
        self._pairs = pd.Index(self._left * len(self.pieces) + self._right)
        self._made_by = np.full(len(self.pieces), -1)
        self._made_by[self._merged] = ranks = np.arange(len(table))
        max_input_ranks = np.maximum(
            self._made_by[self._left], self._made_by[self._right]
        )
        if np.any((max_input_ranks >= ranks) | (self._made_by[self._merged] != ranks)):
            raise ValueError(
                "each token must be made by one merge, after those of its parts"
            )

    def _producible(self) -> list[int]:
        """Return the tokens that BPE produces from their own bytes. Others are never proposed."""
        is_valid = self._stay_apart(self._left, self._right, np.arange(self._never))
        producible = set(self._byte_tokens.tolist())
        table = np.column_stack([self._left, self._right, self._merged])
        for left, right, merged in table[is_valid].tolist():
            if left in producible and right in producible:
                producible.add(merged)
        return sorted(producible)

    def _index_prefixes(self, pieces: dict[int, bytes]) -> None:
        """Build a trie in which edge number `i` leads to node `i + 1`."""
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces.values():
            node = 0
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._node_tokens = np.full(len(edges) + 1, NO_TOKEN)
        self._node_tokens[terminal_nodes] = list(pieces)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self.pieces) + right)
        return np.where(ranks < 0, self._never, ranks)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge ranked below `limit` crosses.

        Repeatedly splits whichever token was merged last. This visits every pair that was ever
        adjacent at the boundary, along with the rank of the merge that replaced it.
        """
        is_valid = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        while len(pair_ids):
            crosses_boundary = self._ranks(left, right) < limit
            is_valid[pair_ids[crosses_boundary]] = False
            left_rank = self._made_by[left]
            right_rank = self._made_by[right]
            split_left = left_rank > right_rank
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            # Merges of equal rank apply left to right, hence the + 1.
            limit = np.where(split_left, left_rank, right_rank + 1)[active]
            left = np.where(split_left, self._right[left_rank], left)[active]
            right = np.where(split_left, right, self._left[right_rank])[active]
            pair_ids = pair_ids[active]
        return is_valid

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the greedy longest-match token starting at each byte, or `NO_TOKEN` if none."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = self._byte_tokens[data]
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(start):
            node = self._edges.get_indexer(node * 256 + data[start + depth]) + 1
            token = self._node_tokens[node]
            longest_match[start[token != NO_TOKEN]] = token[token != NO_TOKEN]
            depth += 1
            active = (node > 0) & (start + depth < word_end[start])
            start, node = start[active], node[active]

        # Follow the matches from each word start by pointer jumping, doubling the stride each step.
        next_start = np.arange(len(data)) + self._lengths[longest_match]
        jump = np.append(
            np.where(next_start < word_end, next_start, len(data)), len(data)
        )
        token_starts = offsets[:-1]
        while np.any(in_bounds := (targets := jump[token_starts]) < len(data)):
            token_starts = np.append(token_starts, targets[in_bounds])
            jump = jump[jump]
        proposal = np.full(len(data), NO_TOKEN)
        proposal[token_starts] = longest_match[token_starts]
        return proposal

    def refute(self, proposal: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose proposal has an adjacent pair that is not valid BPE."""
        positions = np.flatnonzero(proposal != NO_TOKEN)
        tokens = proposal[positions]
        word_ids = offsets_to_segment_ids(offsets)[positions]
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        valid = self._stay_apart(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), self._never)
        )
        return np.bincount(word_ids[pairs[~valid]], minlength=len(offsets) - 1) > 0

    def _merge_side_by_side(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Run exact, vectorised BPE, applying each word's lowest-ranked merge per iteration."""
        result = np.full(len(tokens), NO_TOKEN)
        positions = np.arange(len(tokens))
        while len(positions):
            bounds = np.append(run_starts(word_ids), len(word_ids))
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[bounds[1:] - 1] = self._never
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
            has_merge = best >> 32 < self._never
            active = np.repeat(has_merge, np.diff(bounds))
            result[positions[~active]] = tokens[~active]
            merge_idx = best[has_merge] & 0xFFFFFFFF
            tokens[merge_idx], active[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                False,
            )
            tokens = tokens[active]
            word_ids = word_ids[active]
            positions = positions[active]
        return result

    def _merge_with_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        """Run exact BPE on a single word of any length in O(n log n)."""
        size, vocab_size = len(tokens), len(self.pieces)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == size or tokens[pos] == NO_TOKEN:
                return None
            return ranks.get(tokens[pos] * vocab_size + tokens[next_pos[pos]])

        heap = sorted(
            (rank, i) for i in range(size) if (rank := get_rank(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return tokens

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words in `data`, returning token ids and per-word offsets."""
        tokens = self.propose(data, offsets)
        failed = self.refute(tokens, offsets)
        is_long = np.diff(offsets) > _MAX_VECTORISED_WORD_BYTES

        word_ids = offsets_to_segment_ids(offsets)
        mask = (failed & ~is_long)[word_ids]
        tokens[mask] = self._merge_side_by_side(
            self._byte_tokens[data[mask]], word_ids[mask]
        )
        if len(long_words := np.flatnonzero(failed & is_long)):
            ranks = dict(zip(self._pairs.tolist(), range(self._never)))
            for span in map(slice, offsets[long_words], offsets[long_words + 1]):
                tokens[span] = self._merge_with_heap(
                    self._byte_tokens[data[span]].tolist(), ranks
                )

        positions = np.flatnonzero(tokens != NO_TOKEN)
        return tokens[positions].astype("<i4"), np.searchsorted(positions, offsets)
