"""Byte-level BPE encoding and decoding that exactly matches the `tokenizers` library.

Neither operation shuffles. The only broadcast is the vocabulary, whose size is fixed by its file.
"""

import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack_binary,
)
from fleetlake.llm.batches import with_kernel_columns, broadcast_value
from fleetlake.llm.frames import sanitise_text
from fleetlake.llm.pretokens import PreTokenizer
from fleetlake.llm.vocabulary import Vocabulary

DEFAULT_FILE = "byte_bpe_50k.json"

_CHUNK_BYTES = 2 << 20


def _find_special_token_spans(
    special_tokens: list[bytes], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end byte offsets of the special tokens in the texts."""
    raw_bytes = data.tobytes()
    spans = []
    if patterns := [re.escape(token) for token in special_tokens if token in raw_bytes]:
        find_matches = re.compile(b"|".join(patterns)).finditer
        spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in find_matches(raw_bytes, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def encode_texts(
    vocabulary: Vocabulary, pre_tokenizer: PreTokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and per-text offsets. Each distinct word is encoded once."""
    data, offsets = unpack_binary(texts)
    starts, ends = _find_special_token_spans(vocabulary.special, data, offsets)
    boundaries = pre_tokenizer.cuts(data, np.concatenate([offsets, starts, ends]))
    start_indices, end_indices = np.searchsorted(boundaries, [starts, ends])
    boundaries = np.delete(
        boundaries, concat_ranges(start_indices + 1, end_indices - start_indices - 1)
    )

    words = pack(data, boundaries).dictionary_encode()
    ids, id_offsets = vocabulary.encode(*unpack_binary(words.dictionary))
    word_indices = words.indices.to_numpy()
    token_counts = np.diff(id_offsets)[word_indices]
    return (
        ids[concat_ranges(id_offsets[word_indices], token_counts)],
        lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)],
    )


def decode_ids(vocabulary: Vocabulary, column: pa.Array) -> pa.Array:
    """Decode each list or packed sequence of token ids to text."""
    if pa.types.is_list(column.type):
        ids = column.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    else:
        data, byte_offsets = unpack_binary(column.fill_null(b""))
        if np.any(byte_offsets % 4):
            raise ValueError("packed ids take four bytes each")
        ids, offsets = data.view("<i4"), byte_offsets // 4
    unknown_id = len(vocabulary.pieces) - 1
    pieces = vocabulary.pieces.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    data, piece_offsets = unpack_binary(pieces)
    texts = pack(data, piece_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


class BytePairCodec:
    """Encodes and decodes DataFrames with a single tokenizer.

    Both operations are row-wise: duplicate rows are kept, other columns pass through unless an
    output column has the same name, and empty input produces empty output. No text is truncated.

    Args:
        path: Path to a tokenizer file on the Spark driver. Defaults to `DEFAULT_FILE` in the
            directory given by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._shared = broadcast_value(spark, (Vocabulary(path), PreTokenizer()))

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Replace `text` with `ids` and `n_tokens`. Null text is treated as empty and has no ids.

        No special tokens are added, but any that appear literally in the text are recognised.

        Args:
            packed: Return `ids` as one binary value of little-endian 32-bit integers instead of
                an array, so that a training job can memory-map it.
        """
        tokenizer_broadcast = self._shared

        def encode_chunk(texts: pa.Array) -> list:
            ids, offsets = encode_texts(*tokenizer_broadcast.value, texts)
            return [(pack if packed else lists)(ids, offsets), np.diff(offsets)]

        schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        return with_kernel_columns(
            docs, [sanitise_text()], encode_chunk, schema, ["text"], _CHUNK_BYTES
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add a `text` column decoded from `ids`, which may be packed binary or an array.

        Special tokens are included in the text. Null and unknown ids are skipped, and invalid
        UTF-8 is replaced with U+FFFD.
        """
        tokenizer_broadcast = self._shared
        return with_kernel_columns(
            encoded_df,
            [F.col("ids")],
            lambda ids: [decode_ids(tokenizer_broadcast.value[0], ids)],
            "text string",
        )

    def encode_with_digests(self, docs: DataFrame) -> DataFrame:
        """Encode to packed ids, decode them again, and add `ids_sha256` and `decoded_sha256`.

        `ids_sha256` is a checksum of the stored ids. `decoded_sha256` matches the digest of the
        source text, which verifies that the round trip is lossless.
        """
        digests = {
            "ids_sha256": F.sha2("ids", 256),
            "decoded_sha256": F.sha2("text", 256),
        }
        return (
            self.decode(self.encode(docs, packed=True))
            .withColumns(digests)
            .drop("text")
        )
