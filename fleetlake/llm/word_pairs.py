"""Count bigrams of word ids for word clustering.

Counts are aggregated by tile of the co-occurrence matrix. A frequent word's row is spread across
many tiles, and each tile has a bounded number of cells. The result has at most one cell per word
pair, so the cost of each clustering iteration does not grow with corpus size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import pack, run_starts, unpack_binary
from fleetlake.llm.batches import Batches, chunks, map_chunks, map_partitions

# A neighbouring word's id and its count. Tile cells use the same packed layout.
KEY_COUNT_DTYPE = np.dtype([("key", "<i4"), ("count", "<i8")])

_TILE_SIZE = 1024
_CHUNK_BYTES = 6 << 20


def _counted(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    records = np.empty(len(keys), KEY_COUNT_DTYPE)
    records["key"], records["count"] = keys, counts
    return records


def _pack_counts_by_group(
    groups: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> list:
    """Return the distinct groups and their packed key-count pairs. `groups` must be sorted."""
    starts = run_starts(groups)
    return [
        groups[starts],
        pack(_counted(keys, counts), np.append(starts, len(groups))),
    ]


def _tile_parts(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for chunk in chunks(batches):
        tiles, (data, offsets) = chunk["tile"].to_numpy(), unpack_binary(chunk["cells"])
        for start, end in pairwise([*run_starts(tiles), len(tiles)]):
            yield int(tiles[start]), data[offsets[start] : offsets[end]].view(
                KEY_COUNT_DTYPE
            )


def neighbour_counts(
    texts: DataFrame, encode_words: Callable[[pa.Array], np.ndarray], vocab_size: int
) -> DataFrame:
    """Return one row per `word`, with packed counts of the words `before` and `after` it.

    Args:
        texts: A DataFrame with a single text column.
        encode_words: Maps a batch of texts to word ids below `vocab_size`. Every text must end
            with the same end-of-text marker, which also acts as the start-of-text marker.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = max(math.ceil(vocab_size / _TILE_SIZE), math.isqrt(4 * num_partitions))
    width = math.ceil(vocab_size / grid)

    def count_bigrams(chunk: pa.Array) -> list:
        offset, stripe = np.divmod(encode_words(chunk), grid)
        tile = np.roll(stripe, 1) * grid + stripe
        cell = np.roll(offset, 1) * width + offset
        keys = np.sort(tile << 32 | cell)
        starts = run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        return _pack_counts_by_group(
            keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, counts
        )

    def aggregate_tiles(batches: Batches) -> Iterator[list]:
        totals = np.zeros(width * width, np.int64)
        for tile, partial_counts in groupby(_tile_parts(batches), itemgetter(0)):
            for _, cells in partial_counts:
                np.add.at(totals, cells["key"].astype(np.intp), cells["count"].copy())
            cells = np.flatnonzero(totals != 0)
            counts, totals[cells] = totals[cells], 0
            left = cells // width * grid + tile // grid
            right = cells % width * grid + tile % grid
            words, after = _pack_counts_by_group(left, right, counts)
            yield [words, pa.nulls(len(words), pa.binary()), after]
            order = np.argsort(right)
            words, before = _pack_counts_by_group(
                right[order], left[order], counts[order]
            )
            yield [words, before, pa.nulls(len(words), pa.binary())]

    tiles = map_chunks(texts, count_bigrams, "tile int, cells binary", _CHUNK_BYTES)
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    tile_rows = map_partitions(
        tiles, aggregate_tiles, "word int, before binary, after binary"
    )
    agg_exprs = (F.listagg(name).alias(name) for name in ("before", "after"))
    return tile_rows.repartition("word").groupBy("word").agg(*agg_exprs)
