"""Read, write and parse WARC records (ISO 28500).

A DataFrame of records has a binary `record` column holding the header, a blank line and the content
block, without the two line breaks that follow each record in a file. Files are streamed through
Spark's text reader and writer, so they can be of any size and on any file system Spark supports.
"""

import base64
import gzip
import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.batches import (
    CHUNK_BYTES,
    Batches,
    chunks,
    map_chunks,
    map_partitions,
)
from fleetlake.sources import folders

_VERSION_START = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_EMPTY_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*([0-9]{1,18})\s", re.IGNORECASE)


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: start line, ordered header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, or None. `name` must be lowercase."""
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )


def parse_message(raw: bytes) -> Message:
    """Parse a raw message. If there is no blank line, the whole input is treated as the header."""
    sep = _EMPTY_LINE.search(raw)
    header, body = (raw[: sep.start()], raw[sep.end() :]) if sep else (raw, b"")
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    first_line, *lines = _HEADER_FOLD.sub(" ", text).split("\n")
    parts = (line.partition(":") for line in lines)
    fields = [(name.strip(), value.strip()) for name, colon, value in parts if colon]
    return Message(first_line.strip(), fields, body)


def digest(content: bytes) -> str:
    """Return the digest of a block or payload in the conventional `sha1:<base32>` format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def is_digest_mismatch(expected: str | None, content: bytes) -> bool:
    """Return True if a base32 or hex digest uses a known algorithm and does not match `content`."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return False
    return value.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Build a WARC record, omitting fields whose value is None and adding `Content-Length`."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _RECORD_END + block


def _declared_record_size(fragment: bytes) -> int | None:
    sep = _EMPTY_LINE.search(fragment)
    length_match = sep and _CONTENT_LENGTH.search(fragment, 0, sep.end())
    return sep.end() + int(length_match[1]) if length_match else None


def _reassemble_records(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Reassemble records that were split at a version line inside their content block.

    A record that does not match its declared length is yielded as is, and parsing resumes at the
    next version line.
    """
    lookahead: deque[bytes] = deque()

    def read_fragment() -> bytes | None:
        return lookahead.popleft() if lookahead else next(fragments, None)

    while (first := read_fragment()) is not None:
        size = _declared_record_size(first) or len(first)
        parts, buffered_bytes = [first], len(first)
        while buffered_bytes < size and (fragment := read_fragment()) is not None:
            parts.append(fragment)
            buffered_bytes += 1 + len(fragment)
        record = b"\n".join(parts)
        if buffered_bytes >= size and not record[size:].strip(b"\r\n"):
            yield record[:size]
        else:
            yield first
            lookahead.extendleft(reversed(parts[1:]))


def _pieces(batches: Batches) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield each fragment from one version line to the next, keyed by file and split offset."""
    split_key = None
    for chunk in chunks(batches):
        for file, offset, fragment in zip(
            *(column.to_pylist() for column in chunk.columns)
        ):
            is_file_start = offset == 0 and (file, offset) != split_key
            split_key = (file, offset)
            yield split_key, fragment if is_file_start else _VERSION_START + fragment


def _frame_records(batches: Batches) -> Iterator[list]:
    for (file, _), fragments in groupby(_pieces(batches), itemgetter(0)):
        records, buffered_bytes = [], 0
        for record in _reassemble_records(map(itemgetter(1), fragments)):
            records.append(record)
            if (buffered_bytes := buffered_bytes + len(record)) >= CHUNK_BYTES:
                yield [[file] * len(records), records]
                records, buffered_bytes = [], 0
        yield [[file] * len(records), records]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzipped WARC files at `path` into `file` and `record` columns.

    Corrupt records are included so that downstream steps can report them. Large uncompressed files
    are read in splits. A record whose block is itself an archive is treated as corrupt if it spans
    a split boundary.
    """
    fragments = spark.read.text(path, lineSep="\n" + _VERSION_START.decode()).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    return map_partitions(fragments, _frame_records, "file string, record binary")


def _compress_records(records: pa.Array) -> list:
    """Gzip each record, dropping the final zero byte, which the writer adds as a line separator."""
    empty = gzip.compress(b"", mtime=0)
    members = (
        gzip.compress(record + _RECORD_END, 6, mtime=0)
        for record in records.to_pylist()
    )
    # A gzip member ends with the high byte of its uncompressed size, which is non-zero from 16 MiB.
    # In that case, append an empty member to supply the zero byte.
    return [[(member + empty if member[-1] else member)[:-1] for member in members]]


def write_warc(records: DataFrame, path: str, compressed: bool = True) -> None:
    """Write the non-null `record` values to a new directory, one archive per partition.

    The files end in `.warc.gz` or `.warc`. Each record is compressed separately, as the standard
    recommends, so that indexing and replay tools can seek to its offset.
    """
    lines = records.select(F.col("record").cast("binary")).dropna()
    line_sep = _RECORD_END.decode()
    if compressed:
        lines = map_chunks(lines, _compress_records, "record binary")
        line_sep = "\0"
    lines.select(F.col("record").cast("string")).write.text(path, "none", line_sep)

    spark = records.sparkSession
    suffix = ".warc.gz" if compressed else ".warc"
    for name in folders.list_dir(spark, path):
        if name.endswith(".txt"):
            folders.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{suffix}"
            )
