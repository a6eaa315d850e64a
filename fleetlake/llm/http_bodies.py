"""Decode the body of an archived HTTP response to text."""

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa

from fleetlake.llm.warc import Message

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# A page must declare its charset within this many leading bytes.
_DECLARATION_BYTES = 1024
# Browsers decode these charsets as a superset, and pages with these labels rely on that.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
# Codecs that Python supports but no browser accepts as a charset.
_EXCLUDED_CODECS = ("idna", "punycode", "raw-unicode-escape", "unicode-escape", "utf-7")
_BLOCK_BYTES = 1 << 14


class UnreadableBodyError(ValueError):
    """Raised when a body cannot be decoded. The message is a short reason code."""


def dechunk_body(response: Message) -> bytes:
    """Return the body with chunked transfer encoding removed.

    Crawlers often dechunk the body but keep the header, so an unframed body is returned unchanged.
    """
    body = response.body
    if "chunked" not in (response.get("transfer-encoding") or "").lower():
        return body
    chunks, position = [], 0
    while match := _CHUNK_SIZE.match(body, position):
        position = match.end() + int(match[1], 16)
        chunks.append(body[match.end() : position])
    return b"".join(chunks) if chunks else body


def _deflate_blocks(wbits: int, content: bytes) -> Iterator[bytes]:
    """Yield decompressed blocks across all gzip members. Truncated input yields partial output."""
    stream, position = zlib.decompressobj(wbits), 0
    while block := content[position : position + _BLOCK_BYTES]:
        yield stream.decompress(block)
        position += len(block) - len(stream.unused_data)
        if stream.eof:
            if not content.startswith(b"\x1f\x8b", position):
                return
            stream = zlib.decompressobj(wbits)


def _arrow_blocks(codec: str, content: bytes) -> Iterator[bytes]:
    with pa.CompressedInputStream(pa.BufferReader(content), codec) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block


# Servers send "deflate" both with and without a zlib header.
_DEFLATE = [
    partial(_deflate_blocks, wbits) for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)
]
_DECOMPRESSORS = {
    **dict.fromkeys(("gzip", "x-gzip", "deflate"), _DEFLATE),
    "br": [partial(_arrow_blocks, "brotli")],
    "zstd": [partial(_arrow_blocks, "zstd")],
}


def _decompress(content: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in ("", "identity") or not content:
        return content
    if encoding not in _DECOMPRESSORS:
        raise UnreadableBodyError("unknown_encoding")
    for decompressor in _DECOMPRESSORS[encoding]:
        with suppress(zlib.error, OSError):
            decompressed = bytearray()
            for block in decompressor(content):
                decompressed += block
                if len(decompressed) > max_bytes:
                    raise UnreadableBodyError("compression_bomb")
            return bytes(decompressed)
    raise UnreadableBodyError("broken_encoding")


def _declared_charsets(declarations: str) -> Iterator[str]:
    for label in _CHARSET.findall(declarations):
        with suppress(LookupError):
            if (name := codecs.lookup(label).name) not in _EXCLUDED_CODECS:
                yield _CHARSET_SUPERSETS.get(name, name)


def decode_body(response: Message, max_inflated_bytes: int) -> str:
    """Dechunk, decompress and decode the response body.

    Charset precedence is the BOM, the Content-Type header, an in-page declaration, then UTF-8.
    """
    content = dechunk_body(response)
    for encoding in reversed(
        (response.get("content-encoding") or "").lower().split(",")
    ):
        content = _decompress(content, encoding.strip(), max_inflated_bytes)
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    header_charsets = _declared_charsets(response.get("content-type") or "")
    # If the declaration is readable as single-byte text, the page cannot be UTF-16 or UTF-32.
    page_charsets = _declared_charsets(content[:_DECLARATION_BYTES].decode("latin-1"))
    page_charsets = (
        "utf-8" if name.startswith("utf") else name for name in page_charsets
    )
    for charset in [*bom_charsets, *header_charsets, *page_charsets]:
        with suppress(LookupError, UnicodeError):
            return content.decode(charset, "replace")
    return content.decode(errors="replace")
