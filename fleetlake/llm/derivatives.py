"""Derive metadata and plain-text records from WARC response records.

Each response produces a JSON `metadata` record and, if it contains text, a `conversion` record.
Both reference the response, and the metadata also references the conversion. Record ids are derived
deterministically from the source, so a retried task writes the same bytes. No shuffle is needed.
"""

import json
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import with_kernel_columns
from fleetlake.llm.html_blocks import Page
from fleetlake.llm.http_bodies import UnreadableBodyError, decode_body, dechunk_body
from fleetlake.llm.warc import (
    Message,
    build_record,
    is_digest_mismatch,
    digest,
    parse_message,
)

_TEXT_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_digest",
    "block_digest",
    "status",
)
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")


def _check_integrity(source: Message, response: Message) -> str:
    if not source.first_line.startswith("WARC/") or not source.get("warc-record-id"):
        return "not_a_record"
    if (source.get("content-length") or "").lstrip("0") != str(len(source.body)).lstrip(
        "0"
    ):
        return "wrong_length"
    if is_digest_mismatch(source.get("warc-block-digest"), source.body):
        return "wrong_digest"
    if not _STATUS_LINE.match(response.first_line):
        return "not_http"
    # Archivers differ in whether the digest of a chunked payload includes the framing.
    expected_digest = source.get("warc-payload-digest")
    if is_digest_mismatch(expected_digest, response.body) and is_digest_mismatch(
        expected_digest, dechunk_body(response)
    ):
        return "wrong_digest"
    return "ok"


def _extract_content(response: Message, max_inflated_bytes: int) -> tuple[str, dict]:
    """Return the visible text of a response and, for HTML, its title and links."""
    media_type = (response.get("content-type") or "").partition(";")[0].strip().lower()
    if media_type == "text/plain":
        return decode_body(response, max_inflated_bytes), {}
    if media_type not in _HTML_TYPES:
        raise UnreadableBodyError("not_text")
    page = Page(decode_body(response, max_inflated_bytes))
    text = "\n".join(block.text for block in page.blocks)
    return text, {"title": page.title, "links": page.links}


def _derive_records(record: bytes, max_inflated_bytes: int) -> Iterator[tuple]:
    source = parse_message(record)
    if source.get("warc-type") not in ("response", None):
        return
    response = parse_message(source.body)
    status, text, html_metadata = _check_integrity(source, response), None, {}
    if status == "ok":
        try:
            text, html_metadata = _extract_content(response, max_inflated_bytes)
        except UnreadableBodyError as error:
            status = str(error)

    source_id, uri, date = map(
        source.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    source_digest = source.get("warc-payload-digest") or digest(dechunk_body(response))

    def build_row(
        warc_type: str,
        content_type: str,
        block: bytes,
        concurrent_to: str | None = None,
    ) -> tuple:
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{warc_type} {source_id} {date} {source_digest}"
        )
        record_id = f"<urn:uuid:{record_uuid}>"
        block_digest = digest(block)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": (
                source.get("warc-truncated") if warc_type == "conversion" else None
            ),
            "WARC-Block-Digest": block_digest,
            "Content-Type": content_type,
        }
        record_bytes = build_record(headers.items(), block)
        return (
            warc_type,
            record_id,
            source_id,
            uri,
            source_digest,
            block_digest,
            status,
            record_bytes,
        )

    conversion_id = None
    if text is not None:
        conversion = build_row(
            "conversion", "text/plain; charset=utf-8", text.encode(errors="replace")
        )
        conversion_id = conversion[1]
        yield conversion
    metadata = {
        "status": status,
        "warc_headers": source.fields,
        "payload_digest": source_digest,
    }
    if status_line := _STATUS_LINE.match(response.first_line):
        metadata |= {
            "http_status": int(status_line[1]),
            "http_headers": response.fields,
        }
    yield build_row(
        "metadata",
        "application/json",
        json.dumps(metadata | html_metadata).encode(),
        conversion_id,
    )


def _derive_batch(max_inflated_bytes: int, records: pa.Array) -> list:
    return [
        [
            list(_derive_records(record or b"", max_inflated_bytes))
            for record in records.to_pylist()
        ]
    ]


def build_derivatives(
    records: DataFrame, max_inflated_bytes: int = 1 << 27
) -> DataFrame:
    """Build metadata and conversion records for each response in the `record` column.

    The metadata preserves all source WARC and HTTP headers in order, including digests, and adds
    the page title and links. The conversion contains all visible text, one line per block. Bodies
    may be chunked and compressed with gzip, deflate, Brotli or Zstandard. If the crawler truncated
    a response, its `WARC-Truncated` header is copied to the conversion.

    Corrupt or non-text responses, including null or empty records, produce only a metadata record
    with the reason in `status`. Other record types are skipped. Duplicate records produce identical
    duplicate results, long records are converted in full, and empty input gives empty output.
    Other columns pass through unless their names collide with an output column.

    Args:
        max_inflated_bytes: The maximum decompressed body size. Bodies that exceed it are reported
            as a `compression_bomb` to avoid exhausting executor memory.

    Returns:
        One row per derived record: `warc_type`, `record_id`, `refers_to`, `target_uri`,
        `source_digest` (of the response payload), `block_digest`, `status` and the full `record`.
    """
    fields = ", ".join(f"{name}: string" for name in _TEXT_COLUMNS)
    schema = f"record array<struct<{fields}, record: binary>>"
    kernel = partial(_derive_batch, max_inflated_bytes)
    derived = with_kernel_columns(
        records, [F.col("record").cast("binary")], kernel, schema, _TEXT_COLUMNS
    )
    return derived.select("*", F.inline("record")).drop(derived["record"])
