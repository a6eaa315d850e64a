"""Tests for WARC I/O and derived records. All records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from fleetlake.llm.derivatives import build_derivatives
from fleetlake.llm.warc import (
    build_record,
    digest,
    parse_message,
    read_warc,
    write_warc,
)
from fleetlake.session import using_settings
from tests.llm.corpus import with_conflicting_columns
from tests.rows import count_row_occurrences, frame

RECORDS_SCHEMA = "number int, record binary"
SAMPLE_HTML = (
    '<title>Café</title><nav><a href="/a?b&amp;c">Menu</a></nav><p>Crème <b>brûlée</b>'
)
EXPECTED_TEXT = "Menu\nCrème brûlée"
HTML_CONTENT_TYPE_HEADER = "Content-Type: text/html"
COMPRESSION_BOMB_ERROR = "compression_bomb"


def build_response_record(body, *http_headers, name="one", **warc_fields):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-03-20T12:00:00Z",
        "WARC-Target-URI": f"http://a.test/{name}",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": digest(body),
    }
    return build_record((default_fields | warc_fields).items(), block)


def derive_rows_by_record(spark, records, **options):
    records_df = with_conflicting_columns(
        frame(spark, RECORDS_SCHEMA, list(enumerate(records)))
    )
    rows = build_derivatives(records_df, **options).toArrow().to_pylist()
    return {(row["number"], row["warc_type"]): row for row in rows}


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    source = build_response_record(
        SAMPLE_HTML.encode(),
        HTML_CONTENT_TYPE_HEADER,
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n\tfolded",
    )
    derived = derive_rows_by_record(spark, [source, source])
    assert derived[0, "metadata"]["record"] == derived[1, "metadata"]["record"]
    conversion = parse_message(derived[0, "conversion"]["record"])
    metadata = parse_message(derived[0, "metadata"]["record"])
    for record in (conversion, metadata):
        assert record.get("warc-refers-to") == "<urn:test:one>"
        assert record.get("warc-target-uri") == "http://a.test/one"
        assert record.get("warc-date") == "2024-03-20T12:00:00Z"
        assert record.get("content-length") == str(len(record.body))
        declared_digest = base64.b32decode(
            record.get("warc-block-digest").removeprefix("sha1:")
        )
        assert declared_digest == hashlib.sha1(record.body).digest()
    assert metadata.get("warc-concurrent-to") == conversion.get("warc-record-id")
    assert metadata.get("warc-record-id") != conversion.get("warc-record-id")
    assert conversion.body.decode() == EXPECTED_TEXT
    assert json.loads(metadata.body) == {
        "status": "ok",
        "warc_headers": [list(field) for field in parse_message(source).fields],
        "payload_digest": digest(SAMPLE_HTML.encode()),
        "http_status": 200,
        "http_headers": [
            HTML_CONTENT_TYPE_HEADER.split(": "),
            ["Set-Cookie", "a"],
            ["Set-Cookie", "b, folded"],
        ],
        "title": "Café",
        "links": ["/a?b&c"],
    }


def test_all_encodings_decode_to_same_text(spark):
    gzipped = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    gzip_members = b"".join(
        gzip.compress(part.encode()) for part in SAMPLE_HTML.partition("<p>")
    )
    records = [
        build_response_record(
            SAMPLE_HTML.encode("latin-1"),
            f"{HTML_CONTENT_TYPE_HEADER}; charset=ISO-8859-1",
        ),
        build_response_record(
            f"<meta charset='cp1252'>{SAMPLE_HTML}".encode("cp1252"),
            HTML_CONTENT_TYPE_HEADER,
        ),
        build_response_record(SAMPLE_HTML.encode("utf-16"), HTML_CONTENT_TYPE_HEADER),
        build_response_record(
            SAMPLE_HTML.encode(), f"{HTML_CONTENT_TYPE_HEADER}; charset=nonsense"
        ),
        build_response_record(
            zlib.compress(SAMPLE_HTML.encode(), wbits=-15),
            HTML_CONTENT_TYPE_HEADER,
            "Content-Encoding: deflate",
        ),
        build_response_record(
            chunked,
            HTML_CONTENT_TYPE_HEADER,
            "content-encoding: GZIP",
            "Transfer-Encoding: chunked",
        ),
        build_response_record(
            SAMPLE_HTML.encode(), HTML_CONTENT_TYPE_HEADER, "Transfer-Encoding: chunked"
        ),
        build_response_record(EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
        build_response_record(
            f"<meta charset='utf-16'>{SAMPLE_HTML}".encode(), HTML_CONTENT_TYPE_HEADER
        ),
        build_response_record(
            SAMPLE_HTML.encode(), f"{HTML_CONTENT_TYPE_HEADER}; charset=unicode_escape"
        ),
        build_response_record(
            SAMPLE_HTML.encode(), f"{HTML_CONTENT_TYPE_HEADER}; charset=base64"
        ),
        build_response_record(
            gzip_members + b"\r\n", HTML_CONTENT_TYPE_HEADER, "Content-Encoding: gzip"
        ),
        build_response_record(
            gzipped[:-6], HTML_CONTENT_TYPE_HEADER, "Content-Encoding: gzip"
        ),
        build_response_record(
            pa.compress(SAMPLE_HTML.encode(), "zstd", True),
            HTML_CONTENT_TYPE_HEADER,
            "Content-Encoding: zstd",
        ),
        build_response_record(
            pa.compress(gzipped, "brotli", True),
            HTML_CONTENT_TYPE_HEADER,
            "Content-Encoding: gzip, br",
        ),
    ]
    derived = derive_rows_by_record(spark, records)
    bodies = [
        parse_message(derived[i, "conversion"]["record"]).body
        for i in range(len(records))
    ]
    assert bodies == [EXPECTED_TEXT.encode()] * len(records)


def test_truncated_latin1_page_decodes_as_cp1252_and_keeps_truncated_header(spark):
    header = f"{HTML_CONTENT_TYPE_HEADER}; charset=iso-8859-1"
    truncation_fields = {"WARC-Truncated": "length"}
    derived = derive_rows_by_record(
        spark,
        [
            build_response_record(
                "“5 €” or so".encode("cp1252"), header, **truncation_fields
            )
        ],
    )
    conversion = parse_message(derived[0, "conversion"]["record"])
    assert (conversion.body.decode(), conversion.get("warc-truncated")) == (
        "“5 €” or so",
        "length",
    )


def test_records_without_text_yield_only_metadata_with_failure_status(spark):
    cases = [
        (None, "not_a_record"),
        (b"\xff junk", "not_a_record"),
        (
            build_response_record(b"cut short", HTML_CONTENT_TYPE_HEADER)[:-2],
            "wrong_length",
        ),
        (
            build_response_record(b"altered", HTML_CONTENT_TYPE_HEADER)[:-1] + b"!",
            "wrong_digest",
        ),
        (
            build_response_record(
                b"x", HTML_CONTENT_TYPE_HEADER, **{"WARC-Payload-Digest": "md5:00"}
            ),
            "wrong_digest",
        ),
        (
            build_record(
                [("WARC-Type", "response"), ("WARC-Record-ID", "<a>")], b"dns"
            ),
            "not_http",
        ),
        (build_response_record(b"\x89PNG", "Content-Type: image/png"), "not_text"),
        (
            build_response_record(
                b"x", HTML_CONTENT_TYPE_HEADER, "Content-Encoding: compress"
            ),
            "unknown_encoding",
        ),
        (
            build_response_record(
                b"x", HTML_CONTENT_TYPE_HEADER, "Content-Encoding: br"
            ),
            "broken_encoding",
        ),
        (
            build_response_record(
                b"not packed", HTML_CONTENT_TYPE_HEADER, "Content-Encoding: zstd"
            ),
            "broken_encoding",
        ),
        (
            build_response_record(
                pa.compress(bytes(10**6), "zstd", True), "Content-Encoding: zstd"
            ),
            COMPRESSION_BOMB_ERROR,
        ),
        (
            build_response_record(
                b"\xff\xff", HTML_CONTENT_TYPE_HEADER, "Content-Encoding: gzip"
            ),
            "broken_encoding",
        ),
        (
            build_response_record(
                gzip.compress(b"a" * 1001),
                HTML_CONTENT_TYPE_HEADER,
                "Content-Encoding: gzip",
            ),
            COMPRESSION_BOMB_ERROR,
        ),
    ]
    request_record = build_response_record(b"", **{"WARC-Type": "request"})
    derived = derive_rows_by_record(
        spark,
        [*(record for record, _ in cases), request_record],
        max_inflated_bytes=1000,
    )
    assert {key: row["status"] for key, row in derived.items()} == {
        (i, "metadata"): status for i, (_, status) in enumerate(cases)
    }
    assert derive_rows_by_record(spark, []) == {}


@pytest.mark.parametrize("compressed", [False, True])
def test_arbitrary_bytes_round_trip(spark, tmp_path, compressed):
    rng = random.Random(0)
    nested_records = b"\r\n\r\n".join(
        [b"", build_response_record(b"inner"), build_response_record(b"other"), b""]
    )
    bodies = [b"", b"\r\n\r\n", nested_records, b"\nWARC/1.", rng.randbytes(3_000_000)]
    bodies += [rng.randbytes(rng.randrange(200)) for _ in range(200)]
    records = [
        build_response_record(body, name=str(i)) for i, body in enumerate(bodies)
    ]
    path = str(tmp_path / "archives")
    write_warc(
        frame(spark, RECORDS_SCHEMA, list(enumerate([*records, None]))),
        path,
        compressed,
    )
    assert count_row_occurrences(read_warc(spark, path), "record") == Counter(records)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        build_response_record(b"first"),
        build_response_record(bytes(17 << 20)),
        build_response_record(b"last"),
    ]
    path = tmp_path / "archives"
    write_warc(
        frame(spark, RECORDS_SCHEMA, list(enumerate(records))).coalesce(1), str(path)
    )
    (archive,) = path.glob("*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [record + b"\r\n\r\n" for record in records]
    assert count_row_occurrences(read_warc(spark, str(path)), "record") == Counter(
        records
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_empty_input_writes_empty_archive(spark, tmp_path, compressed):
    write_warc(frame(spark, RECORDS_SCHEMA, []), f"{tmp_path}/archives", compressed)
    assert read_warc(spark, f"{tmp_path}/archives").count() == 0


def test_reads_external_archives_across_splits_and_past_corrupt_records(
    spark, tmp_path
):
    records = [build_response_record(b"text " * i, name=str(i)) for i in range(60)]
    wrong_length_record = records[7].replace(b"Content-Length: ", b"Content-Length: 9")
    terminated_records = [
        record + b"\r\n\r\n"
        for record in [*records[:7], wrong_length_record, *records[8:]]
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(terminated_records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, terminated_records))
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        derived_df = build_derivatives(read_warc(spark, str(tmp_path)))
        status_counts = count_row_occurrences(
            derived_df.where("warc_type = 'metadata'"), "refers_to", "status"
        )
    assert status_counts == {
        (f"<urn:test:{i}>", "wrong_length" if i == 7 else "ok"): 2 for i in range(60)
    }
