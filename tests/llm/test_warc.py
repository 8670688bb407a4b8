"""Tests for WARC file I/O and derivative records, using synthetic HTTP responses."""

from __future__ import annotations

import gzip
import hashlib
import json
from pathlib import Path

import pytest

from hexgrowth.llm.warc import (
    RECORD_SCHEMA,
    digest,
    list_files,
    parse_fields,
    read_warc,
    write_warc,
)
from hexgrowth.llm.warc_derivatives import build_derivatives
from tests.llm.made_up import collect_sorted, with_conflicting_columns

HEAD_HTML = '<title>Caf&eacute;</title><meta name=a content="b">'
PAGE_HTML = (
    f'{HEAD_HTML}<p>Café <a href="/x?a=1&copy=2&amp;b">the  <b>link</b></a><p>End'
)
EXPECTED_TEXT = "Café the link\nEnd"
HTML_CONTENT_TYPE_HEADER = "Content-Type: text/html"


def make_response_record(
    record_id: str, http_headers: str, body: bytes, *warc_fields: str
) -> tuple[str, bytes]:
    warc_headers = [
        "WARC-Type: response",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 2024-01-01T00:00:00Z",
        *warc_fields,
    ]
    return (
        "\n".join(warc_headers),
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body,
    )


def get_derived_records(spark, records: list[tuple]) -> dict[tuple, tuple[dict, bytes]]:
    rows = build_derivatives(
        with_conflicting_columns(spark.createDataFrame(records, RECORD_SCHEMA))
    ).collect()
    parsed = [(dict(parse_fields(row.headers)), row.block) for row in rows]
    assert all(fields["WARC-Block-Digest"] == digest(block) for fields, block in parsed)
    return {
        (fields["WARC-Refers-To"].strip("<>"), fields["WARC-Type"]): (fields, block)
        for fields, block in parsed
    }


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    fields = (
        "WARC-Target-URI: https://example.org/é",
        f"WARC-Payload-Digest: {digest(PAGE_HTML.encode())}",
    )
    source = make_response_record(
        "page",
        f"{HTML_CONTENT_TYPE_HEADER}\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c",
        PAGE_HTML.encode(),
        *fields,
    )
    records = get_derived_records(spark, [source])
    (conversion_headers, text), (metadata_headers, block) = (
        records["page", "conversion"],
        records["page", "metadata"],
    )
    metadata = json.loads(block)
    assert (
        text.decode() == EXPECTED_TEXT
        and get_derived_records(spark, [source, source]) == records
    )
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    assert conversion_headers["WARC-Target-URI"] == "https://example.org/é"
    assert conversion_headers["WARC-Date"] == "2024-01-01T00:00:00Z"
    assert "\n".join(map(": ".join, metadata["warc_headers"])) == source[0]
    assert metadata["http_headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b, c"]]
    assert metadata["block_digest"] == digest(source[1])
    assert (metadata["block_digest_ok"], metadata["payload_digest_ok"]) == (None, True)
    assert (metadata["status"], metadata["title"], metadata["metas"]) == (
        200,
        "Café",
        [{"name": "a", "content": "b"}],
    )
    assert metadata["links"] == [
        {"tag": "a", "url": "/x?a=1&copy=2&b", "text": "the link"}
    ]


def test_decodes_transfer_content_and_character_encodings(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"".join(
        b"%x;note\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (gzipped[:20], gzipped[20:], b"")
    )
    sources = [
        make_response_record(
            "chunked",
            f"{HTML_CONTENT_TYPE_HEADER}\r\nTransfer-Encoding: chunked\r\ncontent-encoding: GZIP",
            chunked,
        ),
        make_response_record(
            "unchunked",
            f"{HTML_CONTENT_TYPE_HEADER}\r\nTransfer-Encoding: chunked",
            PAGE_HTML.encode(),
        ),
        make_response_record(
            "declared",
            f"{HTML_CONTENT_TYPE_HEADER}; charset=ISO-8859-1",
            PAGE_HTML.encode("latin-1"),
        ),
        make_response_record(
            "in page",
            HTML_CONTENT_TYPE_HEADER,
            f"<meta charset='cp1252'>{PAGE_HTML}".encode("cp1252"),
        ),
        make_response_record(
            "marked", HTML_CONTENT_TYPE_HEADER, PAGE_HTML.encode("utf-16")
        ),
        make_response_record(
            "unknown",
            f"{HTML_CONTENT_TYPE_HEADER}; charset=nonsense",
            PAGE_HTML.encode(),
        ),
        make_response_record("untyped", "Server: x", PAGE_HTML.encode()),
    ]
    texts = [
        block.decode()
        for (_, record_type), (_, block) in get_derived_records(spark, sources).items()
        if record_type == "conversion"
    ]
    assert texts == [EXPECTED_TEXT] * len(sources)


def test_handles_malformed_and_non_html_records(spark):
    wrong_digest_header = (
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'other').hexdigest()}"
    )
    sources = [
        make_response_record(
            "image", "Content-Type: image/png", b"\x89PNG", wrong_digest_header
        ),
        make_response_record(
            "corrupt",
            f"{HTML_CONTENT_TYPE_HEADER}\r\nContent-Encoding: gzip",
            b"\x1f\x8bcorrupted on purpose",
        ),
        make_response_record("long", "Content-Type: text/plain", b"word " * 2_000_000),
        ("warc-type: Response\nWARC-Record-ID: <empty>", None),
        ("WARC-Type: response", b"no id"),
        ("WARC-Type: request", b"GET / HTTP/1.1"),
        (None, None),
    ]
    records = get_derived_records(spark, sources)
    metadata = {
        record_id: json.loads(block)
        for (record_id, record_type), (_, block) in records.items()
        if record_type == "metadata"
    }
    assert (
        len(metadata) == 5 == len(records) - 1
        and len(records["long", "conversion"][1]) == 10_000_000
    )
    assert (
        metadata["image"]["payload_digest_ok"] is False
        and "problem" not in metadata["image"]
    )
    assert (
        metadata["corrupt"]["problem"]
        and metadata["empty"]["problem"] == "not an HTTP response"
    )
    assert get_derived_records(spark, []) == {}


def test_write_read_round_trip_preserves_records(spark, tmp_path):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        bytes(range(256)) * 40_000,
        b"same",
        b"same",
    ]
    records = [("WARC-Type: resource\nX-Note: é", block) for block in blocks]
    records_df = with_conflicting_columns(
        spark.createDataFrame([*records, (None, None)], RECORD_SCHEMA)
    ).coalesce(1)
    written_files_df = write_warc(records_df, f"{tmp_path}/a b+c", file_bytes=200)
    assert written_files_df.count() > 1
    for files_df in (
        written_files_df,
        list_files(spark, f"{tmp_path}/a b+c/*.warc.gz"),
    ):
        assert collect_sorted(read_warc(files_df)) == collect_sorted(
            [*records, ("", b"")]
        )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(tmp_path, "a b+c").glob("*.gz")
    )
    assert (
        "WARC/1.1\r\nWARC-Type: resource\r\nX-Note: é\r\nContent-Length: 4\r\n\r\nsame\r\n\r\n".encode()
        in decompressed
    )
    assert (
        read_warc(write_warc(records_df.limit(0), f"{tmp_path}/none")).collect() == []
    )


def test_reads_uncompressed_file_and_rejects_truncated_file(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: 5\r\n\r\nwhole\r\n\r\n"
    )
    (tmp_path / "whole.warc").write_bytes(record * 2)
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    assert (
        read_warc(list_files(spark, f"{tmp_path}/whole.warc")).collect()
        == [("WARC-Type: resource", b"whole")] * 2
    )
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_warc(list_files(spark, f"{tmp_path}/cut.warc")).collect()
