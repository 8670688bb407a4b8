"""Derive linked metadata records and plain-text conversion records from archived HTTP responses."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from hexgrowth.llm.markup import (
    BLOCK_TAGS,
    decode_references,
    parse_attributes,
    scan_tags,
)
from hexgrowth.llm.warc import (
    RECORD_SCHEMA,
    Record,
    records_to_batches,
    digest,
    format_fields,
    header_value,
    parse_fields,
    batches_to_records,
)
from hexgrowth.workspace import repartition_if_small

# A body that decompresses to more than this is reported under ``problem``, as it could exhaust executor memory.
MAX_DECOMPRESSED_BYTES = 2**28

# Maps each tag to the attribute that holds the URL of the linked resource.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*")
_HEADER_SEPARATOR_PATTERN = re.compile(rb"\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"\r?\n?([0-9A-Fa-f]+) *(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for every response record, and a ``conversion`` record for each text response.

    Both reference the response in WARC-Refers-To and copy its date and target URI. The conversion holds all visible
    text as UTF-8. The metadata references the conversion in WARC-Concurrent-To and holds JSON with the response's
    WARC and HTTP headers, its digests, whether the declared digests match, and a page's title, meta tags and links.

    Record ids are deterministic, so reruns and duplicate rows produce identical records. A response without an id
    is referenced by one derived from its content, and other missing fields are omitted. A null, empty or
    undecodable block is reported in the metadata under ``problem``. Other record types and columns are ignored,
    and empty input produces empty output. No shuffle is required, though small inputs may be repartitioned.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return records_to_batches(
            derived
            for response in batches_to_records(batches)
            for derived in _derive_records(response)
        )

    responses = records.select("headers", "block").filter(
        lower(header_value("WARC-Type")) == "response"
    )
    return repartition_if_small(responses).mapInArrow(derive_batches, RECORD_SCHEMA)


def _derive_records(response: Record) -> Iterator[Record]:
    fields = parse_fields(response.headers)
    response_headers = _headers_to_dict(fields)
    block_digest = digest(response.block)
    response_key = f"{response.headers}\n{block_digest}"

    def build_record(
        record_type: str,
        content_type: str,
        block: bytes,
        concurrent_type: str | None = None,
    ) -> Record:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(record_type, response_key),
            "WARC-Date": response_headers.get("warc-date"),
            "WARC-Target-URI": response_headers.get("warc-target-uri"),
            "WARC-Refers-To": response_headers.get("warc-record-id")
            or _make_record_id("response", response_key),
            "WARC-Concurrent-To": concurrent_type
            and _make_record_id(concurrent_type, response_key),
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
        }
        return Record(format_fields(headers), block)

    metadata = {
        "warc_headers": fields,
        "block_length": len(response.block),
        "block_digest": block_digest,
        "block_digest_ok": _verify_digest(
            response_headers.get("warc-block-digest"), response.block
        ),
    }
    try:
        text = _parse_http_response(
            response.block, response_headers.get("warc-payload-digest"), metadata
        )
    except (ValueError, zlib.error) as error:
        text, metadata["problem"] = None, str(error)
    if text is not None:
        yield build_record(
            "conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace")
        )
    yield build_record(
        "metadata",
        "application/json",
        json.dumps(metadata).encode(),
        None if text is None else "conversion",
    )


def _parse_http_response(
    block: bytes, declared_digest: str | None, metadata: dict
) -> str | None:
    """Extract the text of an HTTP response, or None for other media types. Updates ``metadata`` in place."""
    if not (status_match := _STATUS_LINE.match(block)):
        raise ValueError("not an HTTP response")
    headers_end, body_start = (
        separator.span()
        if (separator := _HEADER_SEPARATOR_PATTERN.search(block))
        else (len(block), len(block))
    )
    fields = parse_fields(block[status_match.end() : headers_end].decode("latin-1"))
    http_headers = _headers_to_dict(fields)
    raw_body = block[body_start:]
    metadata |= {"status": int(status_match[1]), "http_headers": fields}
    payload = (
        _dechunk_body(raw_body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else raw_body
    )
    # Crawlers differ in whether they compute the digest before or after decoding the transfer encoding.
    digest_matches = _verify_digest(declared_digest, payload) or _verify_digest(
        declared_digest, raw_body
    )
    metadata |= {"payload_digest": digest(payload), "payload_digest_ok": digest_matches}
    content_type = http_headers.get(
        "content-type", "text/html" if payload.lstrip().startswith(b"<") else ""
    ).lower()
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return None
    text = _decode_body(
        _decompress_payload(payload, http_headers.get("content-encoding", "").lower()),
        content_type,
    )
    return (
        text if content_type.startswith("text/plain") else _parse_html(text, metadata)
    )


def _parse_html(html: str, metadata: dict) -> str:
    """Extract all visible text, one block per line. Adds the title, meta tags and links to ``metadata``."""
    blocks = [[]]
    meta_tags = []
    links = []
    title = None
    anchor_text = None
    for tag, attributes, raw_content, text in scan_tags(html):
        if tag in BLOCK_TAGS:
            blocks.append([])
        elif tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append((tag, url, []))
                anchor_text = links[-1][2] if tag == "a" else anchor_text
        elif tag == "/a":
            anchor_text = None
        elif tag == "meta":
            meta_tags.append(parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = " ".join(decode_references(raw_content or "").split())
        if text:
            blocks[-1].append(text)
            if anchor_text is not None:
                anchor_text.append(text)
    link_metadata = [
        {"tag": tag, "url": url, "text": " ".join("".join(text_parts).split())}
        for tag, url, text_parts in links
    ]
    metadata |= {"title": title, "metas": meta_tags, "links": link_metadata}
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks if block))
    )


def _headers_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _make_record_id(record_type: str, response_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {response_key}').urn}>"


def _verify_digest(declared_digest: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against the data. Returns None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _dechunk_body(body: bytes) -> bytes:
    """Decode a chunked body. One with no leading chunk size is unchanged: some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks or size_match else body


def _decompress_payload(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    has_header = payload.startswith((b"\x1f\x8b", b"\x78"))
    decompressor = zlib.decompressobj(
        32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
    )
    decompressed = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
    if decompressor.unconsumed_tail:
        raise ValueError(f"unpacks to more than {MAX_DECOMPRESSED_BYTES} bytes")
    return decompressed


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using the byte order mark, Content-Type charset or in-page charset, in that order, defaulting to UTF-8."""
    if body.startswith((b"\xef\xbb\xbf", b"\xfe\xff", b"\xff\xfe")):
        return body.decode("utf-8-sig" if body[0] == 0xEF else "utf-16", "replace")
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        body[:1024].decode("latin-1")
    )
    try:
        return body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")
