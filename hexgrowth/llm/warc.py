"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each row has ``headers`` (the named fields in their original order, excluding Content-Length) and the content
``block``. Files are streamed record by record, so task memory does not depend on file size.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    url_decode,
)

from hexgrowth.llm.arrays import split_batches
from hexgrowth.llm.storage import (
    commit_manifest,
    create_file,
    new_file_stem,
    open_file,
    qualify_path,
    read_manifest,
)
from hexgrowth.workspace import get_target_task_count

RECORD_SCHEMA = "headers string, block binary"

_BATCH_BYTES = 2**22
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A WARC record. ``headers`` holds one ``Name: value`` field per line."""

    headers: str
    block: bytes


def write_warc(
    records: DataFrame, folder: str, file_bytes: int = 2**30, compression_level: int = 1
) -> DataFrame:
    """Write records to a folder that has no manifest yet, and return each file's ``path``, ``n_records`` and size.

    Each record is a separate gzip member, and a task rolls over to a new file after ``file_bytes``. Null headers
    and blocks are treated as empty, and duplicates are kept. Other columns are ignored; empty input writes no files.
    """
    spark = records.sparkSession
    folder = qualify_path(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            zlib.compress(_serialise_record(record), compression_level, _GZIP_WBITS)
            for record in batches_to_records(batches)
        )
        for first_member in gzip_members:
            file_name = f"{new_file_stem()}.warc.gz"
            n_records = 0
            n_bytes = 0
            with create_file(f"{folder}/{file_name}") as file:
                for member in chain([first_member], gzip_members):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch(
                {"name": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    manifest_df = records.select("headers", "block").mapInArrow(
        write_files, "name string, n_records long, n_bytes long"
    )
    commit_manifest(manifest_df, folder)
    return list_committed_files(spark, folder)


def list_committed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that ``write_warc`` committed to a folder."""
    path = concat(lit(f"{qualify_path(spark, folder)}/"), "name")
    return read_manifest(spark, folder).select(
        path.alias("path"), "n_records", "n_bytes"
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of every file in a folder or matching a glob pattern, for externally produced archives."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("path")
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Read all records from the file at each non-null ``path``, gzipped or not. A corrupt file raises an error."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            path for batch in batches for path in batch["path"].drop_null().to_pylist()
        )
        return records_to_batches(
            record for path in paths for record in _read_file_records(path)
        )

    return (
        files.select("path")
        .repartition(get_target_task_count(files.sparkSession))
        .mapInArrow(read_files, RECORD_SCHEMA)
    )


def header_value(name: str) -> Column:
    """Extract the value of a record's first header with the given name, or null if it is missing or empty."""
    return nullif(
        regexp_extract("headers", rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def parse_fields(text: str) -> list[tuple[str, str]]:
    """Parse WARC or HTTP header lines into (name, value) pairs, joining folded lines."""
    fields = []
    for line in text.split("\n"):
        if fields and line.startswith((" ", "\t")):
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return fields


def format_fields(fields: dict[str, str | None]) -> str:
    return "\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in split_batches(batches, "block"):
        for headers, block in zip(
            batch["headers"].to_pylist(), batch["block"].to_pylist()
        ):
            yield Record(headers or "", block or b"")


def records_to_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    records = iter(records)
    for first_record in records:
        headers, blocks, size = [], [], 0
        for record in chain([first_record], records):
            headers.append(record.headers)
            blocks.append(record.block)
            if (
                size := size + len(record.headers) + len(record.block) + 1
            ) >= _BATCH_BYTES:
                break
        yield pa.record_batch(
            {
                "headers": pa.array(headers, pa.string()),
                "block": pa.array(blocks, pa.binary()),
            }
        )


def _serialise_record(record: Record) -> bytes:
    header_lines = [
        line
        for line in record.headers.encode().splitlines()
        if line.strip() and not _is_content_length_header(line)
    ]
    return b"\r\n".join(
        [
            b"WARC/1.1",
            *header_lines,
            b"Content-Length: %d" % len(record.block),
            b"",
            record.block,
            b"",
            b"",
        ]
    )


def _is_content_length_header(line: bytes) -> bool:
    return line[:15].lower() == b"content-length:"


def _read_file_records(path: str) -> Iterator[Record]:
    with open_file(path) as file:
        is_compressed = file.size() > 1 and file.read_at(2, 0) == b"\x1f\x8b"
        file.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if is_compressed else file, 2**20
        )
        try:
            yield from _parse_records(stream)
        except (OSError, ValueError) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version_line[:20]!r}")
        header_lines, content_length = [], -1
        while line := stream.readline().rstrip(b"\r\n"):
            if _is_content_length_header(line):
                content_length = int(line.partition(b":")[2])
            else:
                header_lines.append(line)
        if (
            content_length < 0
            or len(block := stream.read(content_length)) < content_length
        ):
            raise ValueError("a record has no length or is cut short")
        yield Record(b"\n".join(header_lines).decode("utf-8", "replace"), block)
