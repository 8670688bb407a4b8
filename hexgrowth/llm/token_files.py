"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds shards in ascending order of ``doc_id``. Each shard is three little-endian files without headers:

    STEM.tokens    unsigned, ``id_bytes`` wide (see the manifest): the concatenated token ids of its documents
    STEM.offsets   unsigned 64-bit: the start offset of each document, followed by the end offset of the last
    STEM.doc_ids   signed 64-bit: the non-null document ids; documents with a null id sort first and are not listed

The Parquet table ``manifest`` lists the shards. A shard's base offset in the global token sequence is the total
length of the preceding shards, so tasks run independently and no token ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from hexgrowth.llm.arrays import (
    binary_array,
    size_bounded_ranges,
    flatten_bytes,
    split_batches,
    sizes_to_offsets,
)
from hexgrowth.llm.frames import select_texts
from hexgrowth.llm.pieces import (
    EncodePieces,
    make_worker_encoder_getter,
    read_tokenizer,
    safe_split_mask,
)
from hexgrowth.llm.storage import (
    commit_manifest,
    create_file,
    new_file_stem,
    open_file,
    qualify_path,
    read_manifest,
)
from hexgrowth.workspace import get_target_task_count

_MANIFEST_SCHEMA = (
    "shard long, stem string, id_bytes long, n_documents long, n_tokens long"
)
_SUFFIXES = ("tokens", "offsets", "doc_ids")
_IDS_PER_BATCH = 2**20
_PIECES_PER_BATCH = 256
_PIECE_CACHE_SIZE = 600_000


def write_token_files(
    documents: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a folder that has no manifest yet.

    A null or empty text produces only ``end_id``. Every row is written: null document ids sort first, and rows
    with the same id are ordered by text hash. Other columns are ignored. Empty input produces no shards.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("the end id must be an unsigned 32-bit integer")
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)
    folder = qualify_path(spark, folder)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else 4
    )
    get_encoder = make_worker_encoder_getter(
        spark, definition, library_encoder, _PIECE_CACHE_SIZE
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "text")
        if (first_chunk := next(chunks, None)) is None:
            return
        stem = new_file_stem()
        n_documents = 0
        n_tokens = 0
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(create_file(f"{folder}/{stem}.{suffix}"))
                for suffix in _SUFFIXES
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for chunk in chain([first_chunk], chunks):
                token_ids, chunk_offsets = get_encoder().encode(chunk["text"])
                tokens_file.write(
                    np.insert(
                        token_ids.astype(f"<u{id_bytes}"), chunk_offsets[1:], end_id
                    )
                )
                offsets_file.write(
                    (n_tokens + chunk_offsets + np.arange(len(chunk_offsets)))[
                        1:
                    ].astype("<u8")
                )
                doc_ids_file.write(chunk["doc_id"].drop_null().to_numpy().astype("<i8"))
                n_documents += len(chunk)
                n_tokens += len(token_ids) + len(chunk)
        manifest_row = {
            "shard": TaskContext.get().partitionId(),
            "stem": stem,
            "id_bytes": id_bytes,
        }
        yield pa.RecordBatch.from_pylist(
            [manifest_row | {"n_documents": n_documents, "n_tokens": n_tokens}]
        )

    # Include the text hash in the range partitioning key so that null or duplicate ids do not skew the shards.
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    commit_manifest(sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA), folder)


def read_token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per shard, adding ``base``: the number of tokens in all preceding shards."""
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return read_manifest(spark, folder).withColumn(
        "base", cumulative_tokens - col("n_tokens")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    Token ids are packed as little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard_documents(
                    f"{folder}/{shard['stem']}", shard["id_bytes"], shard["base"]
                )

    shards = read_token_manifest(spark, folder).repartition(
        get_target_task_count(spark)
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shard_documents(
    stem: str, id_bytes: int, base_offset: int
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        tokens, offsets, doc_ids = (
            stack.enter_context(open_file(f"{stem}.{suffix}")) for suffix in _SUFFIXES
        )
        offsets = np.frombuffer(offsets.read_buffer(), "<u8").astype(np.int64)
        non_null_doc_ids = pa.array(np.frombuffer(doc_ids.read(), "<i8"))
        lengths = np.diff(offsets)
        doc_ids = pa.concat_arrays(
            [
                pa.nulls(len(lengths) - len(non_null_doc_ids), pa.int64()),
                non_null_doc_ids,
            ]
        )
        for start, end in size_bounded_ranges(lengths, _IDS_PER_BATCH):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            token_ids = np.frombuffer(
                tokens.read_buffer(batch_offsets[-1] * id_bytes),
                f"<u{id_bytes}",
                batch_offsets[-1],
            ).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": base_offset + offsets[start:end],
                    "n_tokens": lengths[start:end],
                    "ids": binary_array(token_ids, batch_offsets).cast(pa.binary()),
                }
            )


def library_encoder(definition: str) -> EncodePieces:
    """Build a piece encoder backed by the tokenizers library, using token byte lengths to map ids back to pieces."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    token_byte_lengths = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_byte_lengths[token_id] = len(token)
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        """Encode pieces, joining them where no token can span the boundary, since each call costs as much as a word."""
        data, offsets = flatten_bytes(pieces)
        is_text_boundary = ~safe_split_mask(data)[offsets]
        is_text_boundary[::_PIECES_PER_BATCH] = True
        texts = (
            binary_array(data, offsets[is_text_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        encoded = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return binary_array(
            token_ids,
            np.searchsorted(sizes_to_offsets(token_byte_lengths[token_ids]), offsets),
        )

    return encode_pieces
