"""Vectorized helpers for processing the text columns of Arrow batches as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and delimiter bytes to 0.
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC_OR_NOT_ASCII = bytes(
    byte > 127 or chr(byte).isalnum() for byte in range(256)
)

_CHUNK_BYTES = 2**21


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, word_byte_table: bytes = NOT_WHITE_SPACE) -> Words:
    """Split each text into runs of word bytes, lowercasing ASCII letters. Null texts produce no words."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    # Append a space to each text so that word starts and ends strictly alternate.
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    )
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(data.tobytes().translate(word_byte_table), bool),
            prepend=False,
        )
    )
    words_and_delimiters = binary_array(data, np.append(boundaries, len(data)))
    words = words_and_delimiters.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    return Words(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(boundaries, offsets) // 2,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Unlike dictionary ids, hashes are stable across batches."""
    digests = b"".join(
        map(xxhash.xxh3_64_digest, words.to_numpy(zero_copy_only=False).tolist())
    )
    return np.frombuffer(digests, ">u8").astype(np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        yield from _split_batch(batch, column, max_bytes)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Like ``split_batches``, but fill chunks across batches, so chunk boundaries depend only on the rows."""
    remainder = []
    for batch in batches:
        for combined in (
            pa.Table.from_batches([*remainder, batch]).combine_chunks().to_batches()
        ):
            chunks = _split_batch(combined, column, _CHUNK_BYTES)
            yield from chunks[:-1]
            remainder = chunks[-1:]
    yield from split_batches(remainder, column)


def _split_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> list[pa.RecordBatch]:
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    return [
        batch.slice(start, end - start)
        for start, end in size_bounded_ranges(sizes, max_bytes)
    ]


def group_by_min_size(
    items: Iterable, min_size: int, size_fn: Callable[..., int] = len
) -> Iterator[list]:
    """Yield groups of consecutive items with a total size of at least ``min_size``. The last group may be smaller."""
    group, size = [], 0
    for item in items:
        group.append(item)
        size += size_fn(item)
        if size >= min_size:
            yield group
            group, size = [], 0
    if group:
        yield group


def size_bounded_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of at most ``max_size``. An oversized item gets its own range."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
