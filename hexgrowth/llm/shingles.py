"""Conversion of documents to sets of word shingles, each represented by a single 64-bit hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from hexgrowth.llm.arrays import (
    hash_words,
    split_batches,
    list_array,
    sizes_to_offsets,
    mix64,
    split_words,
)

_SHINGLE_SET_SCHEMA = "n_shingles long, fingerprint binary, shingles array<long>"


def shingle_sets(
    texts: DataFrame, width: int, sketch_size: int | None = None
) -> DataFrame:
    """Replace ``text`` with the size of its shingle set, the set's 128-bit ``fingerprint`` and the sorted ``shingles``.

    If ``sketch_size`` is given, ``shingles`` holds only that many of the smallest hashes (the bottom-k sketch).
    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sets = _sorted_shingle_sets(batch["text"], width)
            sketches = [hashes[:sketch_size] for hashes in sets]
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "text"}
                | {
                    "n_shingles": [len(hashes) for hashes in sets],
                    "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "shingles": list_array(
                        np.concatenate(sketches),
                        sizes_to_offsets([len(hashes) for hashes in sketches]),
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {_SHINGLE_SET_SCHEMA}",
    )


def _sorted_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that one shorter than the shingle width still produces a full shingle.
    padded = np.insert(
        hash_words(words.vocabulary)[words.ids], np.repeat(words.offsets[1:], width), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _deduplicate_sorted(np.sort(hashes[start:end].view(np.int64)))
        for start, end in zip(starts, ends)
    ]


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    is_first_occurrence = np.ones(len(sorted_values), bool)
    is_first_occurrence[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first_occurrence]
