"""Byte-level tokenization of text columns, with caching so that each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from hexgrowth.llm.arrays import WHITE_SPACE, binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Maps a binary column of UTF-8 pieces to their token ids, packed as little-endian unsigned 32-bit integers.
EncodePieces = Callable[[pa.Array], pa.Array]

_PUNCTUATION = ".,"
_MAX_CACHED_PIECE_LENGTH = 32


def read_tokenizer(path: str | None = None) -> str:
    """Return the JSON text of a tokenizer file, by default ``DEFAULT_TOKENIZER`` in the ``TOKENIZER_DIR`` directory.

    Raises ``ValueError`` unless it is a plain byte-level BPE, whose tokens never span a word and the next whitespace.
    """
    tokenizer_json = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        model.get("type", "BPE") != "BPE",
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        ),
        *(
            char.isspace() or char in _PUNCTUATION
            for token in added_tokens
            for char in token["content"]
        ),
    ]
    if any(unsupported_features):
        raise ValueError("only a plain byte-level BPE tokenizer is supported")
    return tokenizer_json


class PieceEncoder:
    """Splits texts at word boundaries and caches the token ids of about ``capacity`` pieces, at 150 bytes each."""

    def __init__(self, encode_pieces: EncodePieces, capacity: int):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        data, offsets = flatten_bytes(texts)
        is_boundary = safe_split_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        packed_ids, byte_offsets = flatten_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed_ids.view("<u4"),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _packed_ids(self, unique_pieces: pa.Array) -> pa.Array:
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(list(map(self._known.get, pieces)), pa.large_binary())
        is_cache_miss = packed_ids.is_null()
        packed_ids = pc.replace_with_mask(
            packed_ids,
            is_cache_miss,
            self._encode_pieces(unique_pieces.filter(is_cache_miss)),
        )
        cacheable_indices = np.flatnonzero(
            pc.and_(
                is_cache_miss,
                pc.less_equal(
                    pc.binary_length(unique_pieces), _MAX_CACHED_PIECE_LENGTH
                ),
            )
        )
        self._known.update(
            zip(
                pieces[cacheable_indices],
                packed_ids.take(cacheable_indices).to_numpy(zero_copy_only=False),
            )
        )
        return packed_ids


def make_worker_encoder_getter(
    spark: SparkSession,
    tokenizer_json: str,
    build_encode_fn: Callable[[str], EncodePieces],
    capacity: int,
):
    """Return a function that tasks call to get a ``PieceEncoder``, built lazily once per Python worker.

    Workers reuse broadcast values across tasks, so the encoder and its cache are stored in the broadcast value.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def get_encoder() -> PieceEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = PieceEncoder(
                build_encode_fn(broadcast_state.value["definition"]), capacity
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets that no token spans.

    An offset is safe where ASCII whitespace follows definite non-whitespace, or punctuation follows an ASCII letter.
    """
    is_whitespace_suffix = np.zeros((256, 256), bool)
    is_whitespace_suffix[:, list(WHITE_SPACE)] = True
    # Non-ASCII Unicode whitespace is recognised by its last two UTF-8 bytes.
    for code_point in (
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ):
        is_whitespace_suffix[tuple(chr(code_point).encode()[-2:])] = True
    space_offsets = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = ~is_whitespace_suffix[
        data.take(space_offsets - 2, mode="clip"),
        data.take(space_offsets - 1, mode="clip"),
    ]
    punctuation_offsets = np.concatenate(
        [np.flatnonzero(data == ord(char)) for char in _PUNCTUATION]
    )
    previous_lowercase = data.take(punctuation_offsets - 1, mode="clip") | 0x20
    is_boundary[punctuation_offsets] = (previous_lowercase >= ord("a")) & (
        previous_lowercase <= ord("z")
    )
    return is_boundary
