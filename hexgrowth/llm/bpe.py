"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text yields the same pair. Each prefix of a word therefore has exactly one valid last token: of
the tokens that end there, the one compatible with the last token of the preceding prefix. An Aho-Corasick automaton
enumerates the tokens that are suffixes of each prefix, and the encoding is recovered by backtracking from the end
of the word. This takes time linear in the word length and needs no priority queue of merges.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import pre_tokenizers

from hexgrowth.llm.arrays import (
    binary_array,
    size_bounded_ranges,
    flatten_bytes,
    split_batches,
    list_array,
    sizes_to_offsets,
)
from hexgrowth.llm.frames import select_texts
from hexgrowth.llm.pieces import make_worker_encoder_getter, read_tokenizer

_PIECE_CACHE_SIZE = 250_000
_PAIR_CACHE_SIZE = 2**19
_IDS_PER_BATCH = 2**20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_TO_LATIN_1 = dict(enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 0x100))


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``ids``, without adding special tokens.

    ``ids`` is an integer array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    ``decode`` adds the ``text`` column of ``decode_documents`` in the same step, avoiding a second Python worker.

    Special tokens that appear literally in a text are encoded as their own ids. Null and empty texts produce no
    ids. Null and duplicate document ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)
    get_encoder = make_worker_encoder_getter(
        spark,
        definition,
        lambda tokenizer_json: PrefixEncoder(tokenizer_json).encode_pieces,
        _PIECE_CACHE_SIZE,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, offsets = get_encoder().encode(batch["text"])
            ids_column = (
                binary_array(ids, offsets).cast(pa.binary())
                if packed
                else list_array(ids.astype("i4"), offsets)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_column})

    texts = select_texts(documents)
    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}"
    if not decode:
        return texts.mapInArrow(encode_batches, schema)
    decode_batches = _make_decoder(spark, definition)
    return texts.mapInArrow(
        lambda batches: decode_batches(encode_batches(batches)),
        f"{schema}, text string",
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's packed or unpacked ``ids`` into a ``text`` column, replacing any existing one.

    Special tokens are kept in the output, and invalid UTF-8 is replaced with U+FFFD. Null and out-of-vocabulary
    ids decode to the empty string.
    """
    df = encoded.drop("text")
    decode_batches = _make_decoder(encoded.sparkSession, read_tokenizer(tokenizer_path))
    return df.mapInArrow(
        decode_batches, StructType([*df.schema, StructField("text", StringType())])
    )


class PrefixEncoder:
    """Encodes text pieces using the BPE merges of a tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_at_special = re.compile(f"({special_pattern or '(?!)'})").split
        # Letter classes vary by Unicode version, so use the tokenizers library's own pre-tokenizer to split words.
        self._split_words = pre_tokenizers.ByteLevel(
            add_prefix_space=False
        ).pre_tokenize_str
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_by: dict[int, tuple[int, int, int]] = {
            vocab[token]: (-1, -1, -1) for token in vocab if len(token) == 1
        }
        for rank, merge in enumerate(config["model"]["merges"]):
            left_token, right_token = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left_id = vocab[left_token]
            right_id = vocab[right_token]
            # Skip unreachable merges, where an earlier merge always consumes part of the pair.
            if (
                left_id in self._made_by
                and right_id in self._made_by
                and self._stay_apart(left_id, right_id)
            ):
                self._ranks[left_id, right_id] = rank
                self._made_by[vocab[left_token + right_token]] = (
                    rank,
                    left_id,
                    right_id,
                )
        self._may_follow: dict[int, dict[int, bool]] = {
            token_id: {} for token_id in self._made_by
        }
        self._pairs_tested = 0
        self._suffixes = ahocorasick.Automaton()
        for token, token_id in vocab.items():
            if token_id in self._made_by:
                self._suffixes.add_word(
                    token.translate(_TO_LATIN_1),
                    (token_id, len(token), self._may_follow[token_id]),
                )
        self._suffixes.make_automaton()

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        if self._pairs_tested > _PAIR_CACHE_SIZE:
            self._pairs_tested = 0
            for pair_cache in self._may_follow.values():
                pair_cache.clear()
        encoded = map(
            self._encode_piece,
            pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False),
        )
        return pa.array(
            [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.large_binary()
        )

    def _encode_piece(self, piece: str) -> list[int]:
        if piece.removeprefix(" ").isalpha():
            return self._encode_word(piece)
        ids = []
        for part in self._split_at_special(piece):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for _, (start, end) in self._split_words(part):
                    ids += self._encode_word(part[start:end])
        return ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode a single word.

        ``last_token[i]`` is the last token of the prefix ending at byte ``i``, and ``backpointers[i]`` is the index
        of the byte before that token.
        """
        word = word.encode().decode("latin-1")
        last_token = [None] * len(word)
        backpointers = [-1] * len(word)
        for end, (token_id, length, pair_cache) in self._suffixes.iter(word):
            if last_token[end] is not None:
                continue
            if length <= end:
                previous_id = last_token[end - length]
                if (is_compatible := pair_cache.get(previous_id)) is None:
                    is_compatible = pair_cache[previous_id] = self._stay_apart(
                        previous_id, token_id
                    )
                    self._pairs_tested += 1
                if not is_compatible:
                    continue
            last_token[end], backpointers[end] = token_id, end - length
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token[end])
            end = backpointers[end]
        return ids[::-1]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes both tokens' merges in reverse order, checking that no merge across their boundary would apply first.
        """
        rank_limit = math.inf
        while self._ranks.get((left_id, right_id), math.inf) >= rank_limit:
            (left_rank, _, left_suffix_id), (right_rank, right_prefix_id, _) = (
                self._made_by[left_id],
                self._made_by[right_id],
            )
            if left_rank > right_rank:
                left_id, rank_limit = left_suffix_id, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the boundary merge wins a tie with the right token's.
                right_id = right_prefix_id
                rank_limit = right_rank + 1
            else:
                return True
        return False


def _make_decoder(spark: SparkSession, definition: str) -> Callable:
    broadcast_tokens = spark.sparkContext.broadcast(
        _token_bytes(json.loads(definition))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = broadcast_tokens.value
        for batch in batches:
            ids, offsets = _flatten_ids(batch["ids"])
            for start, end in size_bounded_ranges(np.diff(offsets), _IDS_PER_BATCH):
                data, byte_offsets = flatten_bytes(
                    tokens.take(
                        np.minimum(ids[offsets[start] : offsets[end]], len(tokens) - 1)
                    )
                )
                raw_texts = binary_array(
                    data, byte_offsets[offsets[start : end + 1] - offsets[start]]
                ).to_pylist()
                texts = pa.array(
                    [text.decode("utf-8", "replace") for text in raw_texts], pa.string()
                )
                yield batch.slice(start, end - start).append_column("text", texts)

    return decode_batches


def _token_bytes(definition: dict) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for out-of-vocabulary ids."""
    tokens = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    for token, token_id in definition["model"]["vocab"].items():
        if token_id not in tokens:
            tokens[token_id] = token.translate(_TO_LATIN_1).encode("latin-1")
    return pa.array(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
        pa.large_binary(),
    )


def _flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        ids = column.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        return ids, sizes_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
    data, offsets = flatten_bytes(column)
    if (offsets % 4).any():
        raise ValueError("packed ids must be four bytes each")
    return data.view("<u4"), offsets // 4
