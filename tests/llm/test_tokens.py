"""Tests for BPE encoding and token files, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import json
import random
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hexgrowth.llm.bpe import PrefixEncoder, decode_documents, encode_documents
from hexgrowth.llm.pieces import PieceEncoder, read_tokenizer
from hexgrowth.llm.queries import stored_tokens, token_round_trip
from hexgrowth.llm.token_files import (
    library_encoder,
    read_token_files,
    read_token_manifest,
    write_token_files,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    collect_sorted,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r'sa1.é  　\u0085 \x1f", "  ", "'ll", "<|endoftext|>", "aaaa", "===="]
)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module",
    params=[
        lambda definition: PrefixEncoder(definition).encode_pieces,
        library_encoder,
    ],
)
def encoder(request) -> PieceEncoder:
    return PieceEncoder(request.param(read_tokenizer()), capacity=100)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(tokens) < 14:
        if "".join(pair := rng.choices(tokens[:7], k=2)) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    model = {
        "type": "BPE",
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    definition = json.dumps({"added_tokens": [], "model": model})
    words = ["".join(letters) for letters in product("ab", repeat=9)]
    reference_tokenizer = Tokenizer.from_str(definition)
    encoded = PrefixEncoder(definition).encode_pieces(pa.array(words))
    assert encoded.to_pylist() == [
        packed(reference_tokenizer.encode(word).ids) for word in words
    ]


def test_encode_decode_round_trip_preserves_edge_case_rows(spark, ids_of):
    doc_ids = [None, None, 1, 1, *range(2, len(EDGE_CASE_TEXTS))]
    texts = [*EDGE_CASE_TEXTS, "same", "same"]
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    )
    expected = [
        (doc_id, ids_of(text), text or "") for doc_id, text in zip(doc_ids, texts)
    ]
    assert collect_sorted(decode_documents(encoded_df)) == collect_sorted(expected)
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), packed=True)
        ).collect()
        == []
    )


def test_decoding_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(2)
    sequences = [
        [
            rng.choice([rng.randrange(300), rng.randrange(50_300), 50_256])
            for _ in range(n)
        ]
        for n in range(60)
    ]
    df = spark.createDataFrame(
        [*enumerate(sequences), (-1, None), (-2, [None, -5, 64])],
        "doc_id long, ids array<int>",
    )
    expected = {
        doc_id: tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(sequences)
    }
    assert collect_by_id(
        decode_documents(df.withColumn("text", df.doc_id)), "text"
    ) == expected | {-1: "", -2: "a"}


def test_rejects_unsupported_tokenizer(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_tokenizer(f"{tmp_path}/other.json")


@pytest.mark.parametrize(("end_id", "width"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_are_readable_with_numpy_memmap(
    spark, tmp_path, ids_of, end_id, width
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    output_dir = f"{tmp_path}/with space"
    doc_ids = [None, *range(-5, len(EDGE_CASE_TEXTS) - 6)]
    write_token_files(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_TEXTS[::-1], doc_ids[::-1])
        ),
        output_dir,
        end_id,
    )
    # Simulate a partial file left by a failed task attempt.
    Path(output_dir, "shard-00000-stray.tokens").write_bytes(b"half")
    sequences = [[*ids_of(text), end_id] for text in EDGE_CASE_TEXTS]
    offsets = [0, *accumulate(map(len, sequences))]
    shards = sorted(read_token_manifest(spark, output_dir).collect())
    assert len(shards) > 1
    assert [
        n
        for shard in shards
        for n in np.memmap(f"{output_dir}/{shard.stem}.tokens", width)
    ] == sum(sequences, [])
    assert [
        s.base + n
        for s in shards
        for n in np.memmap(f"{output_dir}/{s.stem}.offsets", "<u8")[1:]
    ] == offsets[1:]
    expected = zip(doc_ids, offsets, map(len, sequences), map(packed, sequences))
    assert collect_sorted(read_token_files(spark, output_dir)) == collect_sorted(
        expected
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(make_documents_df(spark, ["again"]), output_dir, end_id)


def test_token_files_handle_duplicate_rows_and_empty_input(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, ["a", "a", "b"], [1, 1, 0]), f"{tmp_path}/repeats", 2
    )
    stored_rows = collect_sorted(read_token_files(spark, f"{tmp_path}/repeats"))
    assert [row[:3] for row in stored_rows] == [(0, 0, 2), (1, 2, 2), (1, 4, 2)]
    write_token_files(make_documents_df(spark, []), f"{tmp_path}/none", 2)
    assert read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_duplicate_and_null_doc_ids_do_not_skew_shards(spark, tmp_path, ids_of):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [f"text {n}" for n in range(600)]
    doc_ids = [*[None] * 200, *[7] * 200, *range(200)]
    write_token_files(make_documents_df(spark, texts, doc_ids), str(tmp_path), 2)
    assert (
        max(
            shard.n_documents
            for shard in read_token_manifest(spark, str(tmp_path)).collect()
        )
        < 120
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == doc_ids[:200] + sorted(doc_ids[200:])
    expected = [
        (doc_id, packed([*ids_of(text), 2])) for doc_id, text in zip(doc_ids, texts)
    ]
    assert collect_sorted(
        (row.doc_id, row.ids) for row in stored_rows
    ) == collect_sorted(expected)


def test_token_queries_match_reference_on_sample_data(
    spark, sample_folder, sample_texts, ids_of
):
    token_ids = {doc_id: ids_of(text) for doc_id, text in sorted(sample_texts.items())}
    assert collect_by_id(
        token_round_trip(spark, sample_folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == {
        doc_id: (
            len(token_ids[doc_id]),
            hashlib.sha256(packed(token_ids[doc_id])).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_texts.items()
    }
    offsets = accumulate(
        (len(sequence) + 1 for sequence in token_ids.values()), initial=0
    )
    assert collect_by_id(
        stored_tokens(spark, sample_folder), "start", "n_tokens", "ids_crc32"
    ) == {
        doc_id: (
            start,
            len(token_ids[doc_id]) + 1,
            zlib.crc32(packed([*token_ids[doc_id], 2])),
        )
        for doc_id, start in zip(token_ids, offsets)
    }
