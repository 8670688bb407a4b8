"""Test the language model's token counts, probability normalization and improvement on held-out text."""

from __future__ import annotations

import math
import pickle
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hexgrowth.llm.arrays import rechunk_batches
from hexgrowth.llm.language_model import Settings, score_documents, train_model
from hexgrowth.llm.maxent import (
    FANOUT,
    HashedModel,
    context_hashes,
    build_huffman_tree,
    sum_gradients_by_row,
)
from hexgrowth.llm.queries import model_scores
from hexgrowth.llm.rare_words import bundle_tokens, build_rare_token_batch
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SMALL_SETTINGS = Settings(common_words=40, rows_per_feature=1000, batch_tokens=256)


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def compute_expected_unigram_scores(
    train_texts: list[str | None], texts: dict
) -> dict[int, tuple]:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_doc = {
        doc_id: [counts[token] for token in tokenize(text)]
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts),
                rel=1e-10,
            ),
        )
        for doc_id, token_counts in counts_by_doc.items()
    }


@pytest.mark.parametrize("n_words", [2, 16, 17, 1000])
def test_probabilities_sum_to_one_with_random_weights(n_words):
    rng = np.random.default_rng(n_words)
    counts = 1 / np.arange(1, n_words + 1)
    model = HashedModel(
        build_huffman_tree(counts), rng.normal(size=(2, 50, FANOUT)).astype(np.float32)
    )
    gains = model.gains(np.arange(n_words), np.full((2, n_words), 12345, np.uint64))
    assert (np.exp(gains) * counts).sum() == pytest.approx(counts.sum(), rel=1e-5)


def test_contexts_do_not_cross_document_boundaries():
    hashes = np.arange(1, 13, dtype=np.uint64)
    offsets = np.array([0, 1, 3, 12])
    features = ((1,), (1, 2), (3, 1))
    per_doc_contexts = [
        context_hashes(doc_hashes, np.array([0, len(doc_hashes)]), features)
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    assert (
        context_hashes(hashes, offsets, features).tolist()
        == np.hstack(per_doc_contexts).tolist()
    )


@pytest.mark.parametrize(
    "n_choices, n_rows", [(0, 5), (200, 1), (200, 50), (200, 100_000)]
)
def test_sum_gradients_by_row_counts_each_gradient_once(n_choices, n_rows):
    rng = np.random.default_rng(n_rows)
    row_indices = rng.integers(n_rows, size=n_choices)
    gradients = rng.integers(9, size=(n_choices, FANOUT)).astype(np.float32)
    unique_rows, sums = sum_gradients_by_row(row_indices, gradients, n_rows)
    assert sorted(unique_rows) == sorted(set(row_indices))
    assert sums.tolist() == [
        gradients[row_indices == row].sum(axis=0).tolist() for row in unique_rows
    ]


def test_counts_are_exact_for_common_rare_and_unseen_words(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80, 400) for seed in range(10)),
    ]
    texts = [*train_texts, "never seen", generate_text(99, 300, 600)]
    model = train_model(
        with_conflicting_columns(
            make_documents_df(spark, train_texts, [None, 1, 1] * 9)
        ),
        SMALL_SETTINGS,
    )
    scores = collect_by_id(
        score_documents(make_documents_df(spark, texts), model),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    assert {
        doc_id: row[:3] for doc_id, row in scores.items()
    } == compute_expected_unigram_scores(train_texts, dict(enumerate(texts)))
    assert all(-math.inf < row[3] < 0 for row in scores.values())

    duplicates_df = with_conflicting_columns(
        make_documents_df(spark, [texts[-1]] * 4, [None, None, 7, 7])
    )
    assert [row.score for row in score_documents(duplicates_df, model).collect()] == [
        pytest.approx(scores[23][3])
    ] * 4


@pytest.mark.parametrize("distance", [1, 2])
def test_learns_word_order_from_bigrams_and_skip_grams(spark, distance):
    rng = random.Random(distance)

    def generate_sequence() -> list[int]:
        words = [rng.randrange(30) for _ in range(distance)]
        while len(words) < 200:
            words.append(
                (7 * words[-distance] + 1) % 30
                if rng.random() < 0.9
                else rng.randrange(30)
            )
        return words

    held_out = generate_sequence()
    sequences = [
        *(generate_sequence() for _ in range(1500)),
        held_out,
        rng.sample(held_out, len(held_out)),
    ]
    texts = [" ".join(map(str, words)) for words in sequences]
    model = train_model(make_documents_df(spark, texts[:-2]), SMALL_SETTINGS)
    scores = collect_by_id(
        score_documents(make_documents_df(spark, texts[-2:]), model),
        "base_score",
        "score",
    )
    (ordered_base_score, ordered_score), (shuffled_base_score, shuffled_score) = (
        scores[0],
        scores[1],
    )
    assert (
        shuffled_score < shuffled_base_score == pytest.approx(ordered_base_score)
        and ordered_score > ordered_base_score / 2
    )


@pytest.mark.parametrize("stem", ["name", "long" * 20])
def test_learns_rare_word_phrases(spark, stem):
    train_texts = [f"{stem}{n % 20} {stem}{n % 20 + 20}" for n in range(4000)]
    model = train_model(
        make_documents_df(spark, train_texts), replace(SMALL_SETTINGS, common_words=1)
    )
    mismatched_phrases = [f"{stem}{n} {stem}{(n + 1) % 20 + 20}" for n in range(20)]
    # Append two words so that the end token has the same context in every document.
    df = make_documents_df(
        spark, [f"{phrase} x y" for phrase in train_texts[:20] + mismatched_phrases]
    )
    scores = collect_by_id(score_documents(df, model), "base_score", "score")
    for n in range(20):
        assert (
            scores[n][0] == pytest.approx(scores[n + 20][0])
            and scores[n][1] > scores[n + 20][1] + 0.5
        )


@pytest.mark.parametrize("shard_tokens", [10, 400, 10_000])
def test_word_probabilities_sum_to_one_across_shards(spark, shard_tokens):
    rng = random.Random(shard_tokens)
    train_texts = [
        " ".join(f"w{rng.randrange(80)}" for _ in range(3)) for _ in range(400)
    ]
    # The feature's lookback distance exceeds every document's length, so all tokens have the same context.
    settings = replace(
        SMALL_SETTINGS, features=((9,),), common_words=5, shard_tokens=shard_tokens
    )
    model = train_model(make_documents_df(spark, train_texts), settings)
    texts = ["", "unseen", *{word for text in train_texts for word in text.split()}]
    scores = collect_by_id(
        score_documents(make_documents_df(spark, texts * 30), model),
        "base_score",
        "score",
    )
    end_score, *word_scores = (scores[doc_id][1] for doc_id in range(len(texts)))
    assert 10**end_score + sum(
        10 ** (score - end_score) for score in word_scores
    ) == pytest.approx(1, abs=1e-5)
    assert max(abs(score - base_score) for base_score, score in scores.values()) > 0.01
    assert all(
        score == pytest.approx(scores[doc_id % len(texts)])
        for doc_id, score in scores.items()
    )


def test_weight_row_count_scales_with_corpus_size(spark):
    n_rows_small, n_rows_large = (
        train_model(
            make_documents_df(spark, [generate_text(1, 10_000)] * n_docs)
        ).weights.shape[1]
        for n_docs in (110, 440)
    )
    assert n_rows_large == pytest.approx(2 * n_rows_small, rel=0.01)


def test_scores_are_unchanged_when_weights_exceed_broadcast_threshold(
    spark, monkeypatch
):
    df = make_documents_df(spark, [generate_text(seed, 80, 60) for seed in range(40)])
    expected = collect_by_id(
        score_documents(df, train_model(df, SMALL_SETTINGS)), "score"
    )
    monkeypatch.setattr("hexgrowth.llm.weights.BROADCAST_BYTES", 0)
    model = train_model(df, SMALL_SETTINGS)
    assert model.weights.files and not model.weights.blocks
    assert collect_by_id(score_documents(df, model), "score") == pytest.approx(expected)


def test_broadcast_serializes_each_weight_once(spark):
    weights = train_model(
        make_documents_df(spark, [generate_text(1, 80)]),
        replace(SMALL_SETTINGS, rows_per_feature=100_000),
    ).weights
    assert len(pickle.dumps(weights)) == pytest.approx(
        2 * math.prod(weights.shape), rel=0.01
    )


def test_arrow_batches_sent_to_workers_are_bounded_in_size(spark, monkeypatch):
    session = spark.newSession()
    documents_df = session.range(1200).selectExpr(
        "id AS doc_id", "repeat(repeat(string(id % 7), 999) || ' ', 10) AS text"
    )
    original_map_in_arrow = type(documents_df).mapInArrow

    def map_in_arrow_with_size_check(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return original_map_in_arrow(
            df.coalesce(1), lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(documents_df), "mapInArrow", map_in_arrow_with_size_check)
    scores_df = score_documents(
        documents_df, train_model(documents_df, replace(SMALL_SETTINGS, common_words=3))
    )
    assert collect_by_id(scores_df, "n_known") == dict.fromkeys(range(1200), 11)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_rechunking_is_independent_of_input_batch_size(batch_rows):
    texts = [*(letter * 900_000 for letter in "abcde"), "f" * 3_000_000, None, "g"]
    batches = pa.table({"text": texts}).to_batches(batch_rows)
    chunks = [
        chunk["text"].to_pylist()
        for chunk in rechunk_batches([batches[0][:0], *batches], "text")
    ]
    assert chunks == [texts[:2], texts[2:4], texts[4:5], texts[5:6], texts[6:]]


def test_bundle_tokens_groups_all_tokens_by_shard_within_size_limit():
    row_ids = np.arange(1000)
    shards = np.minimum(row_ids % 10, 2)
    words = pa.array([b"x" * (row_id % 5) for row_id in row_ids])
    tokens = build_rare_token_batch(
        shards, words, np.vstack([row_ids, row_ids + 1]), rows=row_ids
    )
    bundles = bundle_tokens([tokens[:300], tokens[300:]]).to_pylist()
    row_ids_per_bundle = [np.frombuffer(bundle["rows"], np.int64) for bundle in bundles]
    assert (
        sorted(np.concatenate(row_ids_per_bundle)) == list(row_ids)
        and len(bundles) <= 10
    )
    for bundle, bundle_row_ids in zip(bundles, row_ids_per_bundle):
        assert bundle["size"] == len(bundle_row_ids) <= 128 and set(
            shards[bundle_row_ids]
        ) == {bundle["shard"]}
        assert bundle["words"] == b"".join(words.take(bundle_row_ids).to_pylist())
        assert np.frombuffer(bundle["contexts"], np.uint32).tolist() == [
            row_id + n for row_id in bundle_row_ids for n in (0, 1)
        ]


def test_handles_empty_training_and_scoring_inputs(spark):
    model = train_model(make_documents_df(spark, []), SMALL_SETTINGS)
    assert score_documents(make_documents_df(spark, ["a b"]), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(make_documents_df(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_sample_data(
    spark, sample_folder, sample_texts
):
    train_texts = [
        text
        for doc_id, text in sample_texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    rows = model_scores(spark, sample_folder).collect()
    unigram_scores = {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in rows
    }
    assert unigram_scores == compute_expected_unigram_scores(train_texts, sample_texts)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert len(beats_baseline) == len(rows) - len(train_texts) and sum(
        beats_baseline
    ) > 0.9 * len(beats_baseline)
