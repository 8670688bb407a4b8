"""Train a hashed maximum-entropy language model on a corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Training token counts are exact,
and every training word has its own path through the model's class tree. The most frequent words are predicted
directly. For any other word, the model predicts the rare-word class, then the word's shard, then the word within
that shard (see ``rare_words``). With zero weights, the model reduces to the smoothed unigram model.

The weights for common words and shards are trained by iterative parameter mixing (McDonald, Hall and Mann, 2010):
each task takes gradient steps on its own documents from the same initial weights, and Spark averages the results.
The weight table grows with the corpus, so it is collected and broadcast only while it is small. Otherwise, only the
common words and per-shard totals are collected and broadcast.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from hexgrowth.llm.arrays import (
    Words,
    hash_words,
    split_batches,
    rechunk_batches,
    group_by_min_size,
    split_words,
)
from hexgrowth.llm.frames import select_texts, with_small_batches
from hexgrowth.llm.maxent import (
    SMOOTHING,
    ClassTree,
    HashedModel,
    context_hashes,
    build_balanced_tree,
    build_huffman_tree,
    iter_minibatches,
    attach_subtree,
)
from hexgrowth.llm.rare_words import (
    BUNDLE_SCHEMA,
    bundle_tokens,
    build_rare_token_batch,
    score_rare_words,
    train_shards,
)
from hexgrowth.llm.weights import (
    BLOCK_SCHEMA,
    Weights,
    serialize_blocks,
    average_weights,
    init_zero_weights,
)
from hexgrowth.workspace import materialize, materialize_with_metrics

# Words are never empty, so this cannot collide with a real word.
_END_TOKEN = b""
_MAX_UNHASHED_WORD_LENGTH = 64
_COUNT_BATCH_SIZE = 2**20
_BUNDLE_BATCH_SIZE = 2**17
_SCORE_BATCH_SIZE = 2**14
_MIN_HASH_ROWS = 2**15
_HASH_ROWS_PER_SQRT_TOKENS = 32


@dataclass(frozen=True)
class Settings:
    """Language model hyperparameters.

    Each feature lists the distances of the preceding words it combines. The defaults are a bigram, a trigram and a
    skip-gram. Documents are split into ``mixing_steps`` subsets, so training reads every token once per epoch.
    The top ``common_words`` words are broadcast; the rest are stored in shards of about ``shard_tokens`` training
    tokens each. By default, ``rows_per_feature`` scales with the square root of the training token count.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    common_words: int = 2**17
    rows_per_feature: int | None = None
    mixing_steps: int = 2
    epochs: int = 1
    batch_tokens: int = 4096
    learning_rate: float = 0.2
    shard_tokens: int = 2**15


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Each training word is in either ``common`` (``word``, ``count``) or a row of ``shards``.

    The outcomes of ``classes`` are the common words, the rare-word class, and the shards within that class.
    ``shard_outcomes`` maps each shard to its outcome; empty shards map to the rare-word class itself.
    """

    settings: Settings
    shards: DataFrame
    n_tokens: int
    n_distinct: int
    common: pa.Table
    shard_outcomes: np.ndarray
    classes: ClassTree
    weights: Weights


@with_small_batches
def train_model(documents: DataFrame, settings: Settings = Settings()) -> LanguageModel:
    """Train on every token of every row. Null text is treated as empty, and empty input gives an empty vocabulary."""
    texts = select_texts(documents)
    counts = texts.select("text").mapInArrow(_count_tokens, "word binary, count long")
    counts, metrics = materialize_with_metrics(
        counts.groupBy("word").agg(F.sum("count").alias("count")), n=F.sum("count")
    )
    n_tokens = metrics["n"] or 0
    n_distinct = metrics["rows"]
    common = _most_frequent_words(counts, settings.common_words)
    common_counts = common["count"].to_numpy()
    n_rare = n_tokens - common_counts.sum()
    n_shards = max(1, math.ceil(n_rare / settings.shard_tokens))
    shards = _train_rare_word_shards(
        texts if n_rare else texts.limit(0), common, n_shards, settings
    )
    nonempty_shards = shards.select("shard", "mass").toArrow().sort_by("shard")
    shard_outcomes = np.full(n_shards, len(common))
    shard_outcomes[nonempty_shards["shard"].to_numpy()] += 1 + np.arange(
        len(nonempty_shards)
    )
    smoothed_counts = common_counts + SMOOTHING
    classes = build_huffman_tree(
        np.append(
            smoothed_counts, _total_mass(n_tokens, n_distinct) - smoothed_counts.sum()
        )
    )
    classes = attach_subtree(
        classes, build_balanced_tree(nonempty_shards["mass"].to_numpy())
    )
    n_rows = settings.rows_per_feature or max(
        _MIN_HASH_ROWS, _HASH_ROWS_PER_SQRT_TOKENS * math.isqrt(n_tokens)
    )
    weights = init_zero_weights(len(settings.features), n_rows)
    model = LanguageModel(
        settings, shards, n_tokens, n_distinct, common, shard_outcomes, classes, weights
    )
    for step in range(settings.epochs * settings.mixing_steps if n_tokens else 0):
        subset_df = texts.where(
            pmod(xxhash64("doc_id"), settings.mixing_steps)
            == step % settings.mixing_steps
        )
        model = replace(
            model, weights=_run_mixing_step(model, subset_df.select("text"))
        )
    return model


@with_small_batches
def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` and ``score`` are log10 probabilities of the whole text under the smoothed unigram model and the
    full model, respectively. Known tokens are those seen in training. Common words are scored map-side, and only
    rare words are shuffled to their shards. An out-of-vocabulary word gets a fixed fraction of the rare-word
    class's probability in its context.

    Null or empty text is scored as just the end token. Rows with null or duplicate IDs are scored independently.
    Other columns are ignored, and empty input produces empty output.
    """
    model_bc = _broadcast_model(model)
    settings = model.settings

    def score_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        common, shard_outcomes, classes, weights = model_bc.value
        scorer = HashedModel(ClassTree(*classes), weights.load(), copy=False)
        batch_size = _SCORE_BATCH_SIZE
        lifts = np.append(np.log10(1 + common["count"].to_numpy() / SMOOTHING), 0)
        for batch, tokens, outcomes, contexts, shards in _iter_examples(
            batches, common, len(shard_outcomes), settings
        ):
            gains = scorer.batched_gains(outcomes, contexts, batch_size)
            starts = tokens.offsets[:-1]
            rare_indices = np.flatnonzero(outcomes == len(common))
            words = tokens.vocabulary.take(tokens.ids[rare_indices])
            contexts = contexts.take(rare_indices, axis=1)
            shard_gains = (
                scorer.batched_gains(shard_outcomes[shards], contexts, batch_size)
                - gains[rare_indices]
            )
            row_ids = batch["row"].to_numpy()
            n_rare = np.diff(np.searchsorted(rare_indices, tokens.offsets))
            rare_batch = build_rare_token_batch(
                shards,
                words,
                contexts,
                rows=row_ids.repeat(n_rare),
                gains=shard_gains.astype(np.float32),
            )
            doc_totals = {
                "doc_id": batch["doc_id"],
                "row": row_ids,
                "n_tokens": np.diff(tokens.offsets),
                "n_rare": n_rare,
                "lift": np.add.reduceat(lifts[outcomes], starts),
                "gain": np.add.reduceat(gains, starts) / math.log(10),
            }
            # take() forces a copy. Zero-copy slices would keep all of the batch's text in memory.
            yield pa.record_batch(doc_totals).take(np.arange(len(row_ids))), rare_batch

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield two row types in a single pass: per-document totals (null ``shard``) and rare-token bundles."""
        for group in group_by_min_size(
            score_chunks(batches), _BUNDLE_BATCH_SIZE, lambda pair: sum(map(len, pair))
        ):
            totals_batches, rare_batches = zip(*group)
            tables = [
                pa.Table.from_batches(totals_batches),
                bundle_tokens(rare_batches),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    schema = (
        "doc_id long, row long, n_tokens long, n_rare long, lift double, gain double"
    )
    texts = select_texts(documents).withColumn("row", monotonically_increasing_id())
    scored_df = materialize(
        texts.mapInArrow(
            score_batches, f"{schema}, {BUNDLE_SCHEMA}, rows binary, gains binary"
        )
    )
    model_bc.destroy()
    bundles_df = scored_df.where("shard IS NOT NULL").select(
        scored_df.columns[scored_df.columns.index("shard") :]
    )
    rare_scores_df = score_rare_words(
        bundles_df, model.shards, 2 * settings.shard_tokens, settings.batch_tokens
    )
    # Every token starts from the out-of-vocabulary log probability, and its count adds a lift on top of that.
    oov_log_prob = math.log10(SMOOTHING / _total_mass(model.n_tokens, model.n_distinct))
    base_score = (
        col("n_tokens") * oov_log_prob + col("lift") + coalesce("rare_lift", lit(0.0))
    )
    return (
        scored_df.where("shard IS NULL")
        .join(rare_scores_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            expr("n_tokens - n_rare + coalesce(n_found, 0) AS n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain") + coalesce("rare_gain", lit(0.0))).alias("score"),
        )
    )


def _total_mass(n_tokens: int, n_distinct: int) -> float:
    """Return the total smoothed count of all training tokens, plus one entry for out-of-vocabulary words."""
    return n_tokens + SMOOTHING * (n_distinct + 1)


def _most_frequent_words(counts: DataFrame, n_words: int) -> pa.Table:
    """Return the top ``n_words`` words by count.

    A log2 histogram filters out the long tail first, so that tasks do not each send a full top-N list.
    """
    min_count, n_candidates = 1, 0
    for exponent, bucket_size in sorted(
        counts.groupBy(length(F.bin("count")) - 1).count().collect(), reverse=True
    ):
        if n_candidates < n_words:
            min_count = 2**exponent
            n_candidates = n_candidates + bucket_size
    return (
        counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(n_words)
        .toArrow()
    )


def _tokenize(texts: pa.Array) -> Words:
    ids, vocabulary, offsets = split_words(texts)
    vocabulary_with_end = pa.concat_arrays(
        [_hash_long_words(vocabulary), pa.array([_END_TOKEN], vocabulary.type)]
    )
    return Words(
        np.insert(ids, offsets[1:], len(vocabulary)),
        vocabulary_with_end,
        offsets + np.arange(len(offsets)),
    )


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace each long word with a space followed by its SHA-256 digest.

    The space prevents collisions with real words, and the bounded length lets any word be stored as a common word.
    """
    is_long = pc.greater(pc.binary_length(words), _MAX_UNHASHED_WORD_LENGTH)
    digests = [
        b" " + hashlib.sha256(word).digest()
        for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            totals.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer = []
    for batch in split_batches(batches, "text"):
        tokens = _tokenize(batch["text"])
        buffer.append(
            pa.table(
                {
                    "word": tokens.vocabulary.cast(pa.binary()),
                    "count": np.bincount(tokens.ids),
                }
            )
        )
        if sum(map(len, buffer)) > _COUNT_BATCH_SIZE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _iter_examples(
    batches: Iterator[pa.RecordBatch],
    common: pa.Table,
    n_shards: int,
    settings: Settings,
) -> Iterator[tuple]:
    """Yield each text batch with its tokens, their outcomes and context hashes, and the shards of its rare tokens.

    A rare word's outcome here is the rare-word class, whose index comes right after the common words.
    """
    common_words = common["word"].cast(pa.large_binary()).combine_chunks()
    common_hashes, common_ids = np.unique(hash_words(common_words), return_index=True)
    hash_index = pd.Index(common_hashes)
    for batch in rechunk_batches(batches, "text"):
        tokens = _tokenize(batch["text"])
        hashes = hash_words(tokens.vocabulary)
        match_indices = hash_index.get_indexer(hashes)
        candidate_ids = pa.array(common_ids).take(
            pa.array(match_indices, mask=match_indices < 0)
        )
        is_common = pc.equal(
            common_words.take(candidate_ids), tokens.vocabulary
        ).fill_null(False)
        outcomes = (
            pc.if_else(is_common, candidate_ids, len(common))
            .to_numpy()
            .take(tokens.ids)
        )
        contexts = context_hashes(
            hashes.take(tokens.ids), tokens.offsets, settings.features
        )
        yield batch, tokens, outcomes, contexts, hashes[
            tokens.ids[outcomes == len(common)]
        ] % n_shards


def _train_rare_word_shards(
    texts: DataFrame, common: pa.Table, n_shards: int, settings: Settings
) -> DataFrame:
    common_bc = texts.sparkSession.sparkContext.broadcast(common)

    def extract_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tokens, outcomes, contexts, shards in _iter_examples(
            batches, common_bc.value, n_shards, settings
        ):
            rare_indices = np.flatnonzero(outcomes == len(common_bc.value))
            yield build_rare_token_batch(
                shards,
                tokens.vocabulary.take(tokens.ids[rare_indices]),
                contexts.take(rare_indices, axis=1),
            )

    def bundle_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in group_by_min_size(
            extract_rare_tokens(batches), _BUNDLE_BATCH_SIZE
        ):
            yield from bundle_tokens(group).to_batches()

    bundles_df = texts.select("text").mapInArrow(bundle_rare_tokens, BUNDLE_SCHEMA)
    shards = train_shards(
        bundles_df, settings.epochs, settings.batch_tokens, settings.learning_rate
    )
    common_bc.destroy()
    return shards


def _broadcast_model(model: LanguageModel):
    payload = model.common, model.shard_outcomes, tuple(model.classes), model.weights
    return model.shards.sparkSession.sparkContext.broadcast(payload)


def _run_mixing_step(model: LanguageModel, texts: DataFrame) -> Weights:
    """Train a replica of the weights on each partition and return the average of the replicas."""
    model_bc = _broadcast_model(model)
    settings = model.settings

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, shard_outcomes, classes, weights = model_bc.value
        replica = HashedModel(ClassTree(*classes), weights.load(), copy=False)
        n_tokens = 0
        for _, _, outcomes, contexts, shards in _iter_examples(
            batches, common, len(shard_outcomes), settings
        ):
            outcomes = outcomes.copy()
            outcomes[outcomes == len(common)] = shard_outcomes[shards]
            for minibatch in iter_minibatches(
                outcomes, contexts, settings.batch_tokens
            ):
                replica.learn(*minibatch, settings.learning_rate)
            n_tokens += len(outcomes)
        if n_tokens:
            yield from serialize_blocks(replica.weights, n_tokens)

    # Each task emits a full replica, so use fewer partitions as the weight table grows, unless that would idle cores.
    n_partitions = texts.rdd.getNumPartitions()
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_replicas = max(
        1,
        min(
            n_partitions,
            max(n_cores, n_partitions * _MIN_HASH_ROWS // model.weights.shape[1]),
        ),
    )
    weights = average_weights(
        model.weights,
        texts.coalesce(n_replicas).mapInArrow(train_partition, BLOCK_SCHEMA),
        n_replicas,
    )
    model_bc.destroy()
    return weights
