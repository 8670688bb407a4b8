"""Sharded language model for rare words that fall outside the broadcast vocabulary.

Rare words are hash-partitioned into shards, and the shard count grows with the corpus. One task receives all of a
shard's training tokens, assigns each word a path in a class hierarchy, and trains weights for those classes. Each
shard's words, counts and weights are stored as one table row, and tokens are shuffled to it for scoring. Tokens
are packed into bundles so that Spark does not have to buffer and sort one row per token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from hexgrowth.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
)
from hexgrowth.llm.frames import materialise_lookup_table
from hexgrowth.llm.maxent import (
    FANOUT,
    SMOOTHING,
    HashedModel,
    build_balanced_tree,
    iter_minibatches,
)
from hexgrowth.workspace import materialize

BUNDLE_SCHEMA = "shard int, size int, words binary, lengths binary, contexts binary"

_TOKENS_PER_BUNDLE = 128
_TOKENS_PER_ROW = 8
_MIN_HASH_ROWS = 256


def build_rare_token_batch(
    shards: np.ndarray,
    words: pa.Array,
    contexts: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per token for ``bundle_tokens``. 32 bits of a context hash suffice to index a shard's weights."""
    lengths = pc.binary_length(words).to_numpy().astype(np.uint32)
    columns = {"shard": shards.astype(np.int32), "words": words}
    for name, values in {
        "lengths": lengths,
        "contexts": contexts.T.astype(np.uint32),
        **extra_columns,
    }.items():
        binary_type = pa.binary(values.itemsize * math.prod(values.shape[1:]))
        columns[name] = pa.Array.from_buffers(
            binary_type, len(values), [None, pa.py_buffer(values.ravel())]
        )
    return pa.record_batch(columns)


def bundle_tokens(token_batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Build ``BUNDLE_SCHEMA`` rows, plus any extra columns, each concatenating the bytes of ``size`` tokens of a shard."""
    sorted_tokens = (
        pa.Table.from_batches(token_batches).combine_chunks().sort_by("shard")
    )
    shards = sorted_tokens["shard"].to_numpy()
    starts = np.union1d(
        np.flatnonzero(np.diff(shards)) + 1,
        np.arange(0, len(shards), _TOKENS_PER_BUNDLE),
    )
    boundaries = np.append(starts, len(shards))
    bundles = {"shard": shards[starts], "size": np.diff(boundaries).astype(np.int32)}
    for name in sorted_tokens.column_names[1:]:
        data, offsets = flatten_bytes(sorted_tokens[name].combine_chunks())
        bundles[name] = binary_array(data, offsets[boundaries]).cast(pa.binary())
    return pa.table(bundles)


def train_shards(
    bundles: DataFrame, epochs: int, batch_tokens: int, learning_rate: float
) -> DataFrame:
    """Train each ``shard`` and materialize one row with its ``words``, ``counts``, smoothed ``mass`` and ``weights``."""

    def train_shard(shard: pa.Table) -> pa.Table:
        tokens, contexts = _unpack_tokens(shard)
        vocabulary = pc.unique(tokens).sort()
        word_ids = pc.index_in(tokens, vocabulary).to_numpy()
        counts = np.bincount(word_ids)
        n_rows = max(_MIN_HASH_ROWS, len(tokens) // _TOKENS_PER_ROW)
        model = HashedModel(
            build_balanced_tree(counts + SMOOTHING),
            np.zeros((len(contexts), n_rows, FANOUT), np.float32),
        )
        # Sort before the seeded shuffle so that the weights do not depend on the nondeterministic input order.
        order = np.random.default_rng(0).permutation(
            np.lexsort((contexts.sum(axis=0), word_ids))
        )
        for _ in range(epochs):
            for minibatch in iter_minibatches(
                word_ids[order], contexts[:, order], batch_tokens
            ):
                model.learn(*minibatch, learning_rate)
        list_offsets = np.array([0, len(vocabulary)])
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "words": list_array(vocabulary, list_offsets),
                "counts": list_array(counts, list_offsets),
                "mass": [len(tokens) + SMOOTHING * len(vocabulary)],
                "weights": [model.weights.astype(np.float16).tobytes()],
            }
        )

    schema = "shard int, words array<binary>, counts array<long>, mass double, weights binary"
    return materialize(bundles.groupBy("shard").applyInArrow(train_shard, schema))


def score_rare_words(
    bundles: DataFrame, shards: DataFrame, group_tokens: int, batch_tokens: int
) -> DataFrame:
    """Return ``n_found``, ``rare_lift`` and ``rare_gain`` for each ``row`` with rare tokens seen in training.

    Each bundle must include its tokens' ``rows`` as 64-bit integers and shard-selection ``gains`` as 32-bit floats.
    A shard with more than ``group_tokens`` tokens to score is salted and replicated across tasks, so a word that is
    frequent only in the scored texts does not become a hot key.
    """

    def score_group(group: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(group):
            return pa.schema(
                {"row": pa.int64(), "lift": pa.float64(), "gain": pa.float64()}
            ).empty_table()
        tokens, contexts = _unpack_tokens(group)
        vocabulary = shard["words"][0].values
        counts = shard["counts"][0].values.to_numpy()
        vocabulary_indices = pc.index_in(tokens, vocabulary)
        is_known = vocabulary_indices.is_valid().to_numpy(zero_copy_only=False)
        word_ids = vocabulary_indices.drop_null().to_numpy()
        contexts = contexts[:, is_known]
        weights = np.frombuffer(shard["weights"][0].as_py(), np.float16).reshape(
            len(contexts), -1, FANOUT
        )
        gains = HashedModel(
            build_balanced_tree(counts + SMOOTHING), weights
        ).batched_gains(word_ids, contexts, batch_tokens)
        return pa.table(
            {
                "row": _unpack_numeric_column(group, "rows", np.int64)[is_known],
                "lift": np.log10(1 + counts[word_ids] / SMOOTHING),
                "gain": (
                    _unpack_numeric_column(group, "gains", np.float32)[is_known] + gains
                )
                / math.log(10),
            }
        )

    token_counts = (
        bundles.groupBy("shard")
        .agg(F.sum("size").alias("count"))
        .join(shards, "shard", "semi")
    )
    replica_counts = materialise_lookup_table(
        token_counts.select("shard", ceil(col("count") / group_tokens).alias("copies"))
    )
    salted_bundles = (
        bundles.join(replica_counts, "shard")
        .withColumn("copy", pmod(xxhash64("rows"), "copies"))
        .drop("copies")
    )
    replicated_shards = (
        shards.join(replica_counts, "shard")
        .withColumn("copy", expr("explode(sequence(0L, copies - 1))"))
        .drop("copies")
    )
    cogrouped = salted_bundles.groupBy("shard", "copy").cogroup(
        replicated_shards.groupBy("shard", "copy")
    )
    return (
        cogrouped.applyInArrow(score_group, "row long, lift double, gain double")
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum("lift").alias("rare_lift"),
            F.sum("gain").alias("rare_gain"),
        )
    )


def _unpack_tokens(bundles: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the words and context hashes of all tokens in the bundles."""
    offsets = sizes_to_offsets(_unpack_numeric_column(bundles, "lengths", np.uint32))
    words = binary_array(
        _unpack_numeric_column(bundles, "words", np.uint8), offsets
    ).cast(pa.binary())
    return words, _unpack_numeric_column(bundles, "contexts", np.uint32).reshape(
        len(words), -1
    ).T.astype(np.uint64, order="C")


def _unpack_numeric_column(bundles: pa.Table, column: str, dtype: type) -> np.ndarray:
    data, _ = flatten_bytes(bundles[column].combine_chunks())
    return data.view(dtype)
