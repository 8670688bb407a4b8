"""Store a language model's hashed weights as a table of blocks, and load and average per-task replicas."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from hexgrowth.llm.frames import BROADCAST_BYTES
from hexgrowth.llm.maxent import FANOUT, aligned_zeros
from hexgrowth.llm.storage import open_file
from hexgrowth.workspace import materialize_with_metrics

BLOCK_SCHEMA = "block long, n_tokens long, weights binary"

_BLOCK_SIZE = 256 * FANOUT
_BLOCKS_PER_BATCH = 256
_TASKS_PER_REDUCER = 1024


class Weights(NamedTuple):
    """A handle that tasks load weights from: inline ``blocks`` for a small table, Parquet ``files`` for a large one."""

    shape: tuple[int, int, int]
    on_disk: bool
    blocks: tuple[tuple[int, bytes], ...] = ()
    files: tuple[str, ...] = ()

    def load(self) -> np.ndarray:
        """Load a task-local replica. A large one is memory-mapped from a temp file, so it need not fit in memory."""
        if self.on_disk:
            with tempfile.TemporaryFile() as temp_file:
                replica = np.asarray(
                    np.memmap(temp_file, np.float32, "w+", shape=self.shape)
                )
        else:
            replica = aligned_zeros(self.shape)
        for block_id, values in self._all_blocks():
            replica.reshape(-1)[
                block_id * _BLOCK_SIZE : (block_id + 1) * _BLOCK_SIZE
            ] = np.frombuffer(values, np.float16)
        return replica

    def _all_blocks(self) -> Iterator[tuple[int, bytes]]:
        yield from self.blocks
        for uri in self.files:
            with open_file(uri) as file:
                parquet_file = pq.ParquetFile(file)
                yield from _iter_block_bytes(
                    parquet_file.iter_batches(_BLOCKS_PER_BATCH, use_threads=False)
                )


def init_zero_weights(n_features: int, n_rows: int) -> Weights:
    shape = n_features, n_rows, FANOUT
    return Weights(
        shape, on_disk=math.prod(shape) * np.float16().itemsize > BROADCAST_BYTES
    )


def serialize_blocks(replica: np.ndarray, n_tokens: int) -> Iterator[pa.RecordBatch]:
    """Serialize a replica trained on ``n_tokens`` tokens into record batches matching ``BLOCK_SCHEMA``."""
    blocks = np.split(replica.ravel(), range(_BLOCK_SIZE, replica.size, _BLOCK_SIZE))
    rows = [(block_id, n_tokens, block) for block_id, block in enumerate(blocks)]
    for start in range(0, len(rows), _BLOCKS_PER_BATCH):
        yield _build_block_batch(rows[start : start + _BLOCKS_PER_BATCH])


def average_weights(weights: Weights, replicas: DataFrame, n_replicas: int) -> Weights:
    """Average the trained replicas, weighted by token count. Returns ``weights`` unchanged if there are none."""
    while n_replicas > 1:
        n_replicas = math.ceil(n_replicas / _TASKS_PER_REDUCER)
        partitioned_df = replicas.repartition(
            "block", pmod(xxhash64("weights"), n_replicas)
        ).sortWithinPartitions("block")
        replicas = partitioned_df.mapInArrow(_average_blocks, BLOCK_SCHEMA)
    materialized_df, metrics = materialize_with_metrics(replicas)
    if not metrics["rows"]:
        return weights
    if weights.on_disk:
        return weights._replace(files=tuple(map(unquote, materialized_df.inputFiles())))
    return weights._replace(
        blocks=tuple(_iter_block_bytes(materialized_df.toArrow().to_batches()))
    )


def _iter_block_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield each block's id and a copy of its bytes. An Arrow slice would pull its whole batch into a broadcast."""
    for batch in batches:
        yield from zip(batch["block"].to_pylist(), batch["weights"].to_pylist())


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the token-weighted mean of each block's replicas in one streaming pass. Input must be sorted by block."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for block_id, replicas in groupby(rows, key=lambda row: row[0].as_py()):
        weighted_sum, total_tokens = 0.0, 0
        for _, n_tokens, values in replicas:
            weighted_sum += n_tokens.as_py() * np.frombuffer(
                values.as_buffer(), np.float16
            ).astype(float)
            total_tokens += n_tokens.as_py()
        yield _build_block_batch(
            [(block_id, total_tokens, weighted_sum / total_tokens)]
        )


def _build_block_batch(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    block_ids, n_tokens, weights = zip(*rows)
    weight_bytes = [values.astype(np.float16).tobytes() for values in weights]
    return pa.record_batch(
        {"block": list(block_ids), "n_tokens": list(n_tokens), "weights": weight_bytes}
    )
