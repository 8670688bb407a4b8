"""Connected components of an arbitrary graph, computed by iterative partition-local contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from hexgrowth.llm.arrays import group_by_min_size, mix64
from hexgrowth.operators.components import find_component_roots
from hexgrowth.operators.relational import skew_join
from hexgrowth.workspace import materialize, materialize_with_metrics


def label_components(links: DataFrame, links_at_once: int = 2**18) -> DataFrame:
    """Label each ``node`` of an edge list (two long columns) with the ``root`` node that represents its component.

    Each batch of about ``links_at_once`` edges is contracted independently. If a node gets different roots in
    different batches, those roots are linked in the next iteration, so a high-degree node is carried forward once
    per batch rather than once per edge. Roots are chosen in a new pseudo-random order each iteration, which shrinks
    even a long chain by a constant factor.

    Each iteration coalesces the edges to at most one partition per batch, because sparse partitions would barely
    contract. The number of iterations therefore depends on the graph size, not the number of input partitions.
    """
    label_stack = []
    for seed in count():
        links, metrics = materialize_with_metrics(links)
        num_batches = max(1, math.ceil(metrics["rows"] / links_at_once))
        merge_fn = partial(_merge_batches, seed, links_at_once)
        local_labels = materialize(
            links.coalesce(num_batches).mapInArrow(merge_fn, "node long, root long")
        )
        if num_batches == 1:
            break
        root_bounds = local_labels.groupBy("node").agg(
            F.min("root").alias("chosen"), F.max("root").alias("rival")
        )
        label_stack.append(root_bounds.selectExpr("node", "chosen AS root"))
        conflicts = skew_join(
            local_labels, root_bounds.filter("chosen < rival"), ["node"]
        )
        links = conflicts.filter("root != chosen").select("root", "chosen").distinct()
    if not label_stack:
        return local_labels
    labels = local_labels
    while label_stack:
        labels = relabel(label_stack.pop(), labels)
    return materialize(labels)


def relabel(labels: DataFrame, wider: DataFrame) -> DataFrame:
    """Remap each ``root`` in ``labels`` through the node-to-root mapping ``wider``, keeping unmatched roots."""
    joined = skew_join(
        labels, wider.selectExpr("node AS root", "root AS wider_root"), ["root"], "left"
    )
    return joined.withColumn("root", coalesce("wider_root", "root")).select(
        *labels.columns
    )


def _merge_batches(
    seed: int, links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.Table.from_batches, group_by_min_size(batches, links_at_once)):
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        hashes = mix64(mix64(endpoints.view(np.uint64)) + seed)
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        _, roots = find_component_roots(*np.split(ranks, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
