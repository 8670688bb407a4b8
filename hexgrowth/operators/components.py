"""Connected components for graphs with nodes on a 2D lattice and short edges.

The plane is partitioned into square blocks, and one task merges each block's edges. Only nodes near a block's
border can connect it to another block, so only those enter the next pass, which merges 8x8 blocks. The block size
bounds the group size, and three or four passes cover a continent regardless of component diameter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least, shiftright

from hexgrowth.operators.relational import skew_join
from hexgrowth.workspace import materialize_with_metrics, get_target_task_count

# Makes coordinates positive. The alternating bits keep the origin far from a block border at every block size.
_INDEX_OFFSET = 0x2AAAAAAA

_MERGE_BITS = 3


def connected_components(
    edges: DataFrame, max_edge_span: int, block_bits: int = 9
) -> DataFrame:
    """Find the connected components of edges (``i``, ``j``) to (``to_i``, ``to_j``) within each integer ``layer``.

    No edge may span more than ``max_edge_span`` along either axis. Returns each node as ``layer``, ``i``, ``j``
    with the smallest node of its component, ordered by i and then j, as ``root_i``, ``root_j``.
    """
    pending = edges.select(
        "layer",
        shiftright(col("i") + _INDEX_OFFSET, block_bits).cast("long").alias("block_i"),
        shiftright(col("j") + _INDEX_OFFSET, block_bits).cast("long").alias("block_j"),
        _pack_node_id("i", "j").alias("node"),
        _pack_node_id("to_i", "to_j").alias("root"),
    )
    pass_results = []
    while True:
        block_key = ["layer", "block_i", "block_j"]
        blocks = pending.repartition(
            get_target_task_count(edges.sparkSession), *block_key
        ).groupBy(*block_key)
        merged = blocks.applyInArrow(_merge_block, pending.schema.toNullable())
        near_border = _is_near_border(max_edge_span, block_bits)
        merged, metrics = materialize_with_metrics(merged, open=count_if(near_border))
        pass_results.append(merged)
        if not metrics["open"]:
            break
        pending = merged.filter(near_border).withColumns(
            {axis: shiftright(axis, _MERGE_BITS) for axis in block_key[1:]}
        )
        block_bits += _MERGE_BITS

    labels = None
    for merged in reversed(pass_results):
        local_labels = merged.groupBy("layer", "node").agg(F.min("root").alias("root"))
        if labels is not None:
            coarse_labels = labels.selectExpr(
                "layer", "node AS root", "root AS wider_root"
            )
            local_labels = skew_join(
                local_labels, coarse_labels, ["layer", "root"], "left"
            )
            local_labels = local_labels.selectExpr(
                "layer", "node", "coalesce(wider_root, root) AS root"
            )
        labels = local_labels
    (i, j), (root_i, root_j) = _unpack_node_id("node"), _unpack_node_id("root")
    coordinates = {"i": i, "j": j, "root_i": root_i, "root_j": root_j}
    return labels.select(
        "layer",
        *(
            (value - _INDEX_OFFSET).cast("int").alias(name)
            for name, value in coordinates.items()
        ),
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component, using union-find."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _merge_block(edges: pa.Table) -> pa.Table:
    nodes, roots = find_component_roots(
        edges["node"].to_numpy(), edges["root"].to_numpy()
    )
    key_columns = {
        name: pa.repeat(edges[name][0], len(nodes))
        for name in ("layer", "block_i", "block_j")
    }
    return pa.table(key_columns | {"node": nodes, "root": roots})


def _pack_node_id(i: str, j: str) -> Column:
    return expr(f"(bigint({i} + {_INDEX_OFFSET}) << 32) + ({j} + {_INDEX_OFFSET})")


def _unpack_node_id(node: str) -> tuple[Column, Column]:
    return shiftright(node, 32), col(node).bitwiseAND(2**32 - 1)


def _is_near_border(max_edge_span: int, block_bits: int) -> Column:
    block_size = 2**block_bits
    i, j = _unpack_node_id("node")
    local_i = i - col("block_i") * block_size
    local_j = j - col("block_j") * block_size
    return (least(local_i, local_j) < max_edge_span) | (
        greatest(local_i, local_j) >= block_size - max_edge_span
    )
