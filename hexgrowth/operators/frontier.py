"""Distance of development from the established area, computed by breadth-first search (BFS) over occupied cells.

Running one Spark pass per BFS step would take as many passes as the longest path has cells. Instead, the grid is
partitioned into blocks, each block is searched within a single task, and blocks exchange their halo (border)
cells until convergence. A path then costs one pass per block that it crosses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, when

from hexgrowth.grid import NEIGHBOURS, STANDARD, Level
from hexgrowth.operators.cells import with_lattice_index
from hexgrowth.workspace import (
    keeps_only_its_result,
    materialize_with_metrics,
    get_target_task_count,
)

_BLOCK_KEY = ["block_i", "block_j"]
_UNREACHED = 2**31 - 1


@keeps_only_its_result
def frontier_steps(
    counts: DataFrame,
    level: Level = STANDARD[0],
    min_baseline: int = 5,
    block_bits: int = 9,
) -> DataFrame:
    """Compute the shortest path, in ``moves``, from each occupied cell of one level to an established cell.

    Paths only cross occupied cells. A cell is established if it has at least ``min_baseline`` baseline addresses.
    (``source_x``, ``source_y``) is the nearest established cell, with ties broken by smallest x, then y. All three
    columns are null if no established cell is reachable.
    """
    cells = with_lattice_index(counts, [level]).selectExpr(
        "x",
        "y",
        "difference",
        "i",
        "j",
        f"IF(count_baseline >= {min_baseline}, 0, {_UNREACHED}) AS moves",
        "x AS source_x",
        "y AS source_y",
        "false AS changed",
    )
    owner_block_exprs = [
        f"i >> {block_bits} AS block_i",
        f"j >> {block_bits} AS block_j",
    ]
    is_owned = expr(f"block_i = i >> {block_bits} AND block_j = j >> {block_bits}")
    # If a block finds a better path to a halo cell, the block that owns the cell must be searched again.
    is_halo_update = col("changed") & ~is_owned
    active_cells = _assign_blocks_with_halo(cells, block_bits)
    inactive_cells = None
    while True:
        blocks = active_cells.repartition(
            get_target_task_count(counts.sparkSession), *_BLOCK_KEY
        ).groupBy(*_BLOCK_KEY)
        searched = blocks.applyInArrow(_search_block, active_cells.schema.toNullable())
        searched, metrics = materialize_with_metrics(
            (
                searched
                if inactive_cells is None
                else searched.unionByName(inactive_cells)
            ),
            news=count_if(is_halo_update),
        )
        cells = searched.filter(is_owned).drop(*_BLOCK_KEY)
        if not metrics["news"]:
            break
        dirty_blocks = (
            searched.filter(is_halo_update).selectExpr(*owner_block_exprs).distinct()
        )
        active_cells = _assign_blocks_with_halo(cells, block_bits).join(
            dirty_blocks, _BLOCK_KEY, "left_semi"
        )
        inactive_cells = searched.filter(is_owned).join(
            dirty_blocks, _BLOCK_KEY, "left_anti"
        )
    result_cols = (
        when(col("moves") < _UNREACHED, col(name)).alias(name)
        for name in ("moves", "source_x", "source_y")
    )
    return cells.select("x", "y", "difference", *result_cols)


def _assign_blocks_with_halo(cells: DataFrame, block_bits: int) -> DataFrame:
    """Assign each cell to its own block and replicate it to every block that may contain one of its neighbours."""
    for block_col, axis, margin in zip(_BLOCK_KEY, "ij", (1, 2)):
        block_range = f"sequence(({axis} - {margin}) >> {block_bits}, ({axis} + {margin}) >> {block_bits})"
        cells = cells.withColumn(block_col, explode(expr(block_range)))
    return cells


def _search_block(block: pa.Table) -> pa.Table:
    cells = {name: block[name].to_numpy() for name in block.column_names}
    neighbours = find_neighbour_indices(cells["i"], cells["j"])
    sources, source_index = np.unique(
        np.stack([cells["source_x"], cells["source_y"]], 1), axis=0, return_inverse=True
    )
    # Pack (moves, source) into a single integer cost that sorts by moves, then by source.
    move_cost = len(sources)
    initial_costs = cells["moves"].astype(np.int64) * move_cost + source_index.ravel()
    costs = initial_costs.copy()
    frontier = np.flatnonzero(cells["moves"] < _UNREACHED)
    while frontier.size:
        candidates = neighbours[frontier].ravel()
        new_costs = np.repeat(costs[frontier] + move_cost, len(NEIGHBOURS))
        is_improved = (candidates >= 0) & (new_costs < costs[candidates])
        np.minimum.at(costs, candidates[is_improved], new_costs[is_improved])
        frontier = np.unique(candidates[is_improved])
    source_x, source_y = sources[costs % move_cost].T
    moves = (costs // move_cost).astype(np.int32)
    return pa.table(
        cells
        | {
            "moves": moves,
            "source_x": source_x,
            "source_y": source_y,
            "changed": costs < initial_costs,
        }
    )


def find_neighbour_indices(i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Given cells' lattice indices, return the array positions of each cell's six neighbours, or -1 if absent."""
    keys = (i.astype(np.int64) << 32) + j
    order = np.argsort(keys)
    neighbour_keys = keys[:, None] + np.array(
        [(di << 32) + dj for di, dj in NEIGHBOURS]
    )
    indices = order[
        np.searchsorted(keys, neighbour_keys, sorter=order).clip(max=len(keys) - 1)
    ]
    return np.where(keys[indices] == neighbour_keys, indices, -1)
