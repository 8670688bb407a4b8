"""Partition large growth regions into compact, contiguous districts with similar numbers of new addresses.

Each region is recursively bisected into two connected parts, each sized for a whole number of districts. A task
bisects a coarsened graph whose nodes are clusters (the ``clump`` column): the connected cells within a grid
square that is as small as the part's size allows. No task therefore has to hold a very large part, and the
halves are processed in another Spark pass with smaller clusters.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, rint, struct

from hexgrowth.functions.levels import explode_constant_rows, level_attribute
from hexgrowth.grid import NEIGHBOURS, STANDARD, Level
from hexgrowth.operators.cells import with_lattice_index
from hexgrowth.operators.components import connected_components
from hexgrowth.operators.regions import LATTICE_REACH
from hexgrowth.operators.relational import skew_join
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.workspace import (
    keeps_only_its_result,
    materialize,
    materialize_with_metrics,
    get_target_task_count,
)

_PART_KEY = ["level", "district_x", "district_y"]
_OUTPUT_COLUMNS = [
    *CELL_KEY,
    "region_x",
    "region_y",
    "difference",
    *_PART_KEY[1:],
    "district_cells",
    "district_difference",
]

# A remainder below this fraction of a district, such as the houses next to a high-rise, is not split off.
_MIN_DISTRICT_SHARE = 0.5

# Unit vectors along which candidate cuts are generated.
_SWEEP_DIRECTIONS = [
    (np.cos(angle), np.sin(angle)) for angle in np.radians(np.arange(10, 360, 30))
]


@keeps_only_its_result
def balanced_districts(
    regions: DataFrame,
    district_size: int,
    levels: Sequence[Level] = STANDARD,
    clumps: int = 4096,
) -> DataFrame:
    """Assign districts to the cells of each ``growth_regions`` region large enough for at least two districts.

    ``district_size`` is the target number of new addresses per district at the finest level; it scales with each
    level's threshold. A district is identified by its first cell by x and y, as ``district_x``, ``district_y``.
    Cells are never split, so a cell above the target, such as one with a high-rise, yields an oversized district.
    ``clumps`` is the approximate maximum number of clusters that a compact part is coarsened to.
    """
    target_size = level_attribute(levels, "threshold").cast("long") * district_size
    share = (
        col("difference")
        * rint(col("region_difference") / target_size)
        / col("region_difference")
    )
    initial_district = {
        f"district_{name}": col(f"region_{name}")
        for name in ("x", "y", "cells", "difference")
    }
    parts = with_lattice_index(
        regions.where(col("region_difference") >= 2 * target_size), levels
    )
    parts = materialize(parts.withColumns({"share": share, **initial_district}))
    final_dfs = []
    while True:
        clustered = materialize(
            _assign_clusters(parts.select(*_OUTPUT_COLUMNS, "i", "j", "share"), clumps)
        )
        graphs = (
            _build_cluster_graphs(clustered)
            .repartition(get_target_task_count(regions.sparkSession), *_PART_KEY)
            .groupBy(*_PART_KEY)
        )
        sides = materialize(
            graphs.applyInPandas(
                _bisect_part, "level int, clump long, side long, is_final boolean"
            )
        )
        parts, metrics = materialize_with_metrics(
            _relabel_parts(clustered, sides), open=count_if(~col("is_final"))
        )
        final_dfs.append(parts.where("is_final").select(*_OUTPUT_COLUMNS))
        if not metrics["open"]:
            return reduce(DataFrame.union, final_dfs)
        parts = parts.where("NOT is_final")


def _join_neighbours(cells: DataFrame, *columns: str) -> DataFrame:
    """Join each cell to itself and its neighbours in the same part, adding their ``columns`` with a ``to_`` prefix."""
    with_offsets = cells.select(
        "*",
        explode_constant_rows(
            {"across": di, "up": dj} for di, dj in [(0, 0), *NEIGHBOURS]
        ),
    )
    neighbours = cells.selectExpr(
        *_PART_KEY, *(f"{name} AS to_{name}" for name in ("i", "j", *columns))
    )
    return with_offsets.selectExpr("*", "i + across AS to_i", "j + up AS to_j").join(
        neighbours, [*_PART_KEY, "to_i", "to_j"]
    )


def _assign_clusters(cells: DataFrame, clumps: int) -> DataFrame:
    """Add a cluster id, ``clump``, shared by the connected cells within a square ``2**bits`` cells wide."""
    cells = cells.withColumn(
        "bits", expr(f"int(greatest(ceil(log(4, district_cells / {clumps})), 0))")
    )
    local_edges = _join_neighbours(cells).where(
        "i >> bits = to_i >> bits AND j >> (bits + 1) = to_j >> (bits + 1)"
    )
    labels = connected_components(
        local_edges.withColumnRenamed("level", "layer"), LATTICE_REACH
    )
    labels = labels.selectExpr(
        "layer AS level", "i", "j", "(bigint(root_i) << 32) + root_j AS clump"
    )
    return cells.join(labels, ["level", "i", "j"])


def _build_cluster_graphs(clustered: DataFrame) -> DataFrame:
    self_filter = "FILTER (WHERE across = 0 AND up = 0)"
    measures = [
        f"sum(share) {self_filter} AS share",
        f"avg(i) {self_filter} * sqrt(3) AS east",
        f"avg(j) {self_filter} AS north",
    ]
    adjacency_expr = "sort_array(collect_set(nullif(to_clump, clump))) AS touching"
    return (
        _join_neighbours(clustered, "clump")
        .groupBy(*_PART_KEY, "bits", "clump")
        .agg(*map(expr, [*measures, adjacency_expr]))
    )


def _relabel_parts(clustered: DataFrame, sides: DataFrame) -> DataFrame:
    """Make each side of a cut a new part, recomputing its district key and totals."""
    cells = skew_join(clustered.drop(*_OUTPUT_COLUMNS[-4:]), sides, ["level", "clump"])
    first_cell = F.min(struct("x", "y"))
    aggregates = first_cell["x"], first_cell["y"], count("*"), F.sum("difference")
    part_stats = cells.groupBy("level", "side").agg(
        *(agg.alias(name) for agg, name in zip(aggregates, _OUTPUT_COLUMNS[-4:]))
    )
    return skew_join(cells, part_stats, ["level", "side"])


def _bisect_part(graph: pd.DataFrame) -> pd.DataFrame:
    """Bisect a part once, or recursively to completion if its clusters are single cells and cannot be refined."""
    graph = graph.sort_values("clump", ignore_index=True)
    cluster_ids, centroids, shares = (
        graph[columns].to_numpy() for columns in ("clump", ["east", "north"], "share")
    )
    sides = np.empty(len(graph), np.int64)
    is_final = np.zeros(len(graph), bool)
    parts = [np.arange(len(graph))]
    while parts:
        part = parts.pop()
        index_by_id = {
            cluster_id: index
            for index, cluster_id in enumerate(cluster_ids[part].tolist())
        }
        adjacency = [
            [index_by_id[cluster_id] for cluster_id in row if cluster_id in index_by_id]
            for row in graph["touching"].to_numpy()[part]
        ]
        if (cut := _find_best_cut(adjacency, centroids[part], shares[part])) is None:
            sides[part], is_final[part] = cluster_ids[part[0]], True
        elif graph["bits"][0]:
            sides[part] = np.where(
                cut, cluster_ids[cut.argmax()], cluster_ids[cut.argmin()]
            )
        else:
            parts += [part[cut], part[~cut]]
    return graph[["level", "clump"]].assign(side=sides, is_final=is_final)


def _find_best_cut(
    adjacency: list[list[int]], centroids: np.ndarray, shares: np.ndarray
) -> np.ndarray | None:
    """Return a mask for the most balanced and compact bisection, or None if the clusters form a single district.

    ``shares`` are cluster weights in units of districts. Each sweep direction yields one candidate cut in which
    both sides are connected.
    """
    total = shares.sum()
    num_districts = round(total)
    if num_districts < 2 or len(shares) == 1:
        return None
    target_weight = total * (num_districts // 2) / num_districts
    orders = (
        _priority_flood_order(adjacency, (centroids @ direction).tolist())
        for direction in _SWEEP_DIRECTIONS
    )
    cuts = (
        _find_best_residual_component(order, adjacency, shares.tolist(), target_weight)
        for order in orders
    )
    valid_cuts = (
        cut
        for cut in cuts
        if _MIN_DISTRICT_SHARE <= shares[cut].sum() <= total - _MIN_DISTRICT_SHARE
    )
    return min(
        valid_cuts,
        key=lambda cut: abs(shares[cut].sum() - target_weight)
        + _residual_variance_ratio(centroids, cut),
        default=None,
    )


def _residual_variance_ratio(centroids: np.ndarray, cut: np.ndarray) -> float:
    """Return the ratio of the within-side sum of squares to the total sum of squares; lower is more compact."""
    sums_of_squares = [
        len(side) * side.var(axis=0).sum()
        for side in (centroids[cut], centroids[~cut], centroids)
    ]
    return (sums_of_squares[0] + sums_of_squares[1]) / sums_of_squares[2]


def _priority_flood_order(
    adjacency: list[list[int]], priorities: list[float]
) -> list[int]:
    """Return the nodes in best-first order, starting at the lowest priority value. Every prefix is connected."""
    frontier = [min(zip(priorities, range(len(priorities))))]
    seen, order = {frontier[0][1]}, []
    while frontier:
        order.append(heapq.heappop(frontier)[1])
        for neighbour in adjacency[order[-1]]:
            if neighbour not in seen:
                seen.add(neighbour)
                heapq.heappush(frontier, (priorities[neighbour], neighbour))
    return order


def _find_best_residual_component(
    order: list[int],
    adjacency: list[list[int]],
    weights: list[float],
    target_weight: float,
) -> np.ndarray:
    """Return a mask of the component closest to ``target_weight`` among those left by removing a prefix of ``order``.

    Nodes are added in reverse order and merged with union by size. Each component is an append-only list of
    nodes, and its total weight is stored in ``weights`` at the index of its first node.
    """
    components: dict[int, list[int]] = {}
    best_error, best = np.inf, ([], 0)
    for node in order[:0:-1]:
        components[node] = [node]
        for neighbour in adjacency[node]:
            if (
                neighbour in components
                and components[neighbour] is not components[node]
            ):
                small, large = sorted(
                    (components[node], components[neighbour]), key=len
                )
                weights[large[0]] += weights[small[0]]
                large.extend(small)
                components.update(dict.fromkeys(small, large))
        component = components[node]
        if (error := abs(weights[component[0]] - target_weight)) < best_error:
            best_error = error
            best = (component, len(component))
    component, size = best
    return np.isin(np.arange(len(order)), component[:size])
