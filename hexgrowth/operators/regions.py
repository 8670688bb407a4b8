"""Operators on contiguous cells: growth regions, their outlines, and the basins around growth peaks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    flatten,
    pandas_udf,
    transform,
    when,
)

from hexgrowth.functions.levels import explode_constant_rows, level_attribute
from hexgrowth.grid import CORNERS, NEIGHBOURS, ORIGIN_X, ORIGIN_Y, STANDARD, Level
from hexgrowth.operators.cells import explode_to_neighbours, with_lattice_index
from hexgrowth.operators.chains import resolve_chains
from hexgrowth.operators.components import connected_components
from hexgrowth.operators.relational import skew_join
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.workspace import keeps_only_its_result, materialize

# Maximum lattice distance between two adjacent cells, or between the two endpoints of an edge.
LATTICE_REACH = 2


def build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build ``connected_components`` edges between adjacent indexed cells, plus a self-loop for each cell."""
    forward_offsets = [(0, 0), *(offset for offset in NEIGHBOURS if offset > (0, 0))]
    cell_offsets = cells.select(
        "level",
        "i",
        "j",
        explode_constant_rows({"across": di, "up": dj} for di, dj in forward_offsets),
    )
    edges = cell_offsets.selectExpr(
        "level AS layer", "i", "j", "i + across AS to_i", "j + up AS to_j"
    )
    targets = cells.selectExpr("level AS layer", "i AS to_i", "j AS to_j")
    return edges.join(targets, targets.columns, "left_semi")


@keeps_only_its_result
def growth_regions(cells: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Label each cell with its region: the connected component of adjacent cells at the same level.

    ``region_x`` and ``region_y`` identify the region by its first cell in (x, y) order. ``region_cells`` and
    ``region_difference`` are its cell count and total difference.
    """
    cells = materialize(with_lattice_index(cells, levels))
    labels = connected_components(
        build_adjacency_edges(cells), LATTICE_REACH
    ).withColumnRenamed("layer", "level")
    labelled = cells.join(labels, ["level", "i", "j"]).withColumns(
        _region_key_columns(levels)
    )
    return _join_area_totals(
        labelled.drop("i", "j", "root_i", "root_j"),
        ["level", "region_x", "region_y"],
        "region",
    )


@keeps_only_its_result
def region_outlines(cells: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Return one row per boundary ring of each region: its outer ring and one for each hole.

    ``ring`` lists the vertices in projected metres, starting at the smallest (``start_x``, ``start_y``), clockwise
    for an outer ring and anticlockwise for a hole. On a hexagonal grid two rings never share a vertex, so they
    are the connected components of the boundary edges, and each ring can be assembled independently.
    """
    cells = materialize(with_lattice_index(cells, levels).select("level", "i", "j"))
    boundary_edges = materialize(_find_boundary_edges(cells))
    # Label cells and vertices in a single run; the vertices use the negative layers.
    vertex_edges = boundary_edges.selectExpr(
        "-1 - level AS layer", "i", "j", "to_i", "to_j"
    )
    labels = materialize(
        connected_components(
            build_adjacency_edges(cells).unionByName(vertex_edges), LATTICE_REACH
        )
    )
    ring_starts = labels.where("layer < 0").selectExpr(
        "-1 - layer AS level", "i", "j", "root_i AS start_i", "root_j AS start_j"
    )
    regions = labels.where("layer >= 0").selectExpr(
        "layer AS level", "i AS cell_i", "j AS cell_j", "root_i", "root_j"
    )

    def project_vertex(i: Column, j: Column) -> tuple[Column, Column]:
        return (
            ORIGIN_X + level_attribute(levels, "q") * i,
            ORIGIN_Y + level_attribute(levels, "h") * j,
        )

    rings = (
        boundary_edges.join(ring_starts, ["level", "i", "j"])
        .groupBy("level", "start_i", "start_j")
        .agg(
            first("cell_i").alias("cell_i"),
            first("cell_j").alias("cell_j"),
            count("*").alias("edges"),
            expr("sum(bigint(to_i - i) * (j + to_j)) DIV 2").alias("clockwise_area"),
            flatten(collect_list(array("i", "j", "to_i", "to_j"))).alias("steps"),
        )
    )
    start_x, start_y = project_vertex(col("start_i"), col("start_j"))
    edge_coords = col("steps")
    vertex_offsets = pandas_udf(_trace_rings, "array<int>")("steps")
    ring = transform(
        "walked",
        lambda offset: concat_ws(
            " ", *project_vertex(edge_coords[offset], edge_coords[offset + 1])
        ),
    )
    rings = rings.join(regions, ["level", "cell_i", "cell_j"]).withColumn(
        "walked", vertex_offsets
    )
    return rings.select(
        "level",
        *(value.alias(name) for name, value in _region_key_columns(levels).items()),
        start_x.alias("start_x"),
        start_y.alias("start_y"),
        (col("clockwise_area") < 0).alias("is_hole"),
        "edges",
        (
            F.abs("clockwise_area")
            * level_attribute(levels, "q")
            * level_attribute(levels, "h")
        ).alias("area_m2"),
        array_join(ring, ",").alias("ring"),
    )


@keeps_only_its_result
def peak_basins(counts: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Assign each cell with positive growth to the peak reached by steepest ascent through its neighbours.

    Ties are broken by the smallest x and y. Returns each cell with ``peak_x``, ``peak_y``, the number of ``moves``,
    and the ``basin_cells`` and ``basin_difference`` totals over all cells assigned to that peak.
    """
    growing_cells = counts.where(col("difference") > 0).selectExpr(
        *CELL_KEY, "difference", "struct(-difference, x, y) AS offer"
    )
    cells = materialize(
        explode_to_neighbours(growing_cells, levels)
        .groupBy(*CELL_KEY)
        .agg(
            F.max(when(col("steps") == 0, col("difference"))).alias("difference"),
            F.min("offer").alias("best"),
        )
        .where(col("difference").isNotNull())
        .selectExpr(
            "struct(level, x, y) AS node",
            "struct(level, best.x, best.y) AS target",
            "difference",
        )
    )
    ascent_paths = resolve_chains(cells.where("node != target"))
    assigned = skew_join(cells, ascent_paths, ["node"], "left").selectExpr(
        "node.*",
        "difference",
        "coalesce(end, node).x AS peak_x",
        "coalesce(end, node).y AS peak_y",
        "int(coalesce(steps, 0)) AS moves",
    )
    return _join_area_totals(assigned, ["level", "peak_x", "peak_y"], "basin")


def _region_key_columns(levels: Sequence[Level]) -> dict[str, Column]:
    return {
        "region_x": ORIGIN_X + 3 * level_attribute(levels, "q") * col("root_i"),
        "region_y": ORIGIN_Y + level_attribute(levels, "h") * col("root_j"),
    }


def _join_area_totals(
    cells: DataFrame, area_key: Sequence[str], prefix: str
) -> DataFrame:
    """Add per-area totals to each cell. Uses a join rather than a window because one area may hold most cells."""
    cells = materialize(cells)
    totals = cells.groupBy(*area_key).agg(
        count("*").alias(f"{prefix}_cells"),
        F.sum("difference").alias(f"{prefix}_difference"),
    )
    return skew_join(cells, totals, area_key)


def _find_boundary_edges(cells: DataFrame) -> DataFrame:
    """Return the edges with no adjacent cell, directed clockwise around their cell, in vertex units of (q, h)."""
    edge_offsets = explode_constant_rows(
        dict(
            zip(
                ("from_east", "from_north", "to_east", "to_north", "across", "up"),
                (*start, *end, *neighbour),
            )
        )
        for start, end, neighbour in zip(CORNERS, CORNERS[1:] + CORNERS[:1], NEIGHBOURS)
    )
    edges = cells.select("*", edge_offsets).selectExpr(
        "level",
        "i AS cell_i",
        "j AS cell_j",
        "i + across AS beyond_i",
        "j + up AS beyond_j",
        "3 * i + to_east AS to_i",
        "j + to_north AS to_j",
        "3 * i + from_east AS i",
        "j + from_north AS j",
    )
    occupied = cells.selectExpr("level", "i AS beyond_i", "j AS beyond_j")
    return edges.join(occupied, occupied.columns, "left_anti").drop(
        "beyond_i", "beyond_j"
    )


def _trace_rings(rings: pd.Series) -> pd.Series:
    """Return the array offsets of each ring's vertices in traversal order, starting and ending at the smallest.

    Each input ring is a flat array with four coordinates per edge; the offsets point to the edges' start vertices.
    """

    def trace_ring(edge_coords: np.ndarray) -> list[int]:
        vertices = (
            (edge_coords[::2].astype(np.int64) << 32) + edge_coords[1::2]
        ).reshape(-1, 2)
        by_start, by_end = np.argsort(vertices, axis=0).T
        next_edge = by_start[np.argsort(by_end)]
        path = [by_start[0]]
        for _ in next_edge:
            path.append(next_edge[path[-1]])
        return [4 * edge for edge in path]

    return pd.Series(map(trace_ring, rings), dtype=object)
