"""Operators for cell tables: keys, polygons, neighbours and point-to-cell joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    desc,
    expr,
    row_number,
)

from hexgrowth.functions import cell_ids, hexagon
from hexgrowth.functions.levels import explode_constant_rows, level_attribute
from hexgrowth.grid import ORIGIN_X, ORIGIN_Y, STANDARD, Level
from hexgrowth.operators.projection import PROJECTED_COLUMNS, project
from hexgrowth.operators.relational import skew_join, with_columns_evaluated_once
from hexgrowth.operators.tagging import (
    CELL_KEY,
    tag_points_or_drop,
    tag_levels_or_drop,
    with_cell,
)


def decode_ids(df: DataFrame, id_col: str = "hex_pid") -> DataFrame:
    """Decode a column of string cell ids into ``x`` and ``y``; both are null for a malformed id."""
    return with_columns_evaluated_once(
        df, dict(zip(("x", "y"), cell_ids.decode(id_col)))
    )


def validate_cells(df: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Add an ``on_grid`` flag indicating whether ``level``, ``x`` and ``y`` identify a valid cell."""
    cell_size = level_attribute(levels, "q"), level_attribute(levels, "h")
    return df.withColumn(
        "on_grid", cell_ids.is_west_vertex(col("x"), col("y"), *cell_size)
    )


def with_polygon(cells: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Add each cell's polygon in degrees as ``ring``, and its bounding box as top-level columns for data skipping."""
    with_size = cells.withColumns(
        {"_q": level_attribute(levels, "q"), "_h": level_attribute(levels, "h")}
    )
    with_ring = with_columns_evaluated_once(
        with_size, {"ring": expr(hexagon.cell_ring("x", "y", "_q", "_h"))}
    )
    return with_ring.drop("_q", "_h").withColumns(
        {
            "min_lon": array_min("ring.lon"),
            "min_lat": array_min("ring.lat"),
            "max_lon": array_max("ring.lon"),
            "max_lat": array_max("ring.lat"),
        }
    )


def with_lattice_index(
    cells: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Add the lattice indices ``i`` and ``j``, in which neighbour offsets are the same at every level."""
    i = (col("x") - ORIGIN_X) / (3 * level_attribute(levels, "q"))
    j = (col("y") - ORIGIN_Y) / level_attribute(levels, "h")
    return cells.withColumns({"i": i.cast("int"), "j": j.cast("int")})


def explode_to_neighbours(
    cells: DataFrame, levels: Sequence[Level], radius: int = 1
) -> DataFrame:
    """Explode each row to every cell within ``radius`` steps of its own, adding the grid distance as ``steps``.

    Grouping the result by cell then aggregates over neighbourhoods with one shuffle and no join.
    """
    offsets = (
        {"_across": di, "_up": dj, "steps": max(abs(di), (abs(di) + abs(dj)) // 2)}
        for di in range(-radius, radius + 1)
        for dj in range(abs(di) - 2 * radius, 2 * radius - abs(di) + 1, 2)
    )
    neighbour_coords = {
        "x": col("x") + 3 * level_attribute(levels, "q") * col("_across"),
        "y": col("y") + level_attribute(levels, "h") * col("_up"),
    }
    return (
        cells.select("*", explode_constant_rows(offsets))
        .withColumns(neighbour_coords)
        .drop("_across", "_up")
    )


def generate_lattice(
    spark: SparkSession,
    level: Level,
    x_range: tuple[int, int],
    y_range: tuple[int, int],
) -> DataFrame:
    """Generate the ``x`` and ``y`` of every cell whose west vertex lies in a projected extent, bounds inclusive."""

    def aligned_range(bounds: tuple[int, int], origin: int, step: int) -> range:
        return range(
            origin + step * math.ceil((bounds[0] - origin) / step), bounds[1] + 1, step
        )

    def generate_sublattice(offset: int) -> DataFrame:
        xs = aligned_range(x_range, ORIGIN_X + offset * 3 * level.q, 6 * level.q)
        ys = aligned_range(y_range, ORIGIN_Y + offset * level.h, 2 * level.h)
        return spark.range(len(xs) * len(ys)).selectExpr(
            f"int({xs.start} + {xs.step} * (id DIV {len(ys)})) AS x",
            f"int({ys.start} + {ys.step} * (id % {len(ys)})) AS y",
        )

    return generate_sublattice(0).unionByName(generate_sublattice(1))


def with_address_density(
    cells: DataFrame, points: DataFrame, level: Level
) -> DataFrame:
    """Add the point count (``addresses``) and density (``per_km2``) to cells of a single level."""
    counts = (
        tag_points_or_drop(points, level)
        .groupBy("x", "y")
        .agg(count("*").alias("addresses"))
    )
    with_counts = cells.join(counts, ["x", "y"], "left").fillna(0, ["addresses"])
    return with_counts.withColumn("per_km2", col("addresses") / (level.area_m2 / 1e6))


def join_points_to_cells(
    points: DataFrame, cells: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Join each point to every cell whose interior contains it. ``cells`` may contain any mix of levels."""
    return skew_join(tag_levels_or_drop(points, levels), cells, CELL_KEY)


def build_level_crosswalk(
    points: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Build a point-weighted crosswalk from each cell to the cells of the next coarser level, as levels do not nest.

    ``weight`` is the fraction of the fine cell's points in (``coarse_x``, ``coarse_y``), and ``is_main`` flags
    the coarse cell with the most points.
    """
    level_pairs = explode_constant_rows(
        {
            "level": fine.index,
            "q": fine.q,
            "h": fine.h,
            "coarse_q": coarse.q,
            "coarse_h": coarse.h,
        }
        for fine, coarse in zip(levels, levels[1:])
    )
    with_fine_cell = with_cell(
        project(points).select(*PROJECTED_COLUMNS, level_pairs), "q", "h"
    )
    overlap_counts = (
        with_cell(with_fine_cell, "coarse_q", "coarse_h", "coarse_x", "coarse_y")
        .filter("x IS NOT NULL AND coarse_x IS NOT NULL")
        .groupBy(*CELL_KEY, "coarse_x", "coarse_y")
        .agg(count("*").alias("addresses"))
    )
    fine_cell_window = Window.partitionBy(*CELL_KEY)
    return overlap_counts.withColumns(
        {
            "weight": col("addresses") / F.sum("addresses").over(fine_cell_window),
            "is_main": row_number().over(
                fine_cell_window.orderBy(desc("addresses"), "coarse_x", "coarse_y")
            )
            == 1,
        }
    )
