"""Assign points to hexagonal cells. These transformations do not shuffle, and project each point once for all levels.

A point has no cell if it lacks valid coordinates or lies exactly on an edge or a vertex.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, rint, when

from hexgrowth.functions.hexagon import CellFormula
from hexgrowth.functions.levels import explode_constant_rows
from hexgrowth.grid import ORIGIN_X, ORIGIN_Y, STANDARD, Level
from hexgrowth.operators.projection import PROJECTED_COLUMNS, project
from hexgrowth.operators.relational import with_columns_evaluated_once

CELL_KEY = ("level", "x", "y")

# Projected coordinates beyond this many metres are invalid, and their cell coordinates could overflow 32 bits.
MAX_COORDINATE_M = 1_000_000_000

# The JVM does not JIT-compile methods over 8000 bytes, so they run several times slower.
# The generated code for five levels stays well below that limit.
_LEVELS_PER_METHOD = 5


def with_cell(
    points: DataFrame, q: int | str, h: int | str, x_col: str = "x", y_col: str = "y"
) -> DataFrame:
    """Add the cell coordinates of each projected point. ``q`` and ``h`` give the cell size as literals or column names."""
    formula = CellFormula(f"double({q})", f"double({h})")
    return with_columns_evaluated_once(
        points, *formula.steps(), {x_col: formula.x(), y_col: formula.y()}
    )


def tag_projected(points: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Return one row per projected point and level, with ``level``, ``x`` and ``y`` columns."""
    cell_sizes = explode_constant_rows(
        {"level": level.index, "_q": level.q, "_h": level.h} for level in levels
    )
    return with_cell(points.select("*", cell_sizes), "_q", "_h").drop("_q", "_h")


def tag_levels(points: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Return one row per point and ``level``, with the cell's ``x`` and ``y`` (null if the point has no cell)."""
    return tag_projected(project(points), levels).drop(*PROJECTED_COLUMNS)


def tag_points(points: DataFrame, level: Level = STANDARD[0]) -> DataFrame:
    """Add the ``x`` and ``y`` of each point's cell at one level (null if the point has no cell)."""
    return with_cell(project(points), level.q, level.h).drop(*PROJECTED_COLUMNS)


def tag_levels_or_drop(
    points: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Apply ``tag_levels`` and drop the rows that have no cell."""
    return tag_levels(points, levels).filter(col("x").isNotNull())


def tag_points_or_drop(points: DataFrame, level: Level = STANDARD[0]) -> DataFrame:
    """Apply ``tag_points`` and drop the rows that have no cell."""
    return tag_points(points, level).filter(col("x").isNotNull())


def with_hex_pid(points: DataFrame, level: Level = STANDARD[0]) -> DataFrame:
    """Add ``hex_pid``, the string id of each point's cell at one level."""
    return tag_wide(points, [level]).withColumnRenamed(level.id_column, "hex_pid")


def tag_wide(points: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Add one string id column per level, named after its width: ``hex_pid_0_3``, ``hex_pid_0_6``, ..."""
    return _with_columns_per_level(
        points, levels, lambda level, formula: {level.id_column: formula.id()}
    )


def tag_wide_coordinates(
    points: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Add two integer columns per level, named after its width: ``x_0_3``, ``y_0_3``, ``x_0_6``, ..."""
    return _with_columns_per_level(
        points,
        levels,
        lambda level, formula: {
            f"x_{level.label}": formula.x(),
            f"y_{level.label}": formula.y(),
        },
    )


def classify_projected(
    points: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Apply ``tag_projected`` to unvalidated input and add a ``status`` of ``inside``, ``boundary`` or ``invalid``.

    The coordinates of invalid points are set to null.
    """
    validated_df = points.withColumns(
        {axis: when(_is_within_bounds(), col(axis)) for axis in PROJECTED_COLUMNS}
    )
    status = (
        when(col("easting").isNull(), "invalid")
        .when(col("x").isNull(), "boundary")
        .otherwise("inside")
    )
    return tag_projected(validated_df, levels).withColumn("status", status)


def generate_candidate_cells(
    points: DataFrame, level: Level = STANDARD[0]
) -> DataFrame:
    """Return the 18 cells around each in-bounds projected point, to identify those that share a boundary point.

    The grid repeats a pair of cells every ``6q`` by ``2h`` metres. The candidates are the pairs from the point's
    own period and the eight adjacent periods. ``relation`` is ``inside``, ``boundary`` or ``outside``.
    """
    q, h = level.q, level.h
    offsets = explode_constant_rows(
        {
            "_east": 6 * q * dx + 3 * q * pair_index,
            "_north": 2 * h * dy + h * pair_index,
        }
        for dx, dy, pair_index in product((-1, 0, 1), (-1, 0, 1), (0, 1))
    )
    period_x = ORIGIN_X + 6 * q * floor((rint("easting") - ORIGIN_X) / (6 * q))
    period_y = ORIGIN_Y + 2 * h * floor((rint("northing") - ORIGIN_Y) / (2 * h))
    dist_x = F.abs(col("easting") - (col("x") + 2 * q))
    dist_y = F.abs(col("northing") - col("y"))
    edge_margin = least(h - dist_y, 2 * q * h - h * dist_x - q * dist_y)
    return (
        points.filter(_is_within_bounds())
        .select("*", offsets)
        .withColumns(
            {
                "x": (period_x + col("_east")).cast("int"),
                "y": (period_y + col("_north")).cast("int"),
            }
        )
        .withColumn(
            "relation",
            when(edge_margin > 0, "inside")
            .when(edge_margin == 0, "boundary")
            .otherwise("outside"),
        )
        .drop("_east", "_north")
    )


def _with_columns_per_level(
    points: DataFrame,
    levels: Sequence[Level],
    build_columns: Callable[[Level, CellFormula], dict[str, str]],
) -> DataFrame:
    tagged_df = project(points)
    for batch_start in range(0, len(levels), _LEVELS_PER_METHOD):
        steps_per_level = []
        for level in levels[batch_start : batch_start + _LEVELS_PER_METHOD]:
            formula = CellFormula(f"{level.q}D", f"{level.h}D", f"_{level.label}_")
            steps_per_level.append([*formula.steps(), build_columns(level, formula)])
        tagged_df = with_columns_evaluated_once(
            tagged_df, *(reduce(or_, step) for step in zip(*steps_per_level))
        )
    return tagged_df.drop(*PROJECTED_COLUMNS)


def _is_within_bounds() -> Column:
    return (F.abs("easting") <= MAX_COORDINATE_M) & (
        F.abs("northing") <= MAX_COORDINATE_M
    )
