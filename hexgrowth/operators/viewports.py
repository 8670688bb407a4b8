"""Spatial joins between map views and the growth cells they display.

``views`` have a ``level`` and a bounding box with ordered sides. ``cells`` are growth cells with polygons; they
are read more than once, so pass a stored or materialized table.

Cells are grouped into blocks of at most 256. Each view is joined first to the blocks whose bounds it intersects,
then to their cells. Both steps are equi-joins whose cost scales with the number of matches, and per-view
aggregations skip the second step for blocks that the view fully covers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    when,
)

from hexgrowth.functions import cell_ids
from hexgrowth.functions.boxes import (
    BOUNDS_COLUMNS,
    BOX_COLUMNS,
    bounds_intersect_box,
    box_spans_cell,
    edges_intersect_box,
    polygon_intersects_box,
    is_ring_complete,
)
from hexgrowth.functions.levels import level_attribute
from hexgrowth.functions.measures import is_baseline
from hexgrowth.grid import BASELINE_YEAR, STANDARD, Level
from hexgrowth.operators.box_sums import sum_in_boxes
from hexgrowth.operators.cells import with_polygon
from hexgrowth.operators.growth import growth_cells, with_growth
from hexgrowth.operators.projection import POSITION_COLUMNS, has_valid_coordinates
from hexgrowth.operators.relational import (
    skew_join,
    with_salt,
    with_columns_evaluated_once,
)
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.workspace import materialize, get_target_task_count

VIEW_KEY = ("level", *BOX_COLUMNS)
BLOCK_KEY = ("level", "_block")

_BLOCK_SIDE = 16
_METRES_PER_DEGREE = 111_000

# Number of 64-bit words needed to store one bit per cell of a block.
_BITMAP_WORDS_PER_BLOCK = _BLOCK_SIDE**2 // 64

# Each tier of the block index has tiles 2**2 times as wide as the tier below.
_TIER_BITS = 2

# Measured in blocks; roughly the width of a screen.
_MIN_COARSE_BOX_SIZE = 8

_TOP_CELL_SORT_KEY = "struct(-difference AS rank, x, y)"


def filter_cells_in_box(
    cells: DataFrame, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Return the cells whose polygon intersects a bounding box. The bounds predicate is pushed down to the scan."""
    if not all(map(math.isfinite, (west, south, east, north))):
        raise ValueError(
            f"the bounds of a box must be finite, not {(west, south, east, north)}"
        )
    (west, east), (south, north) = sorted((west, east)), sorted((south, north))
    box = {
        side: lit(float(value))
        for side, value in zip(BOX_COLUMNS, (west, south, east, north))
    }
    return (
        cells.withColumns(box)
        .filter(bounds_intersect_box() & is_ring_complete() & polygon_intersects_box())
        .drop(*box)
    )


def join_views_to_cells(
    views: DataFrame, cells: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Join each view to the cells at its level whose polygon intersects its box, keeping the columns of both."""
    cells = assign_blocks(cells, levels)
    return join_block_cells(
        join_views_to_blocks(views, cells, levels).select(*views.columns, "_block"),
        cells,
    )


def summarise_views(
    views: DataFrame, cells: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Add each view's count of visible ``cells``, their total ``new_addresses`` and the id of the cell with the most.

    Duplicate views, such as the map's default view, are computed only once.
    """
    cells = assign_blocks(cells, levels)
    view_blocks = join_views_to_blocks(
        views.select(*VIEW_KEY).distinct(), cells, levels
    )
    is_covered = expr(
        "west <= min_lon AND max_lon <= east AND south <= min_lat AND max_lat <= north"
    )
    partial_block_cells = join_block_cells(
        view_blocks.filter(~is_covered).select(*VIEW_KEY, "_block"), cells
    )
    summary_df = (
        partial_block_cells.selectExpr(
            *VIEW_KEY, "1L AS cells", "difference", f"{_TOP_CELL_SORT_KEY} AS top"
        )
        .unionByName(
            view_blocks.filter(is_covered).select(
                *VIEW_KEY, "cells", "difference", "top"
            )
        )
        .groupBy(*VIEW_KEY)
        .agg(
            F.sum("cells").alias("cells"),
            F.sum("difference").alias("new_addresses"),
            F.min("top").alias("top"),
        )
        .select(
            *VIEW_KEY,
            "cells",
            "new_addresses",
            cell_ids.encode("top.x", "top.y").alias("top_hex_pid"),
        )
    )
    return skew_join(views, summary_df, VIEW_KEY, "left").fillna(
        0, ["cells", "new_addresses"]
    )


def compare_true_and_shown_growth(
    views: DataFrame,
    addresses: DataFrame,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Add the growth computed from the dated addresses in each view's box, and the ``shown_difference`` of its cells.

    The two differ because cells extend beyond the box and cells below the growth threshold are not shown.
    """
    addresses = materialize(
        addresses.filter(has_valid_coordinates()).select(
            *POSITION_COLUMNS, "year_added", "copies"
        )
    )
    cells = materialize(
        with_polygon(growth_cells(addresses, levels, baseline_year), levels)
    )
    copies = col("copies")
    weights = {
        "count_baseline": when(is_baseline(baseline_year), copies).otherwise(0),
        "count_current": copies,
    }
    shown_df = summarise_views(views, cells, levels).selectExpr(
        *views.columns, "new_addresses AS shown_difference"
    )
    return with_growth(
        skew_join(
            shown_df,
            sum_in_boxes(views, addresses.withColumns(weights), list(weights)),
            BOX_COLUMNS,
        )
    )


def compute_view_demand(
    views: DataFrame, cells: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Add each cell's number of ``views``, number of distinct ``visitors`` and ``last_viewed_at`` timestamp.

    Only the sides of a box that cut through a block affect which of its cells match. Extending the other sides to
    the coordinate limits makes most of a visitor's views of a block identical, so they are pre-aggregated before
    the join to its cells.

    The cells a visitor saw in a block are aggregated into one bitmap, which avoids storing or shuffling
    (cell, visitor) pairs. A cell's visitor count is the number of bitmaps with its bit set.
    """
    block_cells = assign_blocks(cells, levels)
    normalized_sides = {
        "west": expr("IF(west <= min_lon, -180D, west)"),
        "south": expr("IF(south <= min_lat, -90D, south)"),
        "east": expr("IF(east >= max_lon, 180D, east)"),
        "north": expr("IF(north >= max_lat, 90D, north)"),
    }
    aggregated_views = (
        join_views_to_blocks(
            views.select(*VIEW_KEY, "visitor_id", "requested_at"), block_cells, levels
        )
        .withColumns(normalized_sides)
        .groupBy(*VIEW_KEY, "_block", "visitor_id")
        .agg(count("*").alias("views"), F.max("requested_at").alias("last"))
    )
    view_cells = join_block_cells(aggregated_views, block_cells).withColumns(
        _block_and_bit_columns(levels)
    )
    bitmap_words = [
        expr(f"bit_or(IF(_bit >> 6 = {i}, 1L << (_bit & 63), 0L))")
        for i in range(_BITMAP_WORDS_PER_BLOCK)
    ]
    grouped_df = view_cells.groupingSets(
        [[*BLOCK_KEY, "_bit"], [*BLOCK_KEY, "visitor_id"]],
        *BLOCK_KEY,
        "_bit",
        "visitor_id",
    ).agg(
        F.sum("views").alias("views"),
        F.max("last").alias("last"),
        array(*bitmap_words).alias("words"),
    )
    demand_df = (
        grouped_df.selectExpr(
            "* EXCEPT (_bit, words)",
            "_bit IS NOT NULL AS is_cell",
            "posexplode(words) AS (n, word)",
        )
        .filter("word != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(word, place) = 1")
        .groupBy(*BLOCK_KEY, expr("64 * n + place").alias("_bit"))
        .agg(
            expr("sum(views) FILTER (WHERE is_cell)").alias("views"),
            count("visitor_id").alias("visitors"),
            expr("max(last) FILTER (WHERE is_cell)").alias("last_viewed_at"),
        )
    )
    joined_df = cells.withColumns(_block_and_bit_columns(levels)).join(
        demand_df, [*BLOCK_KEY, "_bit"], "left"
    )
    return joined_df.drop("_block", "_bit").fillna(0, ["views", "visitors"])


def assign_blocks(cells: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Keep the cells that have a complete polygon ring and add their ``_block`` id."""
    return cells.filter(is_ring_complete()).withColumn(
        "_block", _block_and_bit_columns(levels)["_block"]
    )


def join_views_to_blocks(
    views: DataFrame, cells: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Join each view to the blocks whose bounds intersect its box, adding each block's bounds and totals.

    ``cells`` must come from ``assign_blocks``. Exploding a global box at street level into the smallest tiles
    would produce millions of rows. Instead, blocks are indexed by tile at every tier, and each view looks up at
    most nine tiles at the tier that fits its size.
    """
    blocks = cells.groupBy(*BLOCK_KEY).agg(
        *(
            agg_func(bound).alias(bound)
            for bound, agg_func in zip(BOUNDS_COLUMNS, (F.min, F.min, F.max, F.max))
        ),
        count("*").alias("cells"),
        F.sum("difference").alias("difference"),
        F.min(expr(_TOP_CELL_SORT_KEY)).alias("top"),
    )
    max_tiles_per_axis = math.ceil(
        360 * _METRES_PER_DEGREE / (3 * _BLOCK_SIDE * min(level.q for level in levels))
    )
    all_tiers_expr = f"explode(sequence(0, {max_tiles_per_axis.bit_length() + _TIER_BITS}, {_TIER_BITS}))"
    span_expr = "greatest(_view.east - _view.west, _view.north - _view.south, 2)"
    view_tier_expr = f"int({_TIER_BITS} * ceil(log2({span_expr} / 2) / {_TIER_BITS}))"
    block_tiles = _explode_to_tiles(
        blocks, levels, "_bounds", BOUNDS_COLUMNS, all_tiers_expr
    )
    view_tiles = _explode_to_tiles(views, levels, "_view", BOX_COLUMNS, view_tier_expr)
    # Keep each pair only in the tile containing the south-west corner of its overlap, which avoids a distinct().
    return (
        view_tiles.join(block_tiles, ["level", "_shift", "_column", "_row"])
        .filter("greatest(_view.west, _bounds.west) >> _shift = _column")
        .filter("greatest(_view.south, _bounds.south) >> _shift = _row")
        .filter(bounds_intersect_box())
        .drop("_view", "_bounds", "_shift", "_column", "_row")
    )


def join_block_cells(
    view_blocks: DataFrame, cells: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join each (view, ``_block``) pair to the cells in that block whose polygon intersects the view's box.

    Each pair fans out to hundreds of cells, so hot blocks are salted and replicated across tasks. The join
    compares only keys and bounds, in generated code; edge intersection is tested afterwards, at the box's corners.
    """
    join_keys = [*BLOCK_KEY, *also_on]
    salted_df, hot_keys = with_salt(view_blocks, join_keys)
    salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    replicated_cells = cells.join(hot_keys, join_keys, "left").select(
        *cells.columns, salts.alias("_salt")
    )
    repartitioned_df = salted_df.repartition(
        get_target_task_count(cells.sparkSession), *join_keys, "_salt"
    )
    candidates_df = repartitioned_df.join(
        replicated_cells, [*join_keys, "_salt"]
    ).filter(bounds_intersect_box())
    flagged_df = with_columns_evaluated_once(
        candidates_df, {"_is_spanned": box_spans_cell()}
    )
    return flagged_df.filter(col("_is_spanned") | edges_intersect_box()).drop(
        "_block", "_salt", "_is_spanned"
    )


def coarse_box_key(levels: Sequence[Level] = STANDARD) -> list[Column]:
    """Return integer key columns that bucket a view's box by size and position.

    The bucket's width and height are the box's, each rounded up to the minimum size times a power of four. Views
    with the same level and key all lie within twice that width and height.
    """
    min_size_degrees = _MIN_COARSE_BOX_SIZE * _block_width_degrees(levels)
    key_columns = []
    for sides, limit in ((("west", "east"), 180), (("south", "north"), 90)):
        start, end = (
            expr(f"greatest(-{limit}D, least({limit}D, {side}))") / min_size_degrees
            for side in sides
        )
        exponent = ceil(log(4.0, greatest(end - start, lit(1.0))))
        key_columns += [exponent, floor(start / F.pow(4.0, exponent))]
    return key_columns


def _block_and_bit_columns(levels: Sequence[Level]) -> dict[str, Column]:
    """Return expressions for a cell's ``_block`` id and ``_bit``, its index within that block."""
    column_index = floor(col("x") / (3 * level_attribute(levels, "q").cast("long")))
    row_index = floor(col("y") / (2 * level_attribute(levels, "h").cast("long")))
    return {
        "_block": floor(column_index / _BLOCK_SIDE) * 2**32
        + floor(row_index / _BLOCK_SIDE),
        "_bit": (
            pmod(column_index, _BLOCK_SIDE) * _BLOCK_SIDE + pmod(row_index, _BLOCK_SIDE)
        ).cast("int"),
    }


def _block_width_degrees(levels: Sequence[Level]) -> Column:
    return level_attribute(levels, "q") * (3 * _BLOCK_SIDE / _METRES_PER_DEGREE)


def _explode_to_tiles(
    df: DataFrame,
    levels: Sequence[Level],
    range_col: str,
    sides: Sequence[str],
    shift_expr: str,
) -> DataFrame:
    """Explode each bounding box, given in degrees, into one row per tile it intersects.

    Tiles are ``2**shift_expr`` times as wide as a block. The struct column ``range_col`` holds the box's range of
    tile indexes at the finest tier.
    """
    range_fields = ", ".join(
        f"int((greatest(-{limit}D, least({limit}D, {side})) + {limit}) / _degrees) AS {field}"
        for side, limit, field in zip(sides, (180, 90, 180, 90), BOX_COLUMNS)
    )
    return (
        with_columns_evaluated_once(
            df,
            {"_degrees": _block_width_degrees(levels)},
            {range_col: f"struct({range_fields})"},
        )
        .selectExpr("*", f"{shift_expr} AS _shift")
        .selectExpr(
            "*",
            f"explode(sequence({range_col}.west >> _shift, {range_col}.east >> _shift)) AS _column",
        )
        .selectExpr(
            "*",
            f"explode(sequence({range_col}.south >> _shift, {range_col}.north >> _shift)) AS _row",
        )
    )
