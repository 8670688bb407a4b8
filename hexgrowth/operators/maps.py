"""Web map outputs: GeoJSON for views and tiles, cell styles and the legend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    atan,
    col,
    collect_list,
    concat_ws,
    count,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    pi,
    posexplode,
    sequence,
    sinh,
    sort_array,
    struct,
)

from hexgrowth.functions import cell_ids, geojson, styling
from hexgrowth.functions.boxes import (
    BOUNDS_COLUMNS,
    any_bounds_intersect_box,
    bounds_intersect_box,
    filter_cells_intersecting_box,
    polygon_intersects_box,
    is_ring_complete,
)
from hexgrowth.functions.zoom import (
    FINEST_LEVEL_ZOOM,
    MAP_ZOOMS,
    decimals_for_zoom,
    level_for_zoom,
)
from hexgrowth.grid import STANDARD, Ladder
from hexgrowth.operators.relational import (
    fill_missing_groups,
    with_salt,
    with_columns_evaluated_once,
)
from hexgrowth.operators.viewports import (
    BLOCK_KEY,
    VIEW_KEY,
    join_views_to_blocks,
    assign_blocks,
    join_block_cells,
    coarse_box_key,
)
from hexgrowth.workspace import materialize, get_target_task_count

TILE_KEY = ("zoom", "tile_x", "tile_y")

# Padding around a cell's bounds, as a fraction of a tile, so that rounding error cannot exclude a candidate tile.
_TILE_MARGIN = 1e-6


def with_feature(cells: DataFrame) -> DataFrame:
    """Add each cell's GeoJSON ``feature``, at the precision required by the first zoom that displays its level."""
    return cells.withColumn(
        "feature", geojson.feature(decimals_for_zoom(FINEST_LEVEL_ZOOM - col("level")))
    )


def build_view_features(
    views: DataFrame, cells: DataFrame, ladder: Ladder = STANDARD
) -> DataFrame:
    """Return the rows of ``join_views_to_cells`` with each cell's ``feature`` at the view's ``decimals``.

    Each feature is serialised once per precision requested for its block, regardless of how many views show it.
    """
    cells = assign_blocks(cells, ladder)
    blocks = materialize(
        join_views_to_blocks(views, cells, ladder).select(*views.columns, "_block")
    )
    return join_block_cells(
        blocks, _build_block_features(blocks, cells), also_on=["decimals"]
    )


def build_view_collections(
    views: DataFrame, cells: DataFrame, ladder: Ladder = STANDARD
) -> DataFrame:
    """Add each view's FeatureCollection as ``geojson``, and its ``feature_count``.

    Each collection is a single column value, so for boxes far larger than a screen use ``build_view_features``,
    which returns rows. Views of similar location and size share a join key (``_question``). Candidate cells are
    collected once per key and then filtered per view, so a feature is shuffled once per key rather than once per
    view, and the finished collections are never shuffled. Hot keys are salted to spread them across tasks.
    """
    num_tasks = get_target_task_count(views.sparkSession)
    cells = assign_blocks(cells, ladder)
    keyed_views = views.withColumn(
        "_place", concat_ws(" ", "level", "decimals", *coarse_box_key(ladder))
    )
    salted_views = with_salt(keyed_views, ["_place"])[0].selectExpr(
        "*", "concat_ws(' ', _place, _salt) AS _question"
    )
    blocks = join_views_to_blocks(
        salted_views.select(*VIEW_KEY, "decimals", "_question"), cells, ladder
    )
    requested_blocks = materialize(
        blocks.select(*BLOCK_KEY, "decimals", "_question").distinct()
    )
    cell_struct = struct(
        cell_ids.encode().alias("id"), "feature", *BOUNDS_COLUMNS, "ring"
    )
    cells_by_key = (
        requested_blocks.join(
            _build_block_features(requested_blocks, cells), [*BLOCK_KEY, "decimals"]
        )
        .repartition(num_tasks, "_question")
        .groupBy("_question")
        .agg(sort_array(collect_list(cell_struct)).alias("_cells"))
        .withColumnRenamed("_question", "_answered")
    )
    # The array predicate disables whole-stage codegen for the join, which would buffer a copy of the array per view.
    join_condition = (col("_question") == col("_answered")) & any_bounds_intersect_box(
        "_cells"
    )
    joined = (
        salted_views.repartition(num_tasks, "_question")
        .hint("shuffle_hash")
        .join(cells_by_key, join_condition, "left")
    )
    visible_features = joined.select(
        *views.columns,
        filter_cells_intersecting_box("_cells")["feature"].alias("_shown"),
    )
    return visible_features.select(
        *views.columns,
        array_size("_shown").cast("long").alias("feature_count"),
        geojson.feature_collection(col("_shown")).alias("geojson"),
    ).fillna({"feature_count": 0, "geojson": geojson.EMPTY_COLLECTION})


def build_tile_collections(cells: DataFrame, ladder: Ladder = STANDARD) -> DataFrame:
    """Build a FeatureCollection for every non-empty Web Mercator tile at every map zoom."""
    features = with_columns_evaluated_once(
        _explode_zooms(cells.filter(is_ring_complete()), ladder),
        {"_decimals": decimals_for_zoom(col("zoom"))},
        {"feature": geojson.feature(col("_decimals"))},
    )
    tiles_per_axis = F.pow(2.0, "zoom")

    def explode_tile_range(start: Column, end: Column) -> Column:
        first = floor(start * tiles_per_axis - _TILE_MARGIN)
        last = floor(end * tiles_per_axis + _TILE_MARGIN)
        return explode(
            sequence(
                *(
                    greatest(lit(0), least(n, tiles_per_axis - 1)).cast("int")
                    for n in (first, last)
                )
            )
        )

    candidates = features.withColumn(
        "tile_x",
        explode_tile_range(
            _lon_to_mercator_x("min_lon"), _lon_to_mercator_x("max_lon")
        ),
    ).withColumn(
        "tile_y",
        explode_tile_range(
            _lat_to_mercator_y("max_lat"), _lat_to_mercator_y("min_lat")
        ),
    )
    tile_bounds = {
        "west": _mercator_x_to_lon(col("tile_x") / tiles_per_axis),
        "south": _mercator_y_to_lat((col("tile_y") + 1) / tiles_per_axis),
        "east": _mercator_x_to_lon((col("tile_x") + 1) / tiles_per_axis),
        "north": _mercator_y_to_lat(col("tile_y") / tiles_per_axis),
    }
    return _collect_features(
        with_columns_evaluated_once(candidates, tile_bounds).filter(
            bounds_intersect_box() & polygon_intersects_box()
        ),
        TILE_KEY,
    )


def with_style(cells: DataFrame) -> DataFrame:
    """Add the metric, class, colour, opacity and hover label for each cell's ``zoom`` and ``theme``."""
    metric = col("metric")
    class_index = col("class_index")
    return (
        cells.withColumn("metric", styling.metric_for_theme(col("theme")))
        .withColumn("class_index", styling.class_index(metric, col("zoom")))
        .withColumns(
            {
                "colour": styling.colour(metric, class_index),
                "opacity": styling.opacity(class_index),
                "label": styling.label(metric),
            }
        )
    )


def build_legend(cells: DataFrame, ladder: Ladder = STANDARD) -> DataFrame:
    """Return the colour, cell count, new address count and value range for every zoom, metric and class."""
    metric = col("metric")
    class_stats = (
        _explode_metrics(_explode_zooms(cells, ladder))
        .groupBy(
            "zoom",
            "metric",
            styling.class_index(metric, col("zoom")).alias("class_index"),
        )
        .agg(
            count("*").alias("cells"),
            F.sum("difference").alias("new_addresses"),
            F.min(styling.metric_value(metric)).alias("min_value"),
            F.max(styling.metric_value(metric)).alias("max_value"),
        )
    )
    class_indices = range(len(styling.CLASS_BREAKS) + 1)
    legend = fill_missing_groups(
        class_stats,
        ["cells", "new_addresses"],
        zoom=MAP_ZOOMS,
        metric=styling.METRICS,
        class_index=class_indices,
    )
    return legend.withColumn("colour", styling.colour(metric, col("class_index")))


def compute_quantile_breaks(
    cells: DataFrame, num_classes: int = 7, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantile class breaks per level and metric, using a mergeable sketch."""
    quantiles = [index / num_classes for index in range(1, num_classes)]
    breaks = percentile_approx(
        styling.metric_value(col("metric")), quantiles, round(1 / rank_error)
    )
    return (
        _explode_metrics(cells)
        .groupBy("level", "metric")
        .agg(count("*").alias("cells"), breaks.alias("breaks"))
        .select(
            "level",
            "metric",
            "cells",
            posexplode("breaks").alias("offset", "break_value"),
        )
        .select(
            "level",
            "metric",
            (col("offset") + 1).alias("break_index"),
            "cells",
            "break_value",
        )
    )


def _explode_metrics(cells: DataFrame) -> DataFrame:
    return cells.withColumn("metric", explode(lit(list(styling.METRICS))))


def _explode_zooms(cells: DataFrame, ladder: Ladder) -> DataFrame:
    exploded = cells.withColumn("zoom", explode(lit(list(MAP_ZOOMS))))
    return exploded.filter(col("level") == level_for_zoom(col("zoom"), len(ladder)))


def _build_block_features(blocks: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cells in ``blocks``, with one ``feature`` row per ``decimals`` value requested for their block."""
    requested_cells = cells.join(
        blocks.select(*BLOCK_KEY, "decimals").distinct(), list(BLOCK_KEY)
    )
    repartitioned = requested_cells.repartition(
        get_target_task_count(cells.sparkSession), "x", "y"
    )
    return materialize(
        repartitioned.withColumn("feature", geojson.feature(col("decimals")))
    )


def _collect_features(features: DataFrame, key: Sequence[str]) -> DataFrame:
    sorted_features = sort_array(
        collect_list(struct(cell_ids.encode().alias("id"), "feature"))
    )["feature"]
    return features.groupBy(*key).agg(
        count("*").alias("feature_count"),
        geojson.feature_collection(sorted_features).alias("geojson"),
    )


def _lon_to_mercator_x(lon: str) -> Column:
    """Convert longitude to normalised Web Mercator x. Both axes run from 0 to 1, starting in the north-west."""
    return (col(lon) + 180) / 360


def _lat_to_mercator_y(lat: str) -> Column:
    return expr(
        f"(1 - asinh(tan(radians(greatest(-89D, least(89D, {lat}))))) / pi()) / 2"
    )


def _mercator_x_to_lon(world_x: Column) -> Column:
    return 360 * world_x - 180


def _mercator_y_to_lat(world_y: Column) -> Column:
    return degrees(atan(sinh(pi() * (1 - 2 * world_y))))
