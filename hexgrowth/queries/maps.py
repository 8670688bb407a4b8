"""Web map queries: request parsing, viewport cell lookups, styling and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hexgrowth.functions import cell_ids
from hexgrowth.functions.boxes import BOX_COLUMNS
from hexgrowth.functions.measures import is_new
from hexgrowth.grid import BASELINE_YEAR, STANDARD
from hexgrowth.operators import maps, requests, summaries, viewports
from hexgrowth.operators.addresses import preview_rows
from hexgrowth.operators.box_sums import estimate_in_boxes
from hexgrowth.operators.cells import with_polygon
from hexgrowth.operators.growth import COUNT_COLUMNS, MEASURE_COLUMNS, look_up_cells
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.plans.serving import answer_viewports, export_features, export_tiles
from hexgrowth.queries.inputs import Inputs
from hexgrowth.workspace import materialize


def viewport_filter(
    spark: SparkSession,
    data_dir: str,
    box: tuple[float, float, float, float] = (150.38, -32.66, 150.44, -32.62),
    zoom: int = 13,
) -> DataFrame:
    """Write the growth cells and return those visible in ``box`` (west, south, east, north) at ``zoom``."""
    visible_cells = Inputs(spark, data_dir).stored_growth().read_view(*box, zoom)
    return visible_cells.select(
        "x", "y", cell_ids.encode().alias("hex_pid"), "percent", "difference"
    )


def viewport_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid viewport to its visible growth cells."""
    visible_cells = _get_visible_cells(Inputs(spark, data_dir))
    return visible_cells.select(
        "request_id",
        *CELL_KEY,
        cell_ids.encode().alias("hex_pid"),
        "percent",
        "difference",
    )


def viewport_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the choropleth style of each visible cell, based on its viewport's theme."""
    styled_cells = maps.with_style(_get_visible_cells(Inputs(spark, data_dir)))
    return styled_cells.select(
        "request_id", *CELL_KEY, "metric", "class_index", "colour", "opacity", "label"
    )


def viewport_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the GeoJSON response for each valid viewport from the stored growth tables."""
    inputs = Inputs(spark, data_dir)
    inputs.stored_growth()
    responses = answer_viewports(inputs["viewports"], inputs.target)
    return responses.select("request_id", "decimals", "feature_count", "geojson")


def resolve_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each valid viewport's grid level and precision, without clamping its zoom to the supported range."""
    views = requests.get_valid_views(Inputs(spark, data_dir)["viewports"], clamp=False)
    return views.select("request_id", "zoom", "level", "width_m", "decimals")


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid viewport and GeoJSON feature, which scales to bounding boxes of any size."""
    inputs = Inputs(spark, data_dir)
    features = maps.build_view_features(
        requests.get_valid_views(inputs["viewports"]), inputs.map_cells()
    )
    return features.select("request_id", *CELL_KEY, "feature")


def viewport_address_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid viewport's exact growth, counted from address points, with the sum over its visible cells."""
    inputs = Inputs(spark, data_dir)
    totals = viewports.compare_true_and_shown_growth(
        requests.get_valid_views(inputs["viewports"]), inputs.addresses()
    )
    return totals.select("request_id", *COUNT_COLUMNS, "difference", "shown_difference")


def lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored growth metrics for each watch list entry."""
    inputs = Inputs(spark, data_dir)
    return look_up_cells(inputs.watch_list(), inputs.stored_growth().read()).select(
        "watch_id", "status", *MEASURE_COLUMNS
    )


def preview_cells(
    spark: SparkSession, data_dir: str, level: int = 0, count: int = 1000
) -> DataFrame:
    """Return the first ``count`` stored growth cells of a level, ordered west to east."""
    cells = Inputs(spark, data_dir).stored_growth().read().filter(col("level") == level)
    return preview_rows(cells.select("x", "y", *MEASURE_COLUMNS), ["x", "y"], count)


def parse_map_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the access log, extracting bounding box, zoom, level and precision where available."""
    parsed_requests = requests.parse_requests(Inputs(spark, data_dir)["request_log"])
    return parsed_requests.select(
        "log_id", "status", *BOX_COLUMNS, "zoom", "level", "width_m", "decimals"
    ).distinct()


def cell_view_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view count, visitor count and last view time of each growth cell."""
    inputs = Inputs(spark, data_dir)
    demand = viewports.compute_view_demand(
        requests.extract_logged_views(inputs["request_log"]), inputs.map_cells()
    )
    return demand.select(*CELL_KEY, "difference", "views", "visitors", "last_viewed_at")


def approx_viewport_totals(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Estimate the new address count in each logged viewport, with the error at each edge below ``tolerance``."""
    inputs = Inputs(spark, data_dir)
    boxes = requests.extract_logged_views(inputs["request_log"]).select(
        "log_id", *BOX_COLUMNS
    )
    estimates = estimate_in_boxes(
        boxes, inputs.addresses().filter(is_new(BASELINE_YEAR)), ["copies"], tolerance
    )
    return estimates.select("log_id", col("copies").alias("new_addresses"))


def geojson_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the growth cells as newline-delimited GeoJSON and return the features with their cell keys."""
    inputs = Inputs(spark, data_dir)
    features = materialize(
        maps.with_feature(with_polygon(inputs.growth_cells())).select(
            *CELL_KEY, "feature"
        )
    )
    export_features(features, f"{inputs.target}/features")
    return features


def map_tile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the GeoJSON for each web map tile that contains growth cells."""
    inputs = Inputs(spark, data_dir)
    return export_tiles(
        with_polygon(inputs.growth_cells()), f"{inputs.target}/tiles"
    ).read()


def class_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legend for each zoom and theme, with summary statistics per colour class."""
    return maps.build_legend(Inputs(spark, data_dir).growth_cells()).select(
        "zoom",
        "metric",
        "class_index",
        "colour",
        "cells",
        "new_addresses",
        "min_value",
        "max_value",
    )


def approx_class_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantile breaks for seven colour classes per level and metric, to replace the fixed breaks."""
    return maps.compute_quantile_breaks(Inputs(spark, data_dir).growth_cells())


def dot_map_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample up to 20 addresses per 1.2 km cell, with sampling weights, for a dot map."""
    sample = summaries.sample_points_per_cell(
        Inputs(spark, data_dir)["address_principals"], STANDARD[2], 20, seed
    )
    return sample.select("gid", "x", "y", "latitude", "longitude", "weight")


def _get_visible_cells(inputs: Inputs) -> DataFrame:
    return viewports.join_views_to_cells(
        requests.get_valid_views(inputs["viewports"]), inputs.map_cells()
    )
