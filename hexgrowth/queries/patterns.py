"""Queries for spatial growth patterns: clustering, connectivity and spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from hexgrowth.grid import BASELINE_YEAR, STANDARD
from hexgrowth.operators import districts, estates, frontier, neighbourhoods, regions
from hexgrowth.operators.nearest import with_nearest
from hexgrowth.operators.projection import (
    PROJECTED_COLUMNS,
    has_valid_coordinates,
    project,
)
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.queries.inputs import Inputs
from hexgrowth.workspace import materialize

_FINEST_LEVELS = STANDARD[:1]


def neighbour_smoothed_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each 0.3 km cell's growth over all cells within a grid distance of two."""
    return neighbourhoods.compute_smoothed_growth(
        Inputs(spark, data_dir).cell_counts(_FINEST_LEVELS), _FINEST_LEVELS
    ).drop("level")


def growth_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells at every level whose neighbourhood has significantly more new addresses than average."""
    return neighbourhoods.find_hot_spots(Inputs(spark, data_dir).cell_counts())


def growth_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation of growth at each level."""
    return neighbourhoods.compute_autocorrelation(Inputs(spark, data_dir).cell_counts())


def infill_fringe_leapfrog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new addresses per locality and year, split by whether their 0.3 km cell or a neighbour was already developed."""
    return neighbourhoods.classify_development(Inputs(spark, data_dir).addresses())


def nearest_baseline_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new address, return the nearest address that existed in 2012 and the distance to it."""
    projected_points = project(
        Inputs(spark, data_dir).first_dated_points().filter(has_valid_coordinates())
    )
    points = materialize(
        projected_points.select(
            "gid",
            *PROJECTED_COLUMNS,
            (year("date_created") > BASELINE_YEAR).alias("is_new"),
        )
    )
    matches = with_nearest(points.filter("is_new"), points.filter("NOT is_new"), "gid")
    return matches.select("gid", col("nearest").alias("nearest_gid"), "distance_m")


def growth_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each growth cell with its region, a connected component of adjacent growth cells."""
    labelled_cells = regions.growth_regions(
        Inputs(spark, data_dir).growth_cells().select(*CELL_KEY, "difference")
    )
    return labelled_cells.select(
        *CELL_KEY, "region_x", "region_y", "region_cells", "region_difference"
    )


def growth_region_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exterior ring and holes of each growth region."""
    return regions.region_outlines(Inputs(spark, data_dir).growth_cells())


def balanced_districts(
    spark: SparkSession, data_dir: str, district_size: int = 100
) -> DataFrame:
    """Split the cells of each large growth region into contiguous districts of roughly equal growth.

    The target is ``district_size`` new addresses per district at 0.3 km, and quadruples with each coarser level.
    """
    labelled_cells = regions.growth_regions(
        Inputs(spark, data_dir).growth_cells().select(*CELL_KEY, "difference")
    )
    return districts.balanced_districts(labelled_cells, district_size)


def frontier_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far development has spread from the 2012 built-up area, measured in 0.3 km cells."""
    return frontier.frontier_steps(Inputs(spark, data_dir).cell_counts(_FINEST_LEVELS))


def growth_peak_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment growth into separate developments by assigning each growing 0.3 km cell to its local maximum."""
    basins = regions.peak_basins(
        Inputs(spark, data_dir).cell_counts(_FINEST_LEVELS), _FINEST_LEVELS
    )
    return basins.select(
        "x", "y", "peak_x", "peak_y", "moves", "basin_cells", "basin_difference"
    )


def new_estate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect housing estates by density-based clustering of new addresses, independently of the grid."""
    points = Inputs(spark, data_dir).first_dated_points()
    return estates.cluster_sites(points.filter(year("date_created") > BASELINE_YEAR))
