"""Reporting queries that aggregate growth by cell, year, locality and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hexgrowth.grid import STANDARD
from hexgrowth.operators import cells, growth, reports, summaries
from hexgrowth.operators.growth import MEASURE_COLUMNS
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.queries.inputs import Inputs


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baseline, new and undated addresses per non-empty cell at every level, without applying the threshold."""
    counts = Inputs(spark, data_dir).cell_counts()
    return counts.select(
        *CELL_KEY,
        "count_baseline",
        "count_new",
        "count_undated",
        "count_current",
        "difference",
    )


def growth_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth metrics of each non-empty cell and flag those that exceed the growth threshold."""
    return (
        Inputs(spark, data_dir)
        .cell_counts()
        .select(
            *CELL_KEY,
            *MEASURE_COLUMNS,
            growth.exceeds_growth_threshold().alias("is_growth"),
        )
    )


def growth_between_years(
    spark: SparkSession, data_dir: str, baseline_year: int = 2012, end_year: int = 2015
) -> DataFrame:
    """Return the cells that grew between the end of ``baseline_year`` and the end of ``end_year``."""
    return growth.growth_cells(
        Inputs(spark, data_dir).addresses(), STANDARD, baseline_year, end_year
    )


def cell_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly additions, address stock and growth rate per 1.2 km cell for 2013 to 2018, for an animated map."""
    return reports.compute_yearly_series(
        Inputs(spark, data_dir).addresses(), STANDARD[2], range(2013, 2019)
    )


def growth_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shown and suppressed growth across baseline years 2008 to 2017 and threshold factors 1, 2 and 4."""
    return reports.compute_threshold_sensitivity(
        Inputs(spark, data_dir).addresses(), range(2008, 2018), (1, 2, 4)
    )


def top_growth_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cells per level by absolute and by percentage growth, with their main locality."""
    top_cells = reports.rank_top_cells(Inputs(spark, data_dir).addresses(), 20)
    return top_cells.select(
        "level",
        "metric",
        "position",
        "x",
        "y",
        "difference",
        "percent",
        "locality_name",
    )


def locality_growth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up growth by locality, by state and overall, including how much is shown at the finest map level."""
    rollup = reports.roll_up_localities(Inputs(spark, data_dir).addresses())
    return rollup.select(
        "scope", "state_code", "locality_pid", *MEASURE_COLUMNS, "mapped_new"
    )


def net_stock_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new addresses minus addresses retired since 2012, per cell at every level."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_net_stock_change(
        inputs.addresses(), inputs["address_history"]
    )


def level_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an address-weighted crosswalk for reallocating metrics from each level to the next."""
    return cells.build_level_crosswalk(Inputs(spark, data_dir)["address_principals"])


def place_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure urban sprawl by counting baseline and new addresses in 2 km bands around the nearest bookmarked centre."""
    inputs = Inputs(spark, data_dir)
    band_counts = reports.count_by_distance_band(inputs.addresses(), inputs["places"])
    return band_counts.select(
        "place_id",
        "place_name",
        "band",
        "count_baseline",
        "difference",
        "cumulative_new_share",
    )


def vertical_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each 1.2 km cell's growth by site size: houses, small blocks and towers."""
    return reports.compute_growth_by_site_size(
        Inputs(spark, data_dir).addresses(), STANDARD[2]
    )


def adaptive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a multi-resolution map by assigning each address to its smallest cell with at least 50 addresses."""
    assigned_cells = reports.assign_adaptive_cells(
        Inputs(spark, data_dir).addresses(), 50
    )
    return assigned_cells.select(*CELL_KEY, "assigned", "assigned_new", "count_current")


def approx_streets_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct streets with new addresses per cell, to distinguish broad development from a single project."""
    return summaries.estimate_streets_per_cell(Inputs(spark, data_dir).addresses())


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters at every level: cells that contain at least 0.5% of all new addresses."""
    heavy_hitters = summaries.find_heavy_hitter_cells(
        Inputs(spark, data_dir).addresses(), 0.005
    )
    return heavy_hitters.select(
        *CELL_KEY, col("new_addresses").alias("estimate"), "total"
    )
