"""Spatial statistics over cell neighbourhoods. ``counts`` is always the output of ``cell_counts``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from hexgrowth.functions.measures import sum_where
from hexgrowth.grid import BASELINE_YEAR, STANDARD, Level
from hexgrowth.operators.cells import explode_to_neighbours
from hexgrowth.operators.relational import skew_join, fill_missing_groups
from hexgrowth.operators.tagging import CELL_KEY, tag_levels_or_drop
from hexgrowth.workspace import materialize


def compute_smoothed_growth(
    counts: DataFrame, levels: Sequence[Level] = STANDARD, radius: int = 2
) -> DataFrame:
    """Compute neighbourhood sums for every cell within ``radius`` steps of an occupied cell, including empty cells.

    ``smoothed`` weights each difference with a linear distance-decay kernel, normalised to preserve the total.
    """
    weight = radius + 1 - col("steps")
    total_weight = (radius + 1) ** 3
    return (
        explode_to_neighbours(counts, levels, radius)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").cast("int").alias("occupied"),
            F.sum("count_baseline").alias("disc_baseline"),
            F.sum("difference").alias("disc_difference"),
            (F.sum(weight * col("difference")) / total_weight).alias("smoothed"),
        )
    )


def find_hot_spots(
    counts: DataFrame, levels: Sequence[Level] = STANDARD, min_z_score: float = 1.96
) -> DataFrame:
    """Return occupied cells whose growth, with their occupied neighbours, is significantly above the level's mean.

    ``z_score`` is the Gi* statistic of Ord and Getis, "Local Spatial Autocorrelation Statistics" (1995).
    """
    neighbourhoods = materialize(_aggregate_neighbourhoods(counts, levels))
    level_stats = neighbourhoods.groupBy("level").agg(
        count("*").alias("n"),
        avg("difference").alias("mean"),
        stddev_pop("difference").alias("deviation"),
    )
    n, size = col("n"), col("window_cells")
    std_error = col("deviation") * sqrt(try_divide(n * size - size * size, n - 1))
    z_score = try_divide(col("window_difference") - col("mean") * size, std_error)
    scored = neighbourhoods.join(broadcast(level_stats), "level").select(
        *neighbourhoods.columns, z_score.alias("z_score")
    )
    return scored.filter(col("z_score") > min_z_score)


def compute_autocorrelation(
    counts: DataFrame, levels: Sequence[Level] = STANDARD
) -> DataFrame:
    """Compute Moran's I of ``difference`` per level, over the ``pairs`` of occupied ``cells`` that share an edge.

    The cross-products of deviations are expanded algebraically, so the mean does not need a separate pass.
    """
    value = col("difference").cast("double")
    num_neighbours = col("window_cells") - 1
    mean = avg(value)
    num_pairs = (F.sum(num_neighbours) / 2).cast("long")
    raw_products = F.sum(value * (col("window_difference") - value)) / 2
    centred_products = (
        raw_products - mean * F.sum(value * num_neighbours) + mean * mean * num_pairs
    )
    report = (
        _aggregate_neighbourhoods(counts, levels)
        .groupBy("level")
        .agg(
            count("*").alias("cells"),
            num_pairs.alias("pairs"),
            try_divide(centred_products, num_pairs * var_pop(value)).alias("morans_i"),
        )
    )
    return fill_missing_groups(
        report, ["cells", "pairs"], level=[level.index for level in levels]
    )


def classify_development(
    addresses: DataFrame, level: Level = STANDARD[0], baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Count new addresses by development type for each locality and year after the baseline.

    An address is ``infill`` if its cell was occupied by the previous year, ``fringe`` if only a neighbouring cell
    was, and ``leapfrog`` otherwise.
    """
    yearly_counts = materialize(
        tag_levels_or_drop(addresses.filter(col("year_added").isNotNull()), [level])
        .groupBy(*CELL_KEY, "locality_pid", col("year_added").cast("int").alias("year"))
        .agg(F.sum("copies").alias("addresses"))
    )
    first_years = (
        explode_to_neighbours(
            yearly_counts.groupBy(*CELL_KEY).agg(F.min("year").alias("year")), [level]
        )
        .groupBy(*CELL_KEY)
        .agg(
            F.min(when(col("steps") == 0, col("year"))).alias("first_here"),
            F.min("year").alias("first_around"),
        )
        .filter(col("first_here").isNotNull())
    )
    was_cell_occupied = col("first_here") < col("year")
    was_neighbourhood_occupied = col("first_around") < col("year")
    categories = {
        "infill": was_cell_occupied,
        "fringe": was_neighbourhood_occupied & ~was_cell_occupied,
        "leapfrog": ~was_neighbourhood_occupied,
    }
    return (
        skew_join(
            yearly_counts.filter(col("year") > baseline_year), first_years, CELL_KEY
        )
        .groupBy("locality_pid", "year")
        .agg(
            *(
                sum_where(condition, "addresses").alias(name)
                for name, condition in categories.items()
            )
        )
    )


def _aggregate_neighbourhoods(counts: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return the cell count and summed difference over each occupied cell and its occupied neighbours."""
    return (
        explode_to_neighbours(counts, levels)
        .groupBy(*CELL_KEY)
        .agg(
            F.max(when(col("steps") == 0, col("difference"))).alias("difference"),
            count("*").cast("int").alias("window_cells"),
            F.sum("difference").alias("window_difference"),
        )
        .filter(col("difference").isNotNull())
    )
