"""Growth reports broken down by year, locality, distance, building size and cell size.

``addresses`` is always a DataFrame as returned by ``build_dated_addresses``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    floor,
    grouping_id,
    least,
    lit,
    min_by,
    posexplode,
    try_divide,
    when,
)

from hexgrowth.functions import styling
from hexgrowth.functions.measures import count_addresses, is_new, sum_where
from hexgrowth.grid import BASELINE_YEAR, STANDARD, Level
from hexgrowth.operators.growth import (
    COUNT_COLUMNS,
    growth_cells,
    stock_counts,
    with_growth,
)
from hexgrowth.operators.nearest import with_nearest
from hexgrowth.operators.projection import (
    POSITION_COLUMNS,
    has_valid_coordinates,
    project,
)
from hexgrowth.operators.relational import (
    semi_join,
    weighted_mode,
    alias_columns,
    skew_join,
    top_n_per_group,
    fill_missing_groups,
)
from hexgrowth.operators.tagging import (
    CELL_KEY,
    tag_points_or_drop,
    tag_levels_or_drop,
    tag_points,
    tag_wide_coordinates,
)
from hexgrowth.workspace import materialize


def compute_yearly_series(
    addresses: DataFrame, level: Level, years: range
) -> DataFrame:
    """Compute addresses ``added``, ``stock``, ``growth_rate`` and ``is_peak`` per cell and year.

    Every cell with a dated address by the last year gets a row for each year. The peak is the year with the most
    additions, taking the earliest on ties.
    """
    year_added = col("year_added")
    cells = (
        tag_points_or_drop(addresses.filter(year_added <= years[-1]), level)
        .groupBy("x", "y")
        .agg(
            array(*(count_addresses(year_added == year) for year in years)).alias(
                "additions"
            ),
            array(*(count_addresses(year_added <= year) for year in years)).alias(
                "stocks"
            ),
        )
    )
    return cells.select(
        "*", posexplode("additions").alias("offset", "added")
    ).selectExpr(
        "x",
        "y",
        f"{years[0]} + offset AS year",
        "added",
        "stocks[offset] AS stock",
        "try_divide(added, stocks[offset] - added) AS growth_rate",
        "added > 0 AND array_position(additions, array_max(additions)) = offset + 1 AS is_peak",
    )


def compute_threshold_sensitivity(
    addresses: DataFrame,
    baseline_years: range,
    factors: Sequence[int],
    levels: Sequence[Level] = STANDARD,
) -> DataFrame:
    """Count the cells and new addresses kept and hidden for each baseline year, threshold factor and level.

    Addresses are aggregated once; each parameter combination is then evaluated on the per-cell counts.
    """
    gains = array(*(count_addresses(is_new(year)) for year in baseline_years))
    scenarios = (
        tag_levels_or_drop(addresses.filter(is_new(baseline_years[0])), levels)
        .groupBy(*CELL_KEY)
        .agg(gains.alias("gains"))
        .select("level", posexplode("gains").alias("offset", "difference"))
        .filter(col("difference") > 0)
        .withColumn("factor", explode(lit(list(factors))))
    )
    exceeds_threshold = col("difference") > F.pow("factor", "level")
    aggregations = {
        "cells_kept": count_if(exceeds_threshold),
        "cells_hidden": count_if(~exceeds_threshold),
        "new_kept": sum_where(exceeds_threshold, "difference"),
        "new_hidden": sum_where(~exceeds_threshold, "difference"),
    }
    baseline_year = (col("offset") + baseline_years[0]).alias("baseline_year")
    report = scenarios.groupBy(baseline_year, "factor", "level").agg(
        *alias_columns(aggregations)
    )
    level_indexes = [level.index for level in levels]
    return fill_missing_groups(
        report,
        list(aggregations),
        baseline_year=baseline_years,
        factor=factors,
        level=level_indexes,
    )


def rank_top_cells(
    addresses: DataFrame,
    n: int,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Return the top ``n`` growth cells per level and metric, with the most frequent locality of their new addresses."""
    addresses = materialize(
        addresses.select(*POSITION_COLUMNS, "locality_name", "year_added", "copies")
    )
    cells = growth_cells(addresses, levels, baseline_year).withColumn(
        "metric", explode(lit(list(styling.METRICS)))
    )
    order_by = [
        styling.metric_value(col("metric")).desc(),
        desc("difference"),
        "x",
        "y",
    ]
    top_cells = materialize(
        top_n_per_group(cells, ["level", "metric"], order_by, n, "position")
    )
    locality_names = (
        semi_join(
            tag_levels_or_drop(addresses.filter(is_new(baseline_year)), levels),
            top_cells,
            CELL_KEY,
        )
        .groupBy(*CELL_KEY, "locality_name")
        .agg(count_addresses().alias("addresses"))
        .groupBy(*CELL_KEY)
        .agg(weighted_mode("locality_name", "addresses").alias("locality_name"))
    )
    return top_cells.join(locality_names, list(CELL_KEY), "left")


def roll_up_localities(
    addresses: DataFrame, level: Level = STANDARD[0], baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Roll up growth per locality, per state and overall, with ``scope`` identifying the aggregation level.

    ``mapped_new`` counts the new addresses that lie in a growth cell of ``level`` and therefore appear on the map.
    """
    locality_cell_counts = materialize(
        tag_points(addresses, level)
        .groupBy("state_code", "locality_pid", "x", "y")
        .agg(*stock_counts(baseline_year))
    )
    new_count = col("count_current") - col("count_baseline")
    mapped_cells = (
        locality_cell_counts.groupBy("x", "y")
        .agg((F.sum(new_count) > level.threshold).alias("is_mapped"))
        .filter("is_mapped")
    )
    totals = (
        skew_join(locality_cell_counts, mapped_cells, ["x", "y"], "left")
        .rollup("state_code", "locality_pid")
        .agg(
            lit(["locality", "state", "all"])[bit_count(grouping_id())].alias("scope"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            sum_where(col("is_mapped"), new_count).alias("mapped_new"),
        )
    )
    return with_growth(totals)


def compute_net_stock_change(
    addresses: DataFrame,
    history: DataFrame,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Compute new addresses minus retired baseline addresses per changed cell, so that replacements cancel out."""
    retired = history.filter(
        (F.year("date_created") <= baseline_year)
        & (F.year("date_retired") > baseline_year)
    )
    losses = (
        retired.select("gnaf_pid", *POSITION_COLUMNS)
        .distinct()
        .selectExpr(*POSITION_COLUMNS, "0L AS kept", "0L AS gained", "1L AS lost")
    )
    gained = when(is_new(baseline_year), col("copies")).otherwise(0)
    current_stock = addresses.select(
        *POSITION_COLUMNS,
        (col("copies") - gained).alias("kept"),
        gained.alias("gained"),
        lit(0).alias("lost"),
    )
    return (
        tag_levels_or_drop(current_stock.unionByName(losses), levels)
        .groupBy(*CELL_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("kept", "gained", "lost")))
        .filter("gained > 0 OR lost > 0")
        .selectExpr(
            *CELL_KEY,
            "kept + lost AS opening",
            "gained",
            "lost",
            "gained - lost AS net",
        )
        .withColumn("net_rate", try_divide("net", "opening"))
    )


def count_by_distance_band(
    addresses: DataFrame,
    places: DataFrame,
    band_m: float = 2000,
    last_band: int = 25,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Count baseline and new addresses by distance band from their nearest place. The last band is open-ended."""
    centres = project(places.filter(has_valid_coordinates()))
    points = project(addresses.filter(has_valid_coordinates())).select(
        "easting", "northing", "year_added", "copies"
    )
    band = least(floor(col("distance_m") / band_m), lit(last_band)).cast("int")
    band_counts = (
        with_nearest(points, centres, "place_id")
        .groupBy(col("nearest").alias("place_id"), band.alias("band"))
        .agg(*stock_counts(baseline_year))
    )
    place_window = Window.partitionBy("place_id")
    cumulative_share = try_divide(
        F.sum("difference").over(place_window.orderBy("band")),
        F.sum("difference").over(place_window),
    )
    band_growth = with_growth(band_counts).withColumn(
        "cumulative_new_share", cumulative_share
    )
    return band_growth.join(places.select("place_id", "place_name"), "place_id")


def compute_growth_by_site_size(
    addresses: DataFrame,
    level: Level,
    large_site_threshold: int = 10,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Count each growing cell's new addresses by site size: one id, a few, or at least ``large_site_threshold``.

    A site is one exact position, shared by all units in a building. ``new_sites`` counts the sites that have only
    new addresses.
    """
    sites = addresses.groupBy(*POSITION_COLUMNS).agg(
        count_distinct("gnaf_pid").alias("size"), *stock_counts(baseline_year)
    )
    size = col("size")
    new_count = col("count_current") - col("count_baseline")
    cells = (
        tag_points_or_drop(sites, level)
        .groupBy("x", "y")
        .agg(
            sum_where(size == 1, new_count).alias("new_single"),
            sum_where((size > 1) & (size < large_site_threshold), new_count).alias(
                "new_small"
            ),
            sum_where(size >= large_site_threshold, new_count).alias("new_large"),
            count_if(col("count_baseline") == 0).alias("new_sites"),
            F.max(size).alias("largest_site"),
        )
    )
    return cells.filter("new_single + new_small + new_large > 0")


def assign_adaptive_cells(
    addresses: DataFrame,
    min_addresses: int,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Assign each address to its finest cell with at least ``min_addresses``, falling back to its coarsest cell.

    Addresses that share a cell at every level get the same assignment, so they are pre-aggregated into one group,
    represented by any one of their positions.
    """
    wide_tagged = tag_wide_coordinates(addresses, levels)
    aggregations = {
        **{axis: first(axis) for axis in POSITION_COLUMNS},
        "assigned": count_addresses(),
        "assigned_new": count_addresses(is_new(baseline_year)),
    }
    cell_columns = wide_tagged.drop(*addresses.columns).columns
    address_groups = materialize(
        wide_tagged.groupBy(*cell_columns)
        .agg(*alias_columns(aggregations))
        .select(*aggregations)
    )
    tagged = tag_levels_or_drop(address_groups, levels)
    eligible_cells = (
        tagged.groupBy(*CELL_KEY)
        .agg(F.sum("assigned").alias("count_current"))
        .filter(
            (col("count_current") >= min_addresses) | (col("level") == levels[-1].index)
        )
    )
    return (
        skew_join(tagged, eligible_cells, CELL_KEY)
        .groupBy(*address_groups.columns)
        .agg(*(min_by(name, "level").alias(name) for name in eligible_cells.columns))
        .groupBy(*eligible_cells.columns)
        .agg(
            F.sum("assigned").alias("assigned"),
            F.sum("assigned_new").alias("assigned_new"),
        )
    )
