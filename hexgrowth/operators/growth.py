"""Aggregate dated addresses per cell and identify growth cells.

``addresses`` is always the output of ``build_dated_addresses``. All levels are counted in one pass and one
shuffle. Map-side partial aggregation avoids skew, even when a single cell covers a whole city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from hexgrowth.functions.levels import level_attribute
from hexgrowth.functions.measures import (
    count_addresses,
    growth_percent,
    is_baseline,
    is_new,
    share_percent,
    sum_where,
)
from hexgrowth.grid import BASELINE_YEAR, STANDARD, Level
from hexgrowth.operators.projection import has_valid_coordinates
from hexgrowth.operators.relational import skew_join, fill_missing_groups
from hexgrowth.operators.tagging import CELL_KEY, tag_levels_or_drop, tag_levels

COUNT_COLUMNS = ("count_baseline", "count_current")
MEASURE_COLUMNS = (*COUNT_COLUMNS, "difference", "percent")


def stock_counts(baseline_year: int = BASELINE_YEAR) -> list[Column]:
    """Return the ``count_baseline`` and ``count_current`` aggregate expressions for a group of addresses."""
    return [
        count_addresses(is_baseline(baseline_year)).alias("count_baseline"),
        count_addresses().alias("count_current"),
    ]


def cell_counts(
    addresses: DataFrame,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Return the baseline, new, undated and total address counts and the growth of every occupied cell."""
    counts = (
        tag_levels_or_drop(addresses, levels)
        .groupBy(*CELL_KEY)
        .agg(
            *stock_counts(baseline_year),
            count_addresses(col("year_added") > baseline_year).alias("count_new"),
            count_addresses(col("year_added").isNull()).alias("count_undated"),
        )
    )
    return with_growth(counts)


def with_growth(counts: DataFrame) -> DataFrame:
    """Add ``difference`` and ``percent``. All non-baseline addresses count as growth, including undated ones."""
    baseline = col("count_baseline")
    current = col("count_current")
    return counts.withColumns(
        {"difference": current - baseline, "percent": growth_percent(baseline, current)}
    )


def apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the updated counts and growth for only the cells present in ``deltas``."""
    old_counts = counts.select(
        *CELL_KEY, *(col(name).alias(f"old_{name}") for name in COUNT_COLUMNS)
    )
    sum_exprs = (
        f"{name} + coalesce(old_{name}, 0) AS {name}" for name in COUNT_COLUMNS
    )
    return with_growth(
        deltas.join(old_counts, list(CELL_KEY), "left").selectExpr(
            *CELL_KEY, *sum_exprs
        )
    )


def exceeds_growth_threshold(
    levels: Sequence[Level] = STANDARD, difference_col: str = "difference"
) -> Column:
    """Test whether a cell's growth exceeds its level's threshold, which filters out noise from address edits."""
    return col(difference_col) > level_attribute(levels, "threshold")


def growth_cells(
    addresses: DataFrame,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
    end_year: int | None = None,
) -> DataFrame:
    """Return the cells that grew after the baseline year. Setting ``end_year`` excludes later and undated addresses."""
    if end_year is not None:
        if end_year <= baseline_year:
            raise ValueError(
                f"the end year {end_year} must be after the baseline year {baseline_year}"
            )
        addresses = addresses.filter(col("year_added") <= end_year)
    return (
        cell_counts(addresses, levels, baseline_year)
        .filter(exceeds_growth_threshold(levels))
        .select(*CELL_KEY, *MEASURE_COLUMNS)
    )


def compute_share_cells(
    addresses: DataFrame,
    level: Level = STANDARD[0],
    baseline_year: int = BASELINE_YEAR,
    threshold: int = 4,
) -> DataFrame:
    """Return cells with more than ``threshold`` new addresses. ``percent`` is the new share of dated addresses."""
    share = share_percent(col("count_new"), col("count_baseline") + col("count_new"))
    counts = cell_counts(addresses, [level], baseline_year).filter(
        col("count_new") > threshold
    )
    return counts.select(
        *CELL_KEY, "count_baseline", "count_new", share.alias("percent")
    )


def reconcile_address_counts(
    addresses: DataFrame,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Per level, split all ``joined`` addresses into ``not_located``, ``on_edge``, ``suppressed`` and ``published``."""
    cells = (
        tag_levels(
            addresses.withColumn(
                "located", coalesce(has_valid_coordinates(), lit(False))
            ),
            levels,
        )
        .groupBy(*CELL_KEY, "located")
        .agg(
            count_addresses().alias("addresses"),
            count_addresses(is_new(baseline_year)).alias("difference"),
        )
    )
    has_cell = col("x").isNotNull()
    categories = {
        "joined": lit(True),
        "not_located": ~col("located"),
        "on_edge": col("located") & ~has_cell,
        "suppressed": has_cell & ~exceeds_growth_threshold(levels),
        "published": has_cell & exceeds_growth_threshold(levels),
    }
    report = cells.groupBy("level").agg(
        *(
            sum_where(condition, "addresses").alias(name)
            for name, condition in categories.items()
        )
    )
    return fill_missing_groups(
        report, list(categories), level=[level.index for level in levels]
    )


def summarise_levels(cells: DataFrame, levels: Sequence[Level] = STANDARD) -> DataFrame:
    """Return the number of growth cells, summed counts and maximum percent per level, including empty levels."""
    sum_cols = [*COUNT_COLUMNS, "difference"]
    report = cells.groupBy("level").agg(
        count("*").alias("cells"),
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("percent").alias("max_percent"),
    )
    return fill_missing_groups(
        report, ["cells", *sum_cols], level=[level.index for level in levels]
    )


def look_up_cells(requested_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Join growth measures to rows from ``validate_cells``. ``status`` is ``found``, ``absent`` or ``invalid``."""
    status = (
        when(~col("on_grid"), "invalid")
        .when(col("difference").isNull(), "absent")
        .otherwise("found")
    )
    return skew_join(
        requested_cells, cells.select(*CELL_KEY, *MEASURE_COLUMNS), CELL_KEY, "left"
    ).withColumn("status", status)
