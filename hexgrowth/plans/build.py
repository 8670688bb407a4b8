"""Build the tagged table and the growth table for each cell width from address points and creation dates."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
)

from hexgrowth.functions.measures import sum_where
from hexgrowth.grid import BASELINE_YEAR, STANDARD, Ladder, Level
from hexgrowth.operators.addresses import with_unit_counts, join_dates
from hexgrowth.operators.cells import decode_ids
from hexgrowth.operators.growth import (
    COUNT_COLUMNS,
    cell_counts,
    exceeds_growth_threshold,
    compute_share_cells,
    stock_counts,
    with_growth,
)
from hexgrowth.operators.quality import require_non_null
from hexgrowth.operators.tagging import CELL_KEY, tag_wide
from hexgrowth.plans.store import (
    GrowthTables,
    get_counts_table,
    prepare_for_write,
    get_tagged_table,
)
from hexgrowth.sources.register import read_source, compute_source_fingerprint
from hexgrowth.sources.tables import Table
from hexgrowth.workspace import repartition_if_small, materialize_with_metrics

logger = logging.getLogger(__name__)

POINT_COLUMNS = ("gnaf_pid", "alias_principal", "latitude", "longitude")
DATE_COLUMNS = ("address_detail_pid", "date_created")
REQUIRED_TAGGED_COLUMNS = ("gid", "gnaf_pid", "alias_principal")


@dataclass(frozen=True)
class BuildOptions:
    """Sources, target and settings for a build. A source is any location that ``read_source`` accepts.

    ``resume`` reuses the output of an earlier run with the same sources and settings. ``max_levels`` limits the
    number of growth levels written per run, so a build can be split across several short batch windows.
    """

    points: str
    dates: str
    target: str
    ladder: Ladder = STANDARD
    baseline_year: int = BASELINE_YEAR
    resume: bool = False
    max_levels: int | None = None


@dataclass(frozen=True)
class BuildReport:
    """Build results: the address count, the untagged count per id column, and the levels written by this run."""

    addresses: int
    untagged: dict[str, int]
    levels_built: list[int]


def run_build(spark: SparkSession, options: BuildOptions) -> BuildReport:
    """Write the tagged, counts and growth tables. Raises if a step fails or a level is missing."""
    tagged_table = get_tagged_table(spark, options.target)
    growth_tables = GrowthTables(spark, options.target, options.ladder)
    if not (
        options.resume
        and tagged_table.properties.get("recipe") == _build_fingerprint(spark, options)
    ):
        build_tagged_table(spark, options)
    version = tagged_table.version()

    counts_table = get_counts_table(spark, options.target)
    lineage = {"tagged_version": version.number, "baseline_year": options.baseline_year}
    if counts_table.properties != lineage:
        counts_df = cell_counts(
            with_unit_counts(tagged_table.read(version)),
            options.ladder,
            options.baseline_year,
        )
        counts_table.replace(counts_df.select(*CELL_KEY, *COUNT_COLUMNS), **lineage)

    lineage["counts_version"] = counts_table.version().number
    can_resume = lineage.items() <= growth_tables.table.properties.items()
    levels = (growth_tables.missing_levels() if can_resume else options.ladder)[
        : options.max_levels
    ]
    if levels:
        level_counts = counts_table.read().filter(
            col("level").isin([level.index for level in levels])
        )
        cells = with_growth(level_counts).filter(
            exceeds_growth_threshold(options.ladder)
        )
        (growth_tables.replace_levels if can_resume else growth_tables.replace)(
            cells, levels, **lineage
        )
        logger.info("stored %d growth levels under %s", len(levels), options.target)
    growth_tables.check_complete()
    untagged_counts = {
        level.id_column: version.measures[level.id_column] for level in options.ladder
    }
    return BuildReport(
        version.measures["rows"], untagged_counts, [level.index for level in levels]
    )


def build_tagged_table(spark: SparkSession, options: BuildOptions) -> Table:
    """Overwrite the tagged table, recording the number of addresses without a cell as one metric per id column."""
    points = repartition_if_small(
        read_source(spark, options.points, "address_principals", POINT_COLUMNS)
    )
    dates = read_source(spark, options.dates, "address_detail", DATE_COLUMNS)
    tagged_df = require_non_null(
        build_tagged_addresses(points, dates, options.ladder), REQUIRED_TAGGED_COLUMNS
    )
    untagged_aggs = {
        level.id_column: count_if(isnull(level.id_column)) for level in options.ladder
    }
    table = get_tagged_table(spark, options.target)
    metrics = table.replace(
        tagged_df,
        untagged_aggs,
        recipe=_build_fingerprint(spark, options),
        build=table.version().number + 1,
    )
    logger.info(
        "tagged %d addresses; without a cell: %s",
        metrics["rows"],
        {name: metrics[name] for name in untagged_aggs},
    )
    return table


def build_tagged_addresses(
    points: DataFrame, dates: DataFrame, ladder: Ladder = STANDARD
) -> DataFrame:
    """Return the rows of the tagged table. ``gid`` is a surrogate key: unique and non-negative, but not consecutive."""
    joined_df = join_dates(points.select(*POINT_COLUMNS), dates)
    columns = ["gnaf_pid", "alias_principal", "year_added", "latitude", "longitude"]
    return tag_wide(
        joined_df.select(monotonically_increasing_id().alias("gid"), *columns), ladder
    )


def rebuild_level(spark: SparkSession, target: str, level_index: int) -> int:
    """Rebuild one level's growth table using only the years and cell ids in the tagged table.

    Returns the number of addresses skipped because their cell id is null or cannot be decoded.
    """
    growth_tables = GrowthTables.open(spark, target)
    level = growth_tables.ladder[level_index]
    lineage = growth_tables.table.properties
    tagged_table = get_tagged_table(spark, target)
    addresses = with_unit_counts(
        tagged_table.read(tagged_table.version(lineage["tagged_version"]))
    )
    counts_by_id = addresses.groupBy(col(level.id_column).alias("hex_pid")).agg(
        *stock_counts(lineage["baseline_year"])
    )
    counts_df, metrics = materialize_with_metrics(
        decode_ids(counts_by_id), left_out=sum_where(isnull("x"), "count_current")
    )
    cells = with_growth(
        counts_df.filter(col("x").isNotNull()).withColumn("level", lit(level.index))
    )
    growth_tables.replace_levels(
        cells.filter(exceeds_growth_threshold([level])), [level]
    )
    skipped_count = metrics["left_out"] or 0
    logger.info(
        "rebuilt the %s km level; %d addresses have no usable id",
        level.width_km,
        skipped_count,
    )
    return skipped_count


def build_share_table(
    addresses: DataFrame,
    target: str,
    level: Level = STANDARD[0],
    baseline_year: int = BASELINE_YEAR,
) -> Table:
    """Overwrite the growth table variant that holds the share of new addresses in each cell."""
    table = Table(addresses.sparkSession, f"{target}/new_share_{level.label}")
    table.replace(
        prepare_for_write(
            compute_share_cells(addresses, level, baseline_year), [level]
        ),
        baseline_year=baseline_year,
    )
    return table


def _build_fingerprint(spark: SparkSession, options: BuildOptions) -> dict:
    """Return a fingerprint of all sources and settings that the tagged table depends on."""
    sources = [
        compute_source_fingerprint(
            spark, options.points, "address_principals", POINT_COLUMNS
        ),
        compute_source_fingerprint(
            spark, options.dates, "address_detail", DATE_COLUMNS
        ),
    ]
    return {"sources": sources, "ladder": options.ladder.settings()}
