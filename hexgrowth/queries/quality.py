"""Data quality queries that validate the address register and correct growth metrics for its errors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from hexgrowth.functions.boxes import BOUNDS_COLUMNS
from hexgrowth.grid import STANDARD, Level
from hexgrowth.operators import quality, reissues
from hexgrowth.operators.addresses import preview_rows
from hexgrowth.operators.aliases import resolve_aliases
from hexgrowth.operators.cells import with_polygon
from hexgrowth.operators.growth import MEASURE_COLUMNS, reconcile_address_counts
from hexgrowth.operators.projection import PROJECTED_COLUMNS, POSITION_COLUMNS
from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.plans.build import build_tagged_addresses
from hexgrowth.plans.intake import check_locality, locality_tags, validate_sources
from hexgrowth.queries.inputs import Inputs

SPOT_CHECK_LOCALITY = "WYNDARROW"
SPOT_CHECK_WIDTH_KM = 0.15


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine addresses that a build would process incorrectly and return one row per address and problem."""
    inputs = Inputs(spark, data_dir)
    quarantine = validate_sources(spark, *inputs.sources, inputs.target)
    return quarantine.read().select(
        "gid", "gnaf_pid", explode("problems").alias("problem")
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three source tables, the tagged addresses and the growth cells for duplicate keys and nulls."""
    inputs = Inputs(spark, data_dir)
    points = inputs["address_principals"]
    dates = inputs["address_detail"]
    id_columns = [level.id_column for level in STANDARD]
    audits = {
        "address_principals": quality.audit_constraints(
            points, ["gnaf_pid"], ["latitude", "longitude"]
        ),
        "address_aliases": quality.audit_constraints(
            inputs["address_aliases"], ["gnaf_pid"], ["principal_pid"]
        ),
        "address_detail": quality.audit_constraints(
            dates, ["address_detail_pid"], ["date_created"]
        ),
        "address_hexes": quality.audit_constraints(
            build_tagged_addresses(points, dates),
            ["gnaf_pid"],
            ["year_added", *id_columns],
        ),
        "address_counts": quality.audit_constraints(
            with_polygon(inputs.growth_cells()),
            CELL_KEY,
            [*CELL_KEY, *MEASURE_COLUMNS, *BOUNDS_COLUMNS],
        ),
    }
    audit_dfs = (
        df.select(lit(table_name).alias("table_name"), "*")
        for table_name, df in audits.items()
    )
    return reduce(DataFrame.unionByName, audit_dfs)


def untagged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dated address counts at each level: untagged, suppressed by the threshold, or shown on the map."""
    return reconcile_address_counts(Inputs(spark, data_dir).addresses())


def locality_tag_check(
    spark: SparkSession,
    data_dir: str,
    locality: str = SPOT_CHECK_LOCALITY,
    width_km: float = SPOT_CHECK_WIDTH_KM,
) -> DataFrame:
    """Write and return one locality's addresses, tagged with their cell at an arbitrary cell width."""
    inputs = Inputs(spark, data_dir)
    return check_locality(
        inputs["address_principals"], locality, Level(width_km), inputs.target
    ).read()


def preview_sorted(
    spark: SparkSession,
    data_dir: str,
    locality: str = SPOT_CHECK_LOCALITY,
    width_km: float = SPOT_CHECK_WIDTH_KM,
) -> DataFrame:
    """Return the first 100 tagged addresses of one locality, sorted by address."""
    tagged_addresses = locality_tags(
        Inputs(spark, data_dir)["address_principals"], locality, Level(width_km)
    )
    return preview_rows(
        tagged_addresses.select("gid", "gnaf_pid", "address", "hex_pid"),
        ["address", "gid"],
        100,
    )


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that are registered under multiple IDs and therefore counted more than once."""
    return quality.find_duplicate_addresses(
        Inputs(spark, data_dir)["address_principals"]
    )


def misplaced_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses geocoded far from the rest of their locality."""
    points = Inputs(spark, data_dir)["address_principals"].select(
        "gid", "gnaf_pid", "locality_pid", *POSITION_COLUMNS
    )
    return quality.find_misplaced_addresses(points).drop(*PROJECTED_COLUMNS)


def alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its principal address and 0.3 km cell, or report why it cannot be resolved."""
    inputs = Inputs(spark, data_dir)
    return resolve_aliases(inputs["address_aliases"], inputs["address_principals"])


def renamed_locality_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find localities whose growth appears to come from a rename, along with their likely former name."""
    inputs = Inputs(spark, data_dir)
    return reissues.find_renamed_localities(
        inputs.addresses(by_day=True), inputs["address_history"]
    )


def reissue_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reissued addresses to the retired records they replace."""
    inputs = Inputs(spark, data_dir)
    matches = reissues.match_reissues(
        inputs.first_dated_points(), inputs["address_history"]
    )
    return matches.select("gid", "gnaf_pid", "retired_pid", "edits", "earlier_date")


def address_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reissued address to its original version and report the lineage depth."""
    inputs = Inputs(spark, data_dir)
    return reissues.trace_lineage(
        inputs.first_dated_points(), inputs["address_history"]
    )


def corrected_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each growth cell's metrics before and after correcting for addresses reissued under a new ID."""
    corrected_cells = reissues.compute_corrected_growth(
        Inputs(spark, data_dir).addresses(), address_lineage(spark, data_dir)
    )
    return corrected_cells.select(
        *CELL_KEY,
        "difference",
        "percent",
        "reissued",
        "corrected_difference",
        "corrected_percent",
        "still_growth",
    )
