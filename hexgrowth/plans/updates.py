"""Incrementally update an existing build from a change feed."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, when

from hexgrowth.grid import Ladder
from hexgrowth.operators.changes import (
    RELEASE_COLUMNS,
    diff_releases,
    invalid_changes,
    get_latest_changes,
    filter_newer_changes,
)
from hexgrowth.operators.growth import (
    COUNT_COLUMNS,
    MEASURE_COLUMNS,
    apply_count_deltas,
    cell_counts,
    exceeds_growth_threshold,
    with_growth,
)
from hexgrowth.operators.projection import POSITION_COLUMNS
from hexgrowth.operators.relational import build_key_filter
from hexgrowth.operators.tagging import CELL_KEY, tag_wide
from hexgrowth.plans.store import (
    GrowthTables,
    IncompleteBuildError,
    get_counts_table,
    get_tagged_table,
)
from hexgrowth.sources.register import read_source
from hexgrowth.sources.tables import Table
from hexgrowth.workspace import materialize

logger = logging.getLogger(__name__)

_SIGN_BIT = -(2**63)


def derive_changes(
    spark: SparkSession,
    old: str,
    new: str,
    target: str,
    changed_at: datetime | None = None,
) -> Table:
    """Diff two releases of dated addresses and write the resulting change feed to ``release_changes``.

    Changes are timestamped with ``changed_at`` (now by default), which orders them relative to other feeds.
    """
    releases = (
        read_source(spark, location, "address_changes", RELEASE_COLUMNS)
        for location in (old, new)
    )
    feed_table = Table(spark, f"{target}/release_changes")
    changes = diff_releases(*releases, changed_at or datetime.now(UTC))
    metrics = feed_table.replace(changes, {"ambiguous": count_if(col("new_rows") > 1)})
    logger.info(
        "found %d changes; %d stand for several new rows",
        metrics["rows"],
        metrics["ambiguous"],
    )
    return feed_table


def merge_changes(changes: DataFrame, target: str) -> Table:
    """Merge the latest valid change for each address into the tagged table in a single idempotent upsert.

    A delete removes all rows with its id; an insert or update replaces them with one newly tagged row that
    carries its ``change_id``. Invalid changes are written to ``rejected_changes`` with the rejection reason.

    ``merged_changes`` stores the latest change for each address since the build, including deletes, so feeds can
    be merged in any order. It is written first, and its pending changes are then applied to the tagged table.
    """
    spark, key = changes.sparkSession, ["gnaf_pid"]
    tagged_table = get_tagged_table(spark, target)
    stored_columns = [
        name for name in tagged_table.read().columns if name != "change_id"
    ]
    properties = tagged_table.properties
    rejected_metrics = Table(spark, f"{target}/rejected_changes").replace(
        invalid_changes(changes).distinct()
    )
    logger.info("set %d invalid changes aside", rejected_metrics["rows"])

    merged_table = Table(spark, f"{target}/merged_changes/{properties.get('build', 0)}")
    incoming_df = get_latest_changes(changes)
    if merged_table.exists():
        incoming_df = filter_newer_changes(
            incoming_df, merged_table.read(only=build_key_filter(changes, key))
        ).drop("before")
    merged_table.upsert(incoming_df, key)
    pending_df = merged_table.read(
        only=build_key_filter(
            merged_table.keys_changed_since(properties.get("merged_version", 0), key),
            key,
        )
    )

    # Flipping the sign bit avoids collisions with the build's surrogate keys and is deterministic across reruns.
    derived_columns = {
        "gid": col("change_id").bitwiseXOR(_SIGN_BIT),
        "alias_principal": lit("P"),
    }
    updates_df = tag_wide(
        pending_df.withColumns(derived_columns),
        Ladder(**properties["recipe"]["ladder"]),
    )
    updates_df = updates_df.select(*stored_columns, "change_id", "is_deleted")
    tagged_table.upsert(
        updates_df,
        key,
        deleted="is_deleted",
        merged_version=merged_table.version().number,
    )
    return tagged_table


def refresh_growth(spark: SparkSession, target: str) -> DataFrame:
    """Apply the changes merged since the last build or refresh to the growth tables and return the affected cells.

    ``status`` is ``added``, ``removed`` or ``changed``. Old measures are null for added cells, and new measures are
    null for removed cells. Only changed addresses are tagged and counted, and only affected cells are written.
    """
    growth_tables = GrowthTables.open(spark, target)
    counts = get_counts_table(spark, target)
    _apply_net_changes(counts, get_tagged_table(spark, target), growth_tables.ladder)
    applied_version = growth_tables.table.properties["counts_version"]
    latest_version = counts.version()
    key_filter = build_key_filter(
        _get_changed_keys(counts, applied_version, CELL_KEY), CELL_KEY
    )
    growth_tables.check_complete()
    revised_df = _find_revised_cells(
        growth_tables.table.read(only=key_filter),
        counts.read(only=key_filter),
        growth_tables.ladder,
    )
    is_removed = col("status") == "removed"
    if latest_version.number != applied_version:
        revised_df = materialize(revised_df)
        lineage = latest_version.properties | {"counts_version": latest_version.number}
        growth_tables.upsert(
            revised_df.withColumn("is_removed", is_removed), "is_removed", **lineage
        )
    return revised_df.withColumns(
        {name: when(~is_removed, col(name)) for name in MEASURE_COLUMNS}
    )


def _get_changed_keys(
    table: Table, since_version: int, key: Sequence[str]
) -> DataFrame:
    if (changed_keys := table.keys_changed_since(since_version, key)) is None:
        raise IncompleteBuildError(
            f"{table.location} was replaced; finish that build first"
        )
    return changed_keys


def _apply_net_changes(counts: Table, tagged_table: Table, ladder: Ladder) -> None:
    """Update the cell counts by subtracting the old rows of changed addresses and adding their current rows."""
    applied_version = tagged_table.version(counts.properties["tagged_version"])
    latest_version = tagged_table.version()
    if applied_version == latest_version:
        return
    key_filter = build_key_filter(
        _get_changed_keys(tagged_table, applied_version.number, ["gnaf_pid"]),
        ["gnaf_pid"],
    )
    retractions_df, additions_df = (
        tagged_table.read(version, only=key_filter).select(
            *POSITION_COLUMNS, "year_added", lit(sign).alias("copies")
        )
        for version, sign in ((applied_version, -1), (latest_version, 1))
    )
    deltas_df = cell_counts(
        retractions_df.union(additions_df), ladder, counts.properties["baseline_year"]
    )
    deltas_df = materialize(
        deltas_df.select(*CELL_KEY, *COUNT_COLUMNS).filter(
            "count_baseline != 0 OR count_current != 0"
        )
    )
    totals_df = apply_count_deltas(
        counts.read(only=build_key_filter(deltas_df, CELL_KEY)), deltas_df
    ).select(*CELL_KEY, *COUNT_COLUMNS)
    counts.upsert(
        totals_df.selectExpr("*", "count_current = 0 AS empty"),
        CELL_KEY,
        "empty",
        tagged_version=latest_version.number,
    )


def _find_revised_cells(
    stored_cells: DataFrame, counts: DataFrame, ladder: Ladder
) -> DataFrame:
    old_df = stored_cells.select(
        *CELL_KEY, *(col(name).alias(f"old_{name}") for name in MEASURE_COLUMNS)
    )
    cells = with_growth(
        counts.join(old_df, list(CELL_KEY), "full").fillna(0, list(COUNT_COLUMNS))
    )
    was_shown = col("old_difference").isNotNull()
    is_shown = exceeds_growth_threshold(ladder)
    counts_changed = expr(
        " OR ".join(f"{name} != old_{name}" for name in COUNT_COLUMNS)
    )
    status = (
        when(was_shown & is_shown, "changed")
        .when(was_shown, "removed")
        .otherwise("added")
    )
    cells = cells.filter(when(was_shown, counts_changed).otherwise(is_shown))
    return cells.select(
        *CELL_KEY,
        status.alias("status"),
        "old_difference",
        "old_percent",
        *MEASURE_COLUMNS,
    )
