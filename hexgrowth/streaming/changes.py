"""Streaming jobs for the live change feed. All of them accept arbitrarily late changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from hexgrowth.functions.levels import level_attribute
from hexgrowth.grid import BASELINE_YEAR, STANDARD, Ladder, Level
from hexgrowth.operators.addresses import with_unit_counts
from hexgrowth.operators.changes import (
    DELETE,
    INSERT,
    invalid_changes,
    get_latest_changes,
    filter_newer_changes,
    get_valid_changes,
)
from hexgrowth.operators.growth import (
    MEASURE_COLUMNS,
    apply_count_deltas,
    cell_counts,
    exceeds_growth_threshold,
)
from hexgrowth.operators.projection import POSITION_COLUMNS
from hexgrowth.operators.relational import build_key_filter, skew_join
from hexgrowth.operators.tagging import CELL_KEY, tag_levels_or_drop, tag_wide
from hexgrowth.streaming.batches import (
    Output,
    append_batch_idempotently,
    is_batch_committed,
    read_rows_by_key,
)
from hexgrowth.workspace import materialize, materialize_with_metrics


def tag_changes(
    changes: DataFrame, output: Output, ladder: Ladder = STANDARD
) -> StreamingQuery:
    """Append deduplicated inserts and updates to ``tagged_changes`` with their cell IDs.

    Invalid changes are written to ``invalid_changes`` with the rejection reason.
    """
    tagged_table = output.table("tagged_changes")
    invalid_table = output.table("invalid_changes")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts_df = get_valid_changes(batch_df).filter(col("change_type") != DELETE)
        points_df = upserts_df.select(
            "change_id", "gnaf_pid", "changed_at", "year_added", *POSITION_COLUMNS
        )
        append_batch_idempotently(invalid_table, invalid_changes(batch_df), batch_id)
        append_batch_idempotently(tagged_table, tag_wide(points_df, ladder), batch_id)

    return output.start_without_repeats(
        "tagged_changes", changes, "change_id", process_batch
    )


def maintain_counts(
    changes: DataFrame,
    output: Output,
    addresses: DataFrame,
    levels: Sequence[Level] = STANDARD[:1],
    baseline_year: int = BASELINE_YEAR,
) -> StreamingQuery:
    """Maintain ``cell_counts`` for all occupied cells as addresses are inserted, moved, redated and deleted.

    ``addresses`` is the initial snapshot of dated addresses. ``applied_changes`` stores the latest change per
    address, including deletes, so stale and duplicate changes are ignored. Each batch retracts the previous
    contribution of its addresses and adds their new contribution.
    """
    counts_table = output.table("cell_counts")
    applied_table = output.table("applied_changes")
    if not counts_table.exists():
        counts_table.replace(
            cell_counts(addresses, levels, baseline_year).select(
                *CELL_KEY, *MEASURE_COLUMNS
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(applied_table, batch_id):
            return
        latest_df = get_latest_changes(batch_df)
        newer_changes_df = materialize(
            filter_newer_changes(
                latest_df,
                read_rows_by_key(applied_table, batch_df, ["gnaf_pid"], like=latest_df),
            )
        )
        # Commit the counts first: recomputing them on retry needs the previous state of the applied changes.
        if not is_batch_committed(counts_table, batch_id):
            deltas_df = cell_counts(
                _compute_address_deltas(newer_changes_df, addresses),
                levels,
                baseline_year,
            )
            deltas_df = materialize(
                deltas_df.filter("count_baseline != 0 OR count_current != 0")
            )
            updated_df = apply_count_deltas(
                read_rows_by_key(counts_table, deltas_df, CELL_KEY), deltas_df
            )
            counts_table.upsert(
                updated_df.withColumn("is_empty", col("count_current") == 0),
                CELL_KEY,
                "is_empty",
                batch=batch_id,
            )
        applied_table.upsert(
            newer_changes_df.drop("before"), ["gnaf_pid"], batch=batch_id
        )

    return output.start("cell_counts", changes, process_batch)


def raise_alerts(
    changes: DataFrame, output: Output, ladder: Ladder = STANDARD
) -> StreamingQuery:
    """Maintain a row in ``alerts`` for each cell whose count of distinct ``inserted`` addresses exceeds its threshold.

    ``first_at`` is the time of the first insert and ``crossed_at`` is when the threshold was exceeded; late changes
    can move both earlier. ``inserts`` holds the history used to deduplicate addresses per cell, ``tallies`` holds
    per-cell address counts, and ``sightings`` holds the timestamps that can affect ``crossed_at``. A cell's
    timestamps are scanned only when it crosses the threshold or a late insert predates the crossing.
    """
    alerts_table = output.table("alerts")
    tallies_table = output.table("tallies")
    inserts_table = output.table("inserts", sorted_by=["gnaf_pid"])
    sightings_table = output.table("sightings", sorted_by=CELL_KEY)

    def update_counts_and_alerts(batch_df: DataFrame, batch_id: int) -> None:
        first_seen_df = materialize(
            _find_new_first_seen(
                batch_df,
                read_rows_by_key(inserts_table, batch_df, ["gnaf_pid"]),
                ladder,
            )
        )
        template_df = first_seen_df.selectExpr(
            *CELL_KEY, "0L AS inserted", "seen_at AS first_at", "seen_at AS crossed_at"
        )
        joined_df = skew_join(
            first_seen_df,
            read_rows_by_key(tallies_table, first_seen_df, CELL_KEY, like=template_df),
            CELL_KEY,
            "left",
        )
        joined_df = materialize(
            joined_df.withColumn(
                "is_decisive", expr("crossed_at IS NULL OR seen_at < crossed_at")
            )
        )
        append_batch_idempotently(
            sightings_table,
            joined_df.filter("is_decisive").select(*CELL_KEY, "gnaf_pid", "seen_at"),
            batch_id,
        )
        updated_df = joined_df.groupBy(*CELL_KEY).agg(
            expr("coalesce(max(inserted), 0) + count_if(is_first) AS inserted"),
            expr("least(min(first_at), min(seen_at)) AS first_at"),
            F.min("crossed_at").alias("crossed_at"),
            bool_or("is_decisive").alias("is_decisive"),
        )
        is_crossing = col("is_decisive") & exceeds_growth_threshold(ladder, "inserted")
        updated_df, metrics = materialize_with_metrics(
            updated_df, crossing=count_if(is_crossing)
        )
        if metrics["crossing"]:
            crossings_df = _find_threshold_crossings(
                read_rows_by_key(
                    sightings_table, updated_df.filter(is_crossing), CELL_KEY
                ),
                ladder,
            )
            updated_df = updated_df.join(crossings_df, list(CELL_KEY), "left")
            updated_df = materialize(
                updated_df.withColumn("crossed_at", coalesce("seen_at", "crossed_at"))
            )
        alerts_table.upsert(
            updated_df.select(*template_df.columns).filter("crossed_at IS NOT NULL"),
            CELL_KEY,
        )
        tallies_table.upsert(
            updated_df.select(*template_df.columns), CELL_KEY, batch=batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(tallies_table, batch_id):
            update_counts_and_alerts(batch_df, batch_id)
        append_batch_idempotently(inserts_table, batch_df, batch_id)

    inserts_df = (
        get_valid_changes(changes)
        .filter(col("change_type") == INSERT)
        .select("gnaf_pid", "changed_at", *POSITION_COLUMNS)
    )
    return output.start("alerts", inserts_df, process_batch)


def _find_new_first_seen(
    batch_df: DataFrame, history_df: DataFrame, ladder: Ladder
) -> DataFrame:
    """Return the batch's cell-address pairs that are new or have an earlier timestamp than previously recorded."""
    combined_df = batch_df.withColumn("known_at", lit(None)).unionByName(
        history_df.withColumn("known_at", col("changed_at"))
    )
    return (
        tag_levels_or_drop(combined_df, ladder)
        .groupBy(*CELL_KEY, "gnaf_pid")
        .agg(F.min("changed_at").alias("seen_at"), F.min("known_at").alias("known_at"))
        .filter("known_at IS NULL OR seen_at < known_at")
        .select(*CELL_KEY, "gnaf_pid", "seen_at", isnull("known_at").alias("is_first"))
    )


def _compute_address_deltas(changes_df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return address deltas, with negative ``copies`` for retracted versions and positive for new versions."""
    delta_columns = [*POSITION_COLUMNS, "year_added", "copies"]
    first_changes_df = changes_df.filter("before IS NULL")
    originals_df = skew_join(
        build_key_filter(first_changes_df, ["gnaf_pid"])(addresses),
        first_changes_df,
        ["gnaf_pid"],
        "left_semi",
    )
    superseded_df = with_unit_counts(
        changes_df.filter("NOT before.is_deleted").select("before.*")
    )
    retractions_df = originals_df.select(*delta_columns).unionByName(
        superseded_df.select(*delta_columns)
    )
    additions_df = with_unit_counts(changes_df.filter("NOT is_deleted")).select(
        *delta_columns
    )
    return additions_df.unionByName(retractions_df.withColumn("copies", -col("copies")))


def _find_threshold_crossings(sightings_df: DataFrame, ladder: Ladder) -> DataFrame:
    """Find when each cell exceeded its threshold, bucketing by hour to avoid a full sort of a hot cell's timestamps."""
    hour = floor(unix_seconds("seen_at") / 3600).alias("hour")
    first_seen_df = sightings_df.groupBy(*CELL_KEY, "gnaf_pid").agg(
        F.min("seen_at").alias("seen_at")
    )
    timestamp_counts_df = materialize(
        first_seen_df.groupBy(*CELL_KEY, hour, "seen_at").agg(
            count("*").alias("addresses")
        )
    )
    cell_window = Window.partitionBy(*CELL_KEY)
    count_before_hour = F.sum("in_hour").over(cell_window.orderBy("hour")) - col(
        "in_hour"
    )
    crossing_hours_df = (
        timestamp_counts_df.groupBy(*CELL_KEY, "hour")
        .agg(F.sum("addresses").alias("in_hour"))
        .withColumn(
            "place", level_attribute(ladder, "threshold") + 1 - count_before_hour
        )
        .filter(col("place").between(1, col("in_hour")))
    )
    running_total = F.sum("addresses").over(cell_window.orderBy("seen_at"))
    return (
        skew_join(timestamp_counts_df, crossing_hours_df, [*CELL_KEY, "hour"])
        .withColumn("reached", running_total)
        .filter("reached - addresses < place AND place <= reached")
        .select(*CELL_KEY, "seen_at")
    )
