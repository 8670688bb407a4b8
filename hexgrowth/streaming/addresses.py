"""Streaming jobs for address points and their creation dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hexgrowth.grid import BASELINE_YEAR, STANDARD, Ladder, Level
from hexgrowth.operators.addresses import build_dated_addresses, join_dates
from hexgrowth.operators.growth import (
    apply_count_deltas,
    cell_counts,
    exceeds_growth_threshold,
)
from hexgrowth.operators.projection import POSITION_COLUMNS
from hexgrowth.operators.relational import build_key_filter
from hexgrowth.operators.tagging import CELL_KEY, with_hex_pid
from hexgrowth.plans.store import GrowthTables
from hexgrowth.streaming.batches import (
    Output,
    append_batch_idempotently,
    is_batch_committed,
    read_rows_by_key,
)
from hexgrowth.workspace import materialize


def join_arriving_dates(
    points: DataFrame, dates: DataFrame, output: Output, level: Level = STANDARD[0]
) -> StreamingQuery:
    """Join the point and date streams, appending each match to ``dated_points`` with its cell ID.

    Either side can arrive arbitrarily late, so ``arrived_halves`` retains every row of both streams as join state.
    """
    joined_table = output.table("dated_points")
    state_table = output.table("arrived_halves", sorted_by=["gnaf_pid"])
    points = points.selectExpr("gnaf_pid", "true AS is_point", "gid", *POSITION_COLUMNS)
    dates = dates.selectExpr(
        "address_detail_pid AS gnaf_pid", "false AS is_point", "date_created"
    )

    def join_points_to_dates(
        point_side_df: DataFrame, date_side_df: DataFrame
    ) -> DataFrame:
        dates_df = date_side_df.filter("NOT is_point").withColumnRenamed(
            "gnaf_pid", "address_detail_pid"
        )
        return join_dates(point_side_df.filter("is_point"), dates_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(joined_table, batch_id):
            state_df = read_rows_by_key(state_table, batch_df, ["gnaf_pid"])
            matched_df = join_points_to_dates(
                batch_df, state_df.unionByName(batch_df)
            ).unionByName(join_points_to_dates(state_df, batch_df))
            tagged_df = with_hex_pid(matched_df, level).select(
                "gid", "gnaf_pid", "year_added", "hex_pid"
            )
            joined_table.append(tagged_df, batch=batch_id)
        append_batch_idempotently(state_table, batch_df, batch_id)

    return output.start(
        "dated_points",
        points.unionByName(dates, allowMissingColumns=True),
        process_batch,
    )


def maintain_growth(
    points: DataFrame,
    output: Output,
    dates: DataFrame,
    ladder: Ladder = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> StreamingQuery:
    """Incrementally update the growth tables to match a full build over the points so far and a static dates table.

    ``running_counts`` tracks every occupied cell, so a cell that exceeds its threshold later has complete counts.
    Counts only increase, so each batch upserts the affected growth cells and never needs to delete any.
    """
    growth_tables = GrowthTables(output.spark, output.target, ladder)
    counts_table = output.table("running_counts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(counts_table, batch_id):
            return
        key_filter = build_key_filter(
            batch_df.selectExpr("gnaf_pid AS address_detail_pid"),
            ["address_detail_pid"],
            strict=False,
        )
        deltas_df = materialize(
            cell_counts(
                build_dated_addresses(batch_df, key_filter(dates)),
                ladder,
                baseline_year,
            )
        )
        totals_df = materialize(
            apply_count_deltas(
                read_rows_by_key(counts_table, deltas_df, CELL_KEY, strict=False),
                deltas_df,
            )
        )
        # Commit the counts last: a retry needs their previous values to recompute the totals.
        growth_tables.upsert(
            totals_df.filter(exceeds_growth_threshold(ladder)),
            baseline_year=baseline_year,
        )
        counts_table.upsert(totals_df, CELL_KEY, batch=batch_id)

    return output.start(
        "address_counts", points.select("gnaf_pid", *POSITION_COLUMNS), process_batch
    )
