"""Streaming jobs for the web map's live access log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from hexgrowth.grid import STANDARD, Ladder, Level
from hexgrowth.operators.relational import build_key_filter
from hexgrowth.operators.requests import parse_requests
from hexgrowth.operators.tagging import tag_points_or_drop
from hexgrowth.operators.viewports import VIEW_KEY, summarise_views
from hexgrowth.plans.store import GrowthTables
from hexgrowth.streaming.batches import (
    Output,
    append_batch_idempotently,
    is_batch_committed,
    read_rows_by_key,
)
from hexgrowth.workspace import materialize, materialize_with_metrics

MAX_DELAY = timedelta(hours=24)


def answer_requests(
    log: DataFrame, output: Output, growth: GrowthTables
) -> StreamingQuery:
    """Append one viewport summary per valid request to ``answers``, and invalid requests to ``invalid_requests``.

    The growth tables are reloaded for every batch, so refreshes are picked up without a restart.
    """
    answers_table = output.table("answers")
    invalid_table = output.table("invalid_requests")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(
            invalid_table,
            batch_df.filter(col("status") == "invalid").select(*log.columns),
            batch_id,
        )
        viewports_df = batch_df.filter(col("status") == "ok").select(
            "log_id", *VIEW_KEY
        )
        summaries_df = summarise_views(viewports_df, growth.read(), growth.ladder)
        append_batch_idempotently(
            answers_table,
            summaries_df.select(
                "log_id", "level", "cells", "new_addresses", "top_hex_pid"
            ),
            batch_id,
        )

    requests_df = parse_requests(log, growth.ladder).filter(col("status") != "other")
    return output.start_without_repeats("answers", requests_df, "log_id", process_batch)


def count_hourly_demand(
    log: DataFrame,
    output: Output,
    level: Level = STANDARD[5],
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Maintain ``hourly_demand``: requests, distinct visitors and maximum zoom per UTC hour and viewport centre cell.

    Requests received more than ``max_delay`` after they were made go to ``late_requests`` instead. All others are
    counted, however late their file arrives. ``hourly_visitors`` tracks the visitors already counted.
    """
    demand_table = output.table("hourly_demand")
    late_table = output.table("late_requests")
    demand_key = ["hour", "x", "y"]
    visitor_key = ["hour", "x", "y", "visitor_id"]
    visitors_table = output.table("hourly_visitors", sorted_by=visitor_key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(visitors_table, batch_id):
            return
        append_batch_idempotently(
            late_table,
            batch_df.filter(_is_late(max_delay)).select(*log.columns),
            batch_id,
        )
        centres_df = batch_df.filter(~_is_late(max_delay)).selectExpr(
            "(west + east) / 2 AS longitude",
            "(south + north) / 2 AS latitude",
            "floor(unix_seconds(requested_at) / 3600) AS hour",
            "visitor_id",
            "zoom",
        )
        visits = tag_points_or_drop(centres_df, level).groupBy(*visitor_key)
        visits = materialize(
            visits.agg(count("*").alias("requests"), F.max("zoom").alias("max_zoom"))
        )
        visitor_keys_df = visits.select(*visitor_key).dropna()
        new_visitors_df = materialize(
            visitor_keys_df.join(
                read_rows_by_key(visitors_table, visitor_keys_df, visitor_key),
                visitor_key,
                "left_anti",
            )
        )
        deltas_df = visits.unionByName(
            new_visitors_df.withColumn("visitors", lit(1)), allowMissingColumns=True
        )
        totals_df = (
            deltas_df.unionByName(
                read_rows_by_key(demand_table, visits, demand_key),
                allowMissingColumns=True,
            )
            .groupBy(
                timestamp_seconds(3600 * col("hour")).alias("hour_start"), *demand_key
            )
            .agg(
                F.sum("requests").alias("requests"),
                zeroifnull(F.sum("visitors")).alias("visitors"),
                F.max("max_zoom").alias("max_zoom"),
            )
        )
        if not is_batch_committed(demand_table, batch_id):
            demand_table.upsert(totals_df, demand_key, batch=batch_id)
        visitors_table.append(new_visitors_df, batch=batch_id)

    requests_df = parse_requests(log).filter(col("status") == "ok")
    return output.start_without_repeats(
        "hourly_demand", requests_df, "log_id", process_batch
    )


def track_sessions(
    log: DataFrame,
    output: Output,
    max_gap: timedelta = timedelta(minutes=30),
    ladder: Ladder = STANDARD,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Sessionize each visitor's on-time requests into ``sessions``, splitting on gaps longer than ``max_gap``.

    Open sessions are stored too, and a delayed request can extend a session or merge two. Spark's session windows
    only emit a session after it closes, so the stored table serves as the state instead.
    """
    sessions_table = output.table("sessions")
    gap_micros = max_gap // timedelta(microseconds=1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(sessions_table, batch_id):
            return
        sessions_df, metrics = materialize_with_metrics(
            _build_partial_sessions(batch_df, gap_micros),
            start=unix_micros(F.min("started_at")),
        )
        sessions_df = sessions_df.withColumn("is_stored", lit(False))
        if sessions_table.exists() and metrics["rows"]:
            is_recent = col("ended_at") >= timestamp_micros(
                lit(metrics["start"] - gap_micros)
            )
            visitor_filter = build_key_filter(sessions_df, ["visitor_id"])
            # ended_at never decreases, so this filter cannot keep a stale session row while dropping the current one.
            stored_df = sessions_table.read(
                only=lambda df: visitor_filter(df.filter(is_recent))
            ).drop("levels_seen")
            sessions_df = sessions_df.unionByName(
                stored_df.withColumn("is_stored", lit(True))
            )
        sessions_table.upsert(
            _merge_sessions(sessions_df, gap_micros),
            ["visitor_id", "started_at"],
            "is_absorbed",
            batch=batch_id,
        )

    on_time_df = parse_requests(log, ladder).filter(
        (col("status") == "ok") & ~_is_late(max_delay)
    )
    requests_df = on_time_df.filter(col("visitor_id").isNotNull())
    requests_df = requests_df.select(
        "log_id", "visitor_id", "requested_at", "received_at", "zoom", "level"
    )
    return output.start_without_repeats(
        "sessions", requests_df, "log_id", process_batch
    )


def _is_late(max_delay: timedelta) -> Column:
    """Flag late requests per row, so results do not depend on batch boundaries. Null if a timestamp is missing."""
    return unix_micros("received_at") - unix_micros(
        "requested_at"
    ) > max_delay // timedelta(microseconds=1)


def _build_partial_sessions(requests_df: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate each visitor's requests into gap-sized time buckets, reducing even a bot to one row per bucket."""
    sort_key = struct("requested_at", "log_id")
    return (
        requests_df.groupBy(
            "visitor_id", floor(unix_micros("requested_at") / gap_micros).alias("slot")
        )
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            count("*").alias("requests"),
            min_by("zoom", sort_key).alias("first_zoom"),
            max_by("zoom", sort_key).alias("last_zoom"),
            min_by("log_id", sort_key).alias("first_log_id"),
            max_by("log_id", sort_key).alias("last_log_id"),
            bit_or(expr("1L << level")).alias("level_bits"),
        )
        .drop("slot")
    )


def _merge_sessions(sessions_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge sessions at most ``gap_micros`` apart. Flag stored rows that no longer start one as ``is_absorbed``."""
    visitor_window = Window.partitionBy("visitor_id").orderBy("started_at", "is_stored")
    previous_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("started_at") - unix_micros(previous_end)
    start_sort_key = struct("started_at", "first_log_id")
    end_sort_key = struct("ended_at", "last_log_id")
    merged_df = (
        sessions_df.withColumn(
            "session", count_if(idle_micros > gap_micros).over(visitor_window)
        )
        .groupBy("visitor_id", "session")
        .agg(
            F.min("started_at").alias("start"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            *(
                min_by(name, start_sort_key).alias(name)
                for name in ("first_zoom", "first_log_id")
            ),
            *(
                max_by(name, end_sort_key).alias(name)
                for name in ("last_zoom", "last_log_id")
            ),
            bit_or("level_bits").alias("level_bits"),
            collect_list(when(col("is_stored"), col("started_at"))).alias(
                "stored_starts"
            ),
        )
    )
    return (
        merged_df.withColumn(
            "started_at", explode(array_union("stored_starts", array("start")))
        )
        .withColumns(
            {
                "levels_seen": bit_count("level_bits"),
                "is_absorbed": col("started_at") != col("start"),
            }
        )
        .drop("session", "start", "stored_starts")
    )
