"""Test per-cell view and visitor counts, using a synthetic access log."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from hexgrowth.operators.tagging import CELL_KEY
from hexgrowth.operators.viewports import join_views_to_cells, compute_view_demand
from tests.shuffles import (
    make_city_cells_df,
    create_non_adaptive_session,
    measure_shuffle,
)


def test_distinct_visitor_counts_are_exact_without_shuffling_visitor_cell_pairs(spark):
    session = create_non_adaptive_session(spark)
    cells_df = make_city_cells_df(session)
    views_df = session.range(600).selectExpr(
        "nullif(id % 200, 7) AS visitor_id",
        "IF(id % 11 = 0, NULL, timestamp_seconds(id)) AS requested_at",
        "0 AS level",
        "144.91D + id % 23 / 1000 AS west",
        "-37.85D + id % 29 / 1000 AS south",
        "west + 0.05 AS east",
        "south + 0.04 AS north",
    )
    agg_exprs = count("*"), count_distinct("visitor_id"), F.max("requested_at")
    stats_by_cell = {
        row[:3]: row[3:]
        for row in join_views_to_cells(views_df, cells_df)
        .groupBy(*CELL_KEY)
        .agg(*agg_exprs)
        .collect()
    }
    expected = [
        (*cell, *stats_by_cell.get(cell, (0, 0, None)))
        for cell in cells_df.select(*CELL_KEY).collect()
    ]
    demand_df = compute_view_demand(views_df, cells_df).select(
        *CELL_KEY, "views", "visitors", "last_viewed_at"
    )
    assert (
        measure_shuffle(demand_df)
        < sum(visitors for _, visitors, _ in stats_by_cell.values()) / 4
    )
    assert sorted(demand_df.collect()) == sorted(expected) and len(stats_by_cell) < len(
        expected
    )
