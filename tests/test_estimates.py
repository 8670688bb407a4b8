"""Tests that approximate queries and samples stay within their error bounds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from hexgrowth import STANDARD
from hexgrowth.operators.summaries import (
    sample_points_per_cell,
    estimate_streets_per_cell,
)
from hexgrowth.queries import maps, reports
from hexgrowth.sources.register import Release
from tests.comparison import assert_same_rows, get_reference_rows
from tests.made_up import HOME_COORDS


@pytest.fixture(params=["sample", "awkward"])
def folder(request, releases) -> str:
    return releases[request.param]


def test_approx_streets_per_cell_is_within_tolerance(spark, folder):
    expected = get_reference_rows(
        "SELECT level, x, y, count(*), count(DISTINCT street_locality_pid) FROM placed"
        " WHERE is_new AND street_locality_pid IS NOT NULL GROUP BY ALL",
        folder,
    )
    actual = sorted(reports.approx_streets_per_cell(spark, folder).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row.streets for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.05
    )


def test_street_estimate_is_within_tolerance_at_high_cardinality(spark):
    addresses_df = spark.range(150_000).selectExpr(
        "string(id % 50000) AS street_locality_pid", "2015 AS year_added", "1 AS copies"
    )
    (cell,) = estimate_streets_per_cell(
        addresses_df.withColumns(
            {axis: lit(HOME_COORDS[axis]) for axis in HOME_COORDS}
        ),
        STANDARD[:1],
    ).collect()
    assert (cell.new_addresses, cell.streets) == (
        150_000,
        pytest.approx(50_000, rel=0.05),
    )


def test_approx_class_breaks_are_within_rank_tolerance(spark, folder):
    cells = get_reference_rows("SELECT level, percent, difference FROM growth", folder)
    breaks = maps.approx_class_breaks(spark, folder).collect()
    assert (
        len(breaks)
        == len({row[:3] for row in breaks})
        == 12 * len({cell[0] for cell in cells})
    )
    for row in breaks:
        values = [
            cell[1 if row.metric == "percent" else 2]
            for cell in cells
            if cell[0] == row.level
        ]
        assert row.cells == len(values) and row.break_value in values
        assert (
            sum(value < row.break_value for value in values)
            <= (row.break_index / 7 + 0.01) * row.cells
        )
        assert (
            sum(value <= row.break_value for value in values)
            >= (row.break_index / 7 - 0.01) * row.cells
        )


def test_approx_heavy_cells_match_exact_result(spark, folder):
    expected = get_reference_rows(
        "SELECT level, x, y, difference, sum(difference) OVER (PARTITION BY level) AS total FROM counts"
        " QUALIFY 200 * difference >= total",
        folder,
    )
    assert sorted(reports.approx_heavy_cells(spark, folder).collect()) == expected


def test_approx_viewport_totals_are_bounded_by_inner_and_outer_bbox_totals(
    spark, folder
):
    def get_exact_totals(margin: float) -> dict[int, int]:
        rows = get_reference_rows(
            f"""
            SELECT log_id, count(gid)
            FROM (SELECT *, (east - west) * {margin} AS across, (north - south) * {margin} AS up FROM logged_views)
            LEFT JOIN (FROM joined SEMI JOIN projected USING (longitude, latitude) WHERE is_new)
                ON longitude BETWEEN west - across AND east + across AND latitude BETWEEN south - up AND north + up
            GROUP BY log_id
            """,
            folder,
        )
        return dict(rows)

    lower_bounds = get_exact_totals(-0.05)
    upper_bounds = get_exact_totals(0.05)
    estimates = sorted(maps.approx_viewport_totals(spark, folder).collect())
    assert [log_id for log_id, _ in estimates] == list(lower_bounds)
    assert all(
        lower_bounds[log_id] <= estimate <= upper_bounds[log_id]
        for log_id, estimate in estimates
    )


def test_dot_map_samples_up_to_twenty_weighted_points_per_cell(spark, folder):
    tagged_points = get_reference_rows(
        "SELECT gid, x, y FROM address_principals JOIN level_cells USING (longitude, latitude) WHERE level = 2",
        folder,
    )
    points_per_cell = Counter(point[1:] for point in tagged_points)
    sample = maps.dot_map_sample(spark, folder).collect()
    assert len({row[:3] for row in sample} & set(tagged_points)) == len(sample)
    assert Counter((row.x, row.y) for row in sample) == {
        cell: min(count, 20) for cell, count in points_per_cell.items()
    }
    assert all(
        row.weight == max(1, points_per_cell[row.x, row.y] / 20) for row in sample
    )


def test_sampling_is_unbiased_and_deterministic_for_a_seed(spark, releases):
    points_df = Release(spark, releases["sample"])["address_principals"]
    sample_df = sample_points_per_cell(points_df, STANDARD[2], 20, seed=1)
    assert_same_rows(
        sample_df,
        sample_points_per_cell(
            points_df.repartition(5, "address"), STANDARD[2], 20, seed=1
        ),
    )
    assert (
        sample_df.subtract(
            sample_points_per_cell(points_df, STANDARD[2], 20, seed=2)
        ).count()
        > 500
    )

    medians = get_reference_rows(
        "SELECT x, y, median(gid) FROM address_principals JOIN level_cells USING (longitude, latitude)"
        " WHERE level = 2 GROUP BY ALL HAVING count(*) > 40",
        releases["sample"],
    )
    median_by_cell = {(x, y): gid for x, y, gid in medians}
    is_below_median = [
        row.gid < median_by_cell[row.x, row.y]
        for row in sample_df.collect()
        if (row.x, row.y) in median_by_cell
    ]
    assert sum(is_below_median) / len(is_below_median) == pytest.approx(0.5, abs=0.05)
