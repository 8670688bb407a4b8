"""Edge-case tests for the growth calculations."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from hexgrowth import STANDARD
from hexgrowth.operators.addresses import build_dated_addresses
from hexgrowth.operators.growth import (
    growth_cells,
    exceeds_growth_threshold,
    compute_share_cells,
    with_growth,
)
from tests.made_up import HOME_COORDS, NEW, make_df


def make_home_addresses_df(spark, copies_by_year: dict):
    rows = [
        (*HOME_COORDS.values(), year, copies) for year, copies in copies_by_year.items()
    ]
    return make_df(
        spark,
        "longitude double, latitude double, year_added smallint, copies bigint",
        rows,
    )


def test_percent_divides_first_and_rounds_half_to_even(spark):
    expected = {
        (10, 15): 50,
        (0, 3): 300,
        (16, 18): 12,
        (8, 11): 38,
        (40, 49): 23,
        (40, 51): 27,
        (1000, 1002): 0,
    }
    cells = with_growth(
        make_df(spark, "count_baseline bigint, count_current bigint", expected)
    ).collect()
    assert {
        (cell.count_baseline, cell.count_current): cell.percent for cell in cells
    } == expected


def test_growth_threshold_is_exclusive(spark):
    differences_df = make_df(
        spark,
        "level int, difference bigint",
        [(0, 1), (0, 2), (1, 4), (1, 5), (9, 4**9), (9, 4**9 + 1)],
    )
    assert sorted(differences_df.filter(exceeds_growth_threshold()).collect()) == [
        (0, 2),
        (1, 5),
        (9, 4**9 + 1),
    ]


def test_undated_addresses_count_as_growth_except_with_end_year_or_in_share_cells(
    spark,
):
    addresses_df = make_home_addresses_df(spark, {2012: 35, 2013: 3, 2016: 2, None: 7})
    assert growth_cells(addresses_df, STANDARD[:1]).collect() == [
        (0, 1146004, -4191794, 35, 47, 12, 34)
    ]
    assert growth_cells(addresses_df, STANDARD[:1], end_year=2015).collect() == [
        (0, 1146004, -4191794, 35, 38, 3, 9)
    ]
    assert compute_share_cells(addresses_df).collect() == [
        (0, 1146004, -4191794, 35, 5, 12)
    ]
    assert compute_share_cells(addresses_df, baseline_year=2013).isEmpty()
    with pytest.raises(ValueError, match="end year"):
        growth_cells(addresses_df, end_year=2012)


def test_skewed_join_key_is_counted_without_row_explosion(spark):
    range_df = spark.range(300_000)
    points_df = range_df.select(
        lit("UNKNOWN").alias("gnaf_pid"),
        *(lit(value).alias(axis) for axis, value in HOME_COORDS.items()),
    )
    dates_df = range_df.select(
        lit("UNKNOWN").alias("address_detail_pid"), lit(NEW).alias("date_created")
    )
    assert [
        cell.difference
        for cell in growth_cells(build_dated_addresses(points_df, dates_df)).collect()
    ] == [300_000**2] * 10
