"""Tests for bounding-box intersection, GeoJSON serialisation and colour classes."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array, col, lit, struct

from hexgrowth import STANDARD
from hexgrowth.functions import geojson
from hexgrowth.operators.cells import generate_lattice, with_polygon
from hexgrowth.operators.maps import build_view_collections, with_feature, with_style
from hexgrowth.operators.requests import with_zoom_settings
from hexgrowth.operators.viewports import (
    filter_cells_in_box,
    join_views_to_cells,
    summarise_views,
)
from hexgrowth.workspace import materialize
from tests.made_up import make_df

VIEWPORTS_SCHEMA = (
    "request_id int, level int, west double, south double, east double, north double"
)


@pytest.fixture(scope="module")
def city(spark):
    """Return all 0.3 km cells in an area spanning several blocks."""
    cells_df = generate_lattice(
        spark, STANDARD[0], (1_140_000, 1_152_000), (-4_197_000, -4_186_000)
    )
    return materialize(
        with_polygon(
            cells_df.selectExpr("0 AS level", "*", "2L AS difference", "50L AS percent")
        )
    )


def convex_cell_intersects_bbox(cell, west, south, east, north) -> bool:
    if (
        cell.min_lon > east
        or cell.max_lon < west
        or cell.min_lat > north
        or cell.max_lat < south
    ):
        return False
    return not any(
        all(
            (b.lon - a.lon) * (y - a.lat) > (b.lat - a.lat) * (x - a.lon)
            for x, y in product((west, east), (south, north))
        )
        for a, b in pairwise(cell.ring)
    )


@pytest.mark.parametrize(
    ("box", "meets"),
    [
        pytest.param(
            (144.9575, -37.8099, 144.9577, -37.8097),
            False,
            id="only the bounds overlap",
        ),
        pytest.param(
            (144.9591, -37.8110, 144.9592, -37.8109), True, id="box inside the cell"
        ),
        pytest.param(
            (144.97, -37.80, 144.95, -37.82),
            True,
            id="cell inside a box with swapped corners",
        ),
        pytest.param(
            (144.95, -37.8105, 144.97, -37.8104), True, id="strip through the cell"
        ),
        pytest.param((145.0, -37.82, 145.1, -37.80), False, id="far apart"),
    ],
)
def test_bbox_intersection_with_single_cell(city, box, meets):
    assert (
        filter_cells_in_box(city.filter("x = 1146004 AND y = -4191794"), *box).count()
        == meets
    )


def test_non_finite_bbox_is_rejected(city):
    with pytest.raises(ValueError, match="finite"):
        filter_cells_in_box(city, 0, 0, float("nan"), 1)


def test_viewport_join_matches_brute_force_at_all_sizes(spark, city):
    rng, cells = random.Random(3), city.collect()
    corners = [
        (rng.uniform(144.85, 145.05), rng.uniform(-37.88, -37.74)) for _ in range(150)
    ]
    sizes = (0, 1e-4, 0.003, 0.02, 0.1, 2, 500)
    boxes = [
        (lon, lat, lon + rng.choice(sizes), lat + rng.choice(sizes))
        for lon, lat in corners
    ]
    boxes += [
        (-1e9, -1e9, 1e9, 1e9),
        *((point.lon, point.lat) * 2 for point in cells[500].ring),
    ]
    expected = [
        (n, cell.x, cell.y)
        for n, box in enumerate(boxes)
        for cell in cells
        if convex_cell_intersects_bbox(cell, *box)
    ]
    cells_per_viewport = Counter(request_id for request_id, _, _ in expected)
    assert cells_per_viewport[len(boxes) - 1] == 3, "a vertex touches three cells"

    viewports_df = make_df(
        spark,
        VIEWPORTS_SCHEMA,
        [(n, 0, *map(float, box)) for n, box in enumerate(boxes)],
    )
    assert sorted(
        join_views_to_cells(viewports_df, city).select("request_id", "x", "y").collect()
    ) == sorted(expected)
    summaries = (
        summarise_views(viewports_df, city)
        .select("request_id", "cells", "new_addresses")
        .collect()
    )
    assert sorted(summaries) == [
        (n, cells_per_viewport[n], 2 * cells_per_viewport[n]) for n in range(len(boxes))
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_coordinates_are_formatted_without_trailing_zeros_or_exponents(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {
        (144.99996, -37.80004, 4): "[145,-37.8]",
        (0.00012, -0.00004, 4): "[0.0001,0]",
        (100.0, -10.004, 2): "[100,-10]",
        (1e-7, 120.05, 7): "[0.0000001,120.05]",
        (0.5, -180.0, 400): "[0.5,-180]",
        (
            0.123456789012346,
            144.1234567890123,
            14,
        ): "[0.12345678901235,144.1234567890123]",
    }
    formatted_col = geojson.format_positions(
        array(struct("lon", "lat")), col("decimals")
    )
    rows = (
        make_df(session, "lon double, lat double, decimals int", expected)
        .select("*", formatted_col)
        .collect()
    )
    assert {row[:3]: row[3] for row in rows} == expected


def test_feature_collections_are_valid_json_even_when_empty(spark, city):
    viewports_df = make_df(
        spark,
        VIEWPORTS_SCHEMA,
        [
            (1, 0, 144.9591, -37.811, 144.9592, -37.8109),
            (2, 0, 90.0, -40.0, 95.0, -35.0),
        ],
    )
    rows = (
        build_view_collections(viewports_df.withColumn("decimals", lit(4)), city)
        .orderBy("request_id")
        .collect()
    )
    single_cell_collection, empty_collection = (json.loads(row.geojson) for row in rows)
    assert empty_collection == {"type": "FeatureCollection", "features": []}
    (feature,) = single_cell_collection["features"]
    assert feature["properties"] == {
        "id": "1146004-4191794",
        "percent": "50",
        "difference": "2",
    }
    assert feature["geometry"]["coordinates"][0][::6] == [[144.9575, -37.8111]] * 2


def test_cell_outside_projection_bounds_has_null_geometry(spark):
    cell_df = make_df(
        spark,
        "level int, x int, y int, percent bigint, difference bigint",
        [(0, 99_000_000, 0, 1, 2)],
    )
    assert (
        json.loads(with_feature(with_polygon(cell_df)).first().feature)["geometry"]
        is None
    )


def test_levels_and_decimals_for_unclamped_zooms(spark):
    viewports = (
        with_zoom_settings(spark.range(21).selectExpr("int(id) AS zoom"), clamp=False)
        .orderBy("zoom")
        .collect()
    )
    assert [viewport.decimals for viewport in viewports] == [1] * 4 + [2] * 4 + [
        3
    ] * 3 + [4] * 3 + [5] * 4 + [6] * 3
    assert [viewport.level for viewport in viewports] == [9] * 4 + list(
        range(9, 0, -1)
    ) + [0] * 8


def test_class_breaks_are_exclusive_and_difference_breaks_scale_with_zoom(spark):
    expected = {
        ("percent", 4, value): index
        for value, index in {0: 0, 1: 1, 25: 1, 26: 2, 500: 5, 501: 6}.items()
    }
    expected |= {
        ("difference", zoom, 2000): index
        for zoom, index in {15: 6, 11: 6, 10: 5, 9: 4}.items()
    }
    expected |= {("difference", 10, 101): 2, (None, 10, 101): 4}
    cells_df = make_df(
        spark, "theme string, zoom int, percent bigint", expected
    ).withColumn("difference", col("percent"))
    assert {
        cell[:3]: cell.class_index for cell in with_style(cells_df).collect()
    } == expected
