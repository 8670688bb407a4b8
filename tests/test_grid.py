"""Tests for grid resolution levels, projection and assigning points to hexagonal cells."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from hexgrowth import STANDARD, Ladder, Level
from hexgrowth.functions.sql import register_functions
from hexgrowth.grid import CORNERS, ORIGIN_X, ORIGIN_Y
from hexgrowth.operators.cells import decode_ids, generate_lattice, with_polygon
from hexgrowth.operators.projection import project, unproject
from hexgrowth.operators.tagging import tag_projected, tag_wide, with_hex_pid
from tests.made_up import make_df

# Longitude, latitude, and the expected cell IDs at widths of 0.3, 2.4 and 153.6 km.
CITIES = [
    (151.15, -33.85, "1755754-3825974", "1754854-3826234", "1623454-3820228"),
    (144.96, -37.81, "1146004-4191794", "1144654-4191274", "1047454-4152783"),
    (115.86, -31.95, "-1508546-3577154", "-1510346-3576634", "-1602146-3554184"),
    (130.84, -12.46, "-128621-1314764", "-129746-1314634", "-219746-1292810"),
]


def test_standard_ladder():
    assert [
        level.label for level in STANDARD
    ] == "0_3 0_6 1_2 2_4 4_8 9_6 19_2 38_4 76_8 153_6".split()
    assert [level.h for level in STANDARD] == [
        130,
        260,
        520,
        1040,
        2079,
        4157,
        8314,
        16628,
        33256,
        66511,
    ]
    assert [(level.q, level.threshold) for level in STANDARD] == [
        (75 * 2**n, 4**n) for n in range(10)
    ]


def test_widths_are_exact_and_below_max_width():
    assert [(level.label, level.q) for level in Ladder(0.3, 3, 8.1)] == [
        ("0_3", 75),
        ("0_9", 225),
        ("2_7", 675),
    ]
    assert [Level(width).label for width in (1.05, 15.0, 100)] == ["1_05", "15", "100"]
    assert Ladder(**Ladder(0.25, 4, 100.0).settings()) == Ladder("0.250", 4, 100)


@pytest.mark.parametrize(
    "settings",
    [
        (0.3, 1, 200),
        (0.3, 2.5, 200),
        (0, 2, 200),
        (-1, 2, 200),
        (0.003, 2, 1),
        (1, 2, 1),
        (1, 2, "inf"),
    ],
)
def test_invalid_ladder_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Ladder(*settings)


def test_known_coordinates_map_to_expected_cell_ids(spark):
    points_df = make_df(spark, "longitude double, latitude double", CITIES)
    tagged_df = tag_wide(points_df, [STANDARD[0], STANDARD[3], STANDARD[9]])
    assert sorted(map(tuple, tagged_df.collect())) == sorted(CITIES)


def test_grid_origin_matches_rounded_projected_coordinates(spark):
    origin = project(
        make_df(spark, "longitude double, latitude double", [(84.0, -44.0)])
    ).first()
    assert (origin.easting, origin.northing) == pytest.approx(
        (-3906145.900, -5549513.810), abs=1e-3
    )
    assert (round(origin.easting), round(origin.northing)) == (ORIGIN_X, ORIGIN_Y)


def test_projection_round_trips_globally(spark):
    rng = random.Random(1)
    coords = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(5000)]
    coords += product((-180.0, -48.0, 132.0, 180.0), (-90.0, -89.99999, 0.0, 90.0))
    projected_df = project(make_df(spark, "longitude double, latitude double", coords))
    reprojected_df = project(
        unproject(projected_df.selectExpr("easting AS x", "northing AS y"), "x", "y")
    )
    errors = [
        row[0]
        for row in reprojected_df.selectExpr(
            "hypot(easting - x, northing - y)"
        ).collect()
    ]
    assert max(errors) < 1e-6


@pytest.mark.parametrize("level", [Level(0.016), Level(0.15)])
def test_tagging_matches_point_in_polygon_for_interior_and_edge_points(spark, level):
    q, h = level.q, level.h
    offsets = list(
        product(
            (q * Fraction(n, 4) for n in range(-26, 27)),
            (h * Fraction(n, 4) for n in range(-9, 10)),
        )
    )

    def find_containing_cell(east: Fraction, north: Fraction) -> tuple:
        for i, j in product(range(-4, 4), range(-3, 4)):
            ring = [
                (3 * q * i + q * dx, h * j + h * dy)
                for dx, dy in (*CORNERS, CORNERS[0])
            ]
            if (i + j) % 2 == 0 and all(
                (x1 - x0) * (north - y0) < (y1 - y0) * (east - x0)
                for (x0, y0), (x1, y1) in pairwise(ring)
            ):
                return ORIGIN_X + ring[0][0], ORIGIN_Y + ring[0][1]
        return None, None

    expected = {
        (float(ORIGIN_X + east), float(ORIGIN_Y + north)): find_containing_cell(
            east, north
        )
        for east, north in offsets
    }
    tagged_rows = tag_projected(
        make_df(spark, "easting double, northing double", expected), [level]
    ).collect()
    assert {
        (row.easting, row.northing): (row.x, row.y) for row in tagged_rows
    } == expected
    assert 0 < sum(row.x is None for row in tagged_rows) < len(tagged_rows) / 2


def test_only_well_formed_ids_are_decoded(spark):
    expected = {
        "-1508546-3577154": (-1508546, -3577154),
        "0-0130": (0, -130),
        "123456": (None, None),
        "1-2\n": (None, None),
    }
    decoded_rows = decode_ids(
        make_df(spark, "hex_pid string", [(hex_pid,) for hex_pid in expected])
    ).collect()
    assert {row.hex_pid: (row.x, row.y) for row in decoded_rows} == expected


def test_cell_polygon_matches_known_vertices(spark):
    cell = with_polygon(
        make_df(spark, "level int, x int, y int", [(0, 1146004, -4191794)])
    ).first()
    longitudes = [
        144.9575057,
        144.9581993,
        144.9598836,
        144.9608744,
        144.9601808,
        144.9584964,
        144.9575057,
    ]
    latitudes = [
        -37.8110932,
        -37.8098520,
        -37.8097143,
        -37.8108178,
        -37.8120590,
        -37.8121967,
        -37.8110932,
    ]
    assert [point.lon for point in cell.ring] == pytest.approx(longitudes, abs=1e-7)
    assert [point.lat for point in cell.ring] == pytest.approx(latitudes, abs=1e-7)


def test_lattice_has_inclusive_bounds_and_may_be_empty(spark):
    cells = generate_lattice(
        spark, STANDARD[0], (ORIGIN_X - 225, ORIGIN_X), (ORIGIN_Y, ORIGIN_Y + 260)
    ).collect()
    assert {(x - ORIGIN_X, y - ORIGIN_Y) for x, y in cells} == {
        (0, 0),
        (0, 260),
        (-225, 130),
    }
    assert generate_lattice(
        spark, STANDARD[0], (ORIGIN_X, ORIGIN_X + 900), (ORIGIN_Y + 1, ORIGIN_Y + 2)
    ).isEmpty()


def test_sql_functions_accept_widths_as_literals_or_columns(spark):
    register_functions(spark)
    points_df = make_df(
        spark,
        "longitude double, latitude double",
        [*CITIES, (None, 1.0), (float("nan"), 1.0), (1.0, 91.0)],
    )
    tagged_df = with_hex_pid(points_df, Level(0.9)).withColumn("width", lit(0.3) * 3)
    hex_ids_df = tagged_df.selectExpr(
        "hex_pid",
        "hex_id(0.9, longitude, latitude)",
        "hex_id(width, longitude, latitude)",
    )
    assert all(len(set(row)) == 1 for row in hex_ids_df.collect())

    wkt, *invalid_input_results = spark.sql(
        "SELECT polygon_wkt(hex_polygon(0.3, 1146004, -4191794)), hex_id(0, 145, -37), hex_id(NULL, 145, -37),"
        " hex_polygon(-1, 0, 0), hex_polygon(0.3, NULL, 0), polygon_wkt(hex_polygon(0.3, 2147483647, 0))"
    ).first()
    assert wkt.startswith("POLYGON((144.957506 -37.811093,144.958199 -37.809852,")
    assert invalid_input_results == [None] * 5
