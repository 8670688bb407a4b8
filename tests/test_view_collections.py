"""Test GeoJSON feature collections for many overlapping views, using synthetic cells."""

from __future__ import annotations

import json
import re

from hexgrowth.operators.maps import build_view_collections, build_view_features
from tests.shuffles import (
    make_city_cells_df,
    create_non_adaptive_session,
    measure_shuffle,
)
from tests.test_plans import get_query_plan


def test_collections_contain_features_in_bounding_box_sorted_by_id(spark):
    views_df = spark.range(90).selectExpr(
        "id",
        "0 AS level",
        "int(4 + id % 2) AS decimals",
        "144.85D + id / 400 AS west",
        "-37.84D + id % 7 / 100 AS south",
        "west + array(0D, 0.001D, 0.02D, 500D)[id % 4] AS east",
        "south + array(0D, 0.001D, 0.01D)[id % 3] AS north",
    )
    cells_df = make_city_cells_df(spark)
    expected = {view_id: [] for view_id in range(90)}
    feature_rows = (
        build_view_features(views_df, cells_df).select("id", "feature").collect()
    )
    for view_id, feature in sorted(
        feature_rows, key=lambda row: json.loads(row.feature)["properties"]["id"]
    ):
        expected[view_id].append(json.loads(feature))
    collection_rows = (
        build_view_collections(views_df.union(views_df), cells_df)
        .orderBy("id")
        .collect()
    )
    actual = [
        (row.id, row.feature_count, json.loads(row.geojson)["features"])
        for row in collection_rows
    ]
    assert (
        actual[::2]
        == actual[1::2]
        == [
            (view_id, len(features), features) for view_id, features in expected.items()
        ]
    )


def test_shuffle_size_does_not_scale_with_overlapping_view_count(spark):
    session = create_non_adaptive_session(spark)
    shuffle_sizes = []
    cells_df = make_city_cells_df(session)
    for view_count in (6, 60):
        bbox_exprs = (
            "144.93D + id / 1e6 AS west",
            "-37.83D AS south",
            "144.98D AS east",
            "-37.79D AS north",
        )
        collections_df = build_view_collections(
            session.range(view_count).selectExpr(
                "id", "0 AS level", "4 AS decimals", *bbox_exprs
            ),
            cells_df,
        )
        shuffle_sizes.append(measure_shuffle(collections_df, "dataSize"))
    assert shuffle_sizes[1] < 1.1 * shuffle_sizes[0]
    # With whole-stage codegen, the join would buffer a copy of the area's cells for all of its views at once.
    assert re.search(r"- ShuffledHashJoin \[_question", get_query_plan(collections_df))
