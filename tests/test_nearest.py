"""Tests for nearest-neighbour search within and across runs of the space-filling curve."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexgrowth.operators.nearest import find_nearest_in_run, with_nearest
from tests.made_up import make_df
from tests.shuffles import create_non_adaptive_session, measure_shuffle

POSITIONS = st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), max_size=70)


@given(POSITIONS, POSITIONS.filter(len), st.integers(0, 99))
def test_find_nearest_in_run_breaks_ties_by_lowest_id(points, targets, seed):
    target_ids = np.random.default_rng(seed).permutation(len(targets))
    coord_arrays = (
        np.reshape(coords, (-1, 2)).T.astype(float) for coords in (points, targets)
    )
    actual = find_nearest_in_run(*coord_arrays, target_ids, np.full(len(points), -1))
    expected = [
        min(
            ((x - tx) ** 2 + (y - ty) ** 2, target_id)
            for target_id, (tx, ty) in zip(target_ids, targets)
        )
        for x, y in points
    ]
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize(
    "centre", [5000, pytest.param(2**25, id="where the curve starts over")]
)
def test_most_points_are_resolved_without_a_shuffle_per_tier(spark, centre):
    session = create_non_adaptive_session(spark)
    rng = np.random.default_rng(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    points, targets = (
        centre + rng.integers(-1000, 1000, (50_000, 2)).astype(float) for _ in range(2)
    )
    schema = "gid bigint, easting double, northing double"
    input_dfs = (
        make_df(session, schema, [(n, *xy) for n, xy in enumerate(coords.tolist())])
        for coords in (points, targets)
    )
    nearest_df = with_nearest(*input_dfs, "gid").select("gid", "nearest", "distance_m")
    assert measure_shuffle(nearest_df) < 8 * len(points)
    rows = sorted(nearest_df.collect())
    assert [row.gid for row in rows] == list(range(len(points)))
    for gid, nearest_id, distance in rows[::25]:
        squared_distances = sum(
            (targets[:, axis] - points[gid, axis]) ** 2 for axis in (0, 1)
        )
        assert (nearest_id, distance) == (
            squared_distances.argmin(),
            np.sqrt(squared_distances.min()),
        )
