"""Compare spatial searches with brute-force results on data with dense clusters, ties and distant outliers."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, date_add, lit

from hexgrowth.functions.text import deletion_keys
from hexgrowth.operators.box_sums import (
    compute_slab_count,
    sum_in_boxes,
    compute_dominance_sums,
)
from hexgrowth.operators.estates import cluster_sites
from hexgrowth.operators.medians import compute_exact_medians
from hexgrowth.operators.nearest import with_nearest
from hexgrowth.operators.projection import has_valid_coordinates, project
from hexgrowth.operators.reissues import MatchRule, match_reissues, trace_lineage
from hexgrowth.queries import patterns
from hexgrowth.queries.inputs import Inputs
from hexgrowth.queries.sql import load_expected_sql
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.made_up import HOME_COORDS, NEW, OLD, make_df

PAIRS = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), max_size=25)


@given(PAIRS, PAIRS)
def test_dominance_sums_match_brute_force(points, limits):
    weights = 2 ** np.arange(len(points))[:, None]
    sums = compute_dominance_sums(
        *np.reshape(points, (-1, 2)).T, weights, *np.reshape(limits, (-1, 2)).T
    )
    assert sums[:, 0].tolist() == [
        sum(2**i for i, (x, y) in enumerate(points) if x < x_limit and y < y_limit)
        for x_limit, y_limit in limits
    ]


@pytest.mark.parametrize("slab_rows", [60, 100_000])
def test_box_sums_handle_boundary_points_and_duplicate_longitudes(spark, slab_rows):
    rng = random.Random(5)

    def random_coord() -> float:
        return rng.choice(
            [
                0.0,
                -0.0,
                float(rng.randint(-3, 3)),
                round(rng.uniform(-3, 3), 1),
                rng.uniform(-3, 3),
            ]
        )

    points = [(random_coord(), random_coord(), rng.randint(1, 9)) for _ in range(1500)]
    spans = [
        (
            sorted((random_coord(), random_coord())),
            sorted((random_coord(), random_coord())),
        )
        for _ in range(300)
    ]
    boxes = [(xs[0], ys[0], xs[1], ys[1]) for xs, ys in spans] + [
        (-1.7e308, -1e9, 1.7e308, 1e9)
    ]
    actual = sum_in_boxes(
        make_df(spark, "west double, south double, east double, north double", boxes),
        make_df(
            spark,
            "longitude double, latitude double, weight bigint",
            [*points, (None, 0.0, 1), (0.0, 91.0, 1)],
        ),
        ["weight"],
        slab_rows,
    ).collect()
    expected = {
        (w, s, e, n): sum(
            weight for x, y, weight in points if w <= x <= e and s <= y <= n
        )
        for w, s, e, n in boxes
    }
    assert sorted(actual) == sorted((*box, total) for box, total in expected.items())


@pytest.mark.parametrize("rows", [100, 10**6, 10**12])
def test_prefix_sum_grid_is_smaller_than_input(rows):
    assert (2 * compute_slab_count(rows, 60)) ** 2 <= rows / 4


def test_exact_medians_of_small_tied_and_large_groups(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.expovariate(1) for _ in range(size)]
        for size in (1, 2, 3, 4, 499, 500, 1001, 2000, 40_000)
    }
    groups |= {-1: [7.0] * 5000, -2: [0.0] * 3000 + [1e9] * 3000}
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = compute_exact_medians(
        make_df(spark, "key int, value double", rows).repartition(7),
        ["key"],
        ["value"],
        len(rows),
    )
    assert sorted(medians_df.collect()) == sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )


@pytest.mark.parametrize("target_count", [0, 1, 20, 3000])
def test_nearest_neighbour_matches_brute_force(spark, target_count):
    rng = random.Random(target_count)

    def random_position() -> tuple[float, float]:
        step = rng.choice([2**-9, 1, 1, 2**10, 2**19])
        return float(step * rng.randint(-20, 20)), float(step * rng.randint(-20, 20))

    points, targets = (
        [(gid, *random_position()) for gid in range(count)]
        for count in (600, target_count)
    )
    schema = "gid bigint, easting double, northing double"
    actual = (
        with_nearest(
            make_df(spark, schema, points), make_df(spark, schema, targets), "gid"
        )
        .orderBy("gid")
        .collect()
    )
    expected = [
        min((((x - a) ** 2 + (y - b) ** 2, gid) for gid, a, b in targets), default=None)
        for _, x, y in points
    ]
    assert [row.nearest for row in actual] == [match and match[1] for match in expected]
    assert [row.distance_m for row in actual] == pytest.approx(
        [match and match[0] ** 0.5 for match in expected]
    )


def reference_dbscan(points_df) -> list[tuple]:
    sites = (
        project(points_df.where(has_valid_coordinates()))
        .groupBy("easting", "northing")
        .agg(F.min("gid"), F.count("*"))
        .collect()
    )
    x, y, gids, counts = map(np.array, zip(*sites))
    neighbours = [
        np.flatnonzero((x - x[site]) ** 2 + (y - y[site]) ** 2 <= 2500)
        for site in range(len(sites))
    ]
    cluster_ids = {}
    for seed in np.argsort(gids):
        stack = [seed] if len(neighbours[seed]) >= 5 else []
        while stack:
            if (site := stack.pop()) not in cluster_ids:
                cluster_ids[site] = gids[seed]
                stack.extend(neighbours[site] if len(neighbours[site]) >= 5 else [])
    roles = [
        (
            "core"
            if len(neighbours[site]) >= 5
            else "border" if site in cluster_ids else "noise"
        )
        for site in range(len(sites))
    ]
    return sorted(zip(gids, counts, roles, map(cluster_ids.get, range(len(sites)))))


def test_estate_clusters_match_reference_dbscan_on_sample_release(spark, releases):
    new_points_df = (
        Inputs(spark, releases["sample"])
        .first_dated_points()
        .where("year(date_created) >= 2013")
    )
    assert sorted(
        patterns.new_estate_clusters(spark, releases["sample"]).collect()
    ) == reference_dbscan(new_points_df)


def test_cluster_sites_handles_barely_connected_dense_clusters(spark):
    rng = random.Random(4)
    centres = [
        (132 + rng.uniform(-0.004, 0.004), -25 + rng.uniform(-0.004, 0.004))
        for _ in range(220)
    ]
    positions = [
        (rng.gauss(x, 3e-5), rng.gauss(y, 3e-5))
        for x, y in centres
        for _ in range(rng.choice([1, 1, 25]))
    ]
    rows = [
        (gid, *position)
        for gid, position in enumerate(
            [*positions, *positions[:30], (None, 0.0), (0.0, 0.0)]
        )
    ]
    points_df = make_df(spark, "gid bigint, longitude double, latitude double", rows)
    expected = reference_dbscan(points_df)
    assert {role for _, _, role, _ in expected} == {"core", "border", "noise"}
    assert sorted(cluster_sites(points_df, crowd=6).collect()) == expected


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    if one[0] == other[0]:
        return edit_distance(one[1:], other[1:])
    return 1 + min(
        edit_distance(one[1:], other),
        edit_distance(one, other[1:]),
        edit_distance(one[1:], other[1:]),
    )


def test_strings_within_two_edits_share_a_deletion_key(spark):
    rng = random.Random(6)

    def apply_random_edit(text: str) -> str:
        index = rng.randint(0, len(text))
        return (
            text[:index]
            + rng.choice(["", "É", "😀"])
            + text[index + rng.randint(0, 1) :]
        )

    texts = [
        "".join(rng.choices("AB É", k=length))
        for length in (1, 2, 3, 20, 94, 95, 96, 97, 98, 99, 100, 300) * 8
    ]
    pairs_df = make_df(
        spark,
        "one string, other string",
        [(text, apply_random_edit(apply_random_edit(text))) for text in texts],
    )
    assert pairs_df.where(
        ~arrays_overlap(deletion_keys(col("one"), 2), deletion_keys(col("other"), 2))
    ).isEmpty()


@pytest.mark.parametrize("crowd", [3, 25, 2000])
def test_match_reissues_with_duplicate_addresses_and_ids_at_one_position(spark, crowd):
    rng = random.Random(8)

    def random_pid_and_address() -> tuple[str, str]:
        return f"P{rng.randrange(40)}", "".join(
            rng.choices("1É😀", k=rng.choice([1, 1, 4, 6, 7]))
        )

    current = [
        (
            gid,
            *random_pid_and_address(),
            NEW + timedelta(days=rng.choice([-1, 0, 31, 32])),
        )
        for gid in range(300)
    ]
    retired = dict(random_pid_and_address() for _ in range(60))
    expected = []
    for gid, pid, text, date_created in current:
        edits, best_pid = min(
            (edit_distance(text, old_text), old_pid)
            for old_pid, old_text in retired.items()
            if old_pid != pid
        )
        if edits <= 2 and 0 <= (date_created - NEW).days <= 31:
            expected.append((gid, best_pid, edits))

    position_cols = {axis: lit(value) for axis, value in HOME_COORDS.items()}
    addresses_df = make_df(
        spark, "gid bigint, gnaf_pid string, address string, date_created date", current
    )
    history_df = make_df(
        spark, "gnaf_pid string, address string", [*retired.items()] * 2
    ).withColumns({"date_created": lit(OLD), "date_retired": lit(NEW), **position_cols})
    matches_df = match_reissues(
        addresses_df.withColumns(position_cols), history_df, MatchRule(crowd=crowd)
    )
    assert (
        sorted(matches_df.select("gid", "retired_pid", "edits").collect()) == expected
    )


@pytest.mark.parametrize(
    ("count", "spread", "days"), [(1200, 2.5e-4, [0, 1, 20, 40]), (50_000, 6e-5, [0])]
)
def test_match_reissues_with_identical_addresses_at_distinct_positions(
    spark, count, spread, days
):
    rng = random.Random(count)

    def make_dense_points_df(**date_cols):
        rows = [
            (
                gid,
                f"P{pid:05d}",
                *(
                    coord + rng.uniform(-spread, spread)
                    for coord in HOME_COORDS.values()
                ),
                rng.choice(days),
            )
            for gid, pid in enumerate(rng.sample(range(count), count))
        ]
        points_df = make_df(
            spark,
            "gid bigint, gnaf_pid string, longitude double, latitude double, day int",
            rows,
        )
        return points_df.withColumns({"address": lit("1 SAME STREET"), **date_cols})

    date_col = date_add(lit(NEW), col("day"))
    addresses_df = make_dense_points_df(date_created=date_col)
    history_df = make_dense_points_df(
        date_created=lit(OLD), date_retired=date_col
    ).drop("gid")
    actual = dict(
        match_reissues(addresses_df, history_df, MatchRule(crowd=20))
        .select("gid", "retired_pid")
        .collect()
    )
    history_pdf = project(history_df).orderBy("gnaf_pid").toPandas()
    for row in project(addresses_df).where(f"gid % {count // 1200} = 0").collect():
        is_near = (history_pdf.easting - row.easting) ** 2 + (
            history_pdf.northing - row.northing
        ) ** 2 <= 400
        candidate_pids = set(
            history_pdf.gnaf_pid.to_numpy()[
                is_near & (row.day - history_pdf.day).between(0, 31)
            ][:2]
        ) - {row.gnaf_pid}
        assert actual.get(row.gid) == min(candidate_pids, default=None)


def test_lineage_is_unchanged_when_dense_areas_use_text_blocking(spark, releases):
    inputs = Inputs(spark, releases["awkward"])
    lineage_df = trace_lineage(
        inputs.first_dated_points(), inputs["address_history"], MatchRule(crowd=1)
    )
    assert_same_rows(
        lineage_df,
        run_duckdb_query(load_expected_sql("address_lineage"), inputs.folder),
    )
