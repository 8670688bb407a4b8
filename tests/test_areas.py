"""Tests for graph operators on cells and rows, checked against simple in-memory reference implementations.

The tests use very small blocks so that small inputs cross many block boundaries.
"""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexgrowth.grid import CORNERS, NEIGHBOURS, ORIGIN_X, ORIGIN_Y, STANDARD
from hexgrowth.operators.chains import resolve_chains
from hexgrowth.operators.components import connected_components, find_component_roots
from hexgrowth.operators.districts import balanced_districts
from hexgrowth.operators.frontier import frontier_steps
from hexgrowth.operators.regions import growth_regions, region_outlines
from hexgrowth.queries import patterns
from hexgrowth.queries.sql import load_expected_sql
from tests.comparison import run_duckdb_query
from tests.made_up import make_df

CELLS_SCHEMA = "level int, x int, y int, difference bigint, count_baseline bigint"


def generate_random_cells(
    seed: int, density: float, reach: int = 24
) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    indexes = (
        (i, j)
        for i, j in product(range(-reach, reach), range(-2 * reach, 2 * reach))
        if (i + j) % 2 == 0
    )
    return [
        (ORIGIN_X + 225 * i, ORIGIN_Y + 130 * j)
        for i, j in indexes
        if rng.random() < density
    ]


def search(sources, cells, level: int = 0) -> dict:
    """Run a multi-source BFS, mapping each reachable cell to the hop count and coordinates of its nearest source.

    Ties go to the source with the smallest coordinates.
    """
    q, h = STANDARD[level].q, STANDARD[level].h
    visited = {cell: (0, *cell) for cell in sorted(sources)}
    queue = list(visited)
    for x, y in queue:
        for neighbour in ((x + 3 * q * dx, y + h * dy) for dx, dy in NEIGHBOURS):
            if neighbour in cells and neighbour not in visited:
                visited[neighbour] = (visited[x, y][0] + 1, *visited[x, y][1:])
                queue.append(neighbour)
    return visited


def compute_expected_components(edges) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_connected_components_within_block(edges):
    assert dict(
        zip(*find_component_roots(*np.array(edges).T))
    ) == compute_expected_components(edges)


def test_connected_components_across_blocks_and_layers(spark):
    rng = random.Random(1)
    src_nodes = [(rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(5000)]
    edges_by_layer = {
        0: [
            ((i, j), (i + rng.randint(-2, 2), j + rng.randint(-2, 2)))
            for i, j in src_nodes
        ],
        -1: list(pairwise((i, i // 3) for i in range(900, -900, -2))),
    }
    rows = [
        (layer, *src, *dst)
        for layer, edges in edges_by_layer.items()
        for src, dst in edges
    ]
    labels_df = connected_components(
        make_df(spark, "layer int, i int, j int, to_i int, to_j int", rows),
        2,
        block_bits=3,
    )
    expected = [
        (layer, *node, *root)
        for layer, edges in edges_by_layer.items()
        for node, root in compute_expected_components(edges).items()
    ]
    assert sorted(labels_df.collect()) == sorted(expected)


def test_resolves_long_merging_and_cyclic_chains(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    star = [(node, 100) for node in range(1000, 1500)]
    cycles = [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        *((node, node + 1) for node in range(-90, -4)),
    ]
    resolved = resolve_chains(
        make_df(spark, "node int, target int", chain + star + cycles)
    ).collect()
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 0, 101) for node, _ in star
    ]
    assert sorted(resolved) == sorted(
        expected + [(node, None, None) for node, _ in cycles]
    )


def test_frontier_matches_bfs_across_blocks(spark):
    cells = generate_random_cells(2, 0.62, reach=14)
    established = set(random.Random(2).sample(cells, 5))
    counts_df = make_df(
        spark,
        CELLS_SCHEMA,
        [(0, *cell, 1, 5 if cell in established else 4) for cell in cells],
    )
    nearest_sources = search(established, set(cells))
    assert len(nearest_sources) < len(cells) and max(nearest_sources.values())[0] > 10
    expected = [(*cell, 1, *nearest_sources.get(cell, (None,) * 3)) for cell in cells]
    assert sorted(frontier_steps(counts_df, block_bits=3).collect()) == sorted(expected)


def test_frontier_matches_bfs_on_sample_register(spark, releases):
    counts = run_duckdb_query(
        load_expected_sql("cell_counts"), releases["sample"]
    ).to_pylist()
    cells = {(row["x"], row["y"]): row for row in counts if row["level"] == 0}
    nearest_sources = search(
        [cell for cell, row in cells.items() if row["count_baseline"] >= 5], cells
    )
    expected = [
        (*cell, row["difference"], *nearest_sources.get(cell, (None,) * 3))
        for cell, row in cells.items()
    ]
    assert sorted(
        patterns.frontier_steps(spark, releases["sample"]).collect()
    ) == sorted(expected)


def assert_outlines_enclose(rings, labelled_cells: list[dict]) -> None:
    """Assert that the rings use each boundary edge exactly once and enclose the area of their regions.

    Each ring must start at its smallest vertex, with exterior rings wound clockwise and holes counterclockwise.
    """
    edges, areas = set(), defaultdict(int)
    for cell in labelled_cells:
        level, region = STANDARD[cell["level"]], (
            cell["level"],
            cell["region_x"],
            cell["region_y"],
        )
        corners = [
            (cell["x"] + level.q * dx, cell["y"] + level.h * dy)
            for dx, dy in (*CORNERS, CORNERS[0])
        ]
        edges.update((region, *edge) for edge in pairwise(corners))
        areas[region] += level.area_m2
    ring_edges = []
    for ring in rings:
        region = ring.level, ring.region_x, ring.region_y
        points = [tuple(map(int, point.split(" "))) for point in ring.ring.split(",")]
        assert points[0] == points[-1] == min(points) == (ring.start_x, ring.start_y)
        assert ring.edges == len(points) - 1
        clockwise_area = (
            sum((x1 - x0) * (y0 + y1) for (x0, y0), (x1, y1) in pairwise(points)) // 2
        )
        assert clockwise_area == (-ring.area_m2 if ring.is_hole else ring.area_m2)
        areas[region] -= clockwise_area
        ring_edges += [(region, *edge) for edge in pairwise(points)]
    assert sorted(ring_edges) == sorted(
        (region, a, b) for region, a, b in edges if (region, b, a) not in edges
    )
    assert not any(areas.values())
    assert sum(not ring.is_hole for ring in rings) == len(areas)


def test_outlines_with_holes_and_islands(spark):
    cells_df = make_df(
        spark,
        CELLS_SCHEMA,
        [(0, *cell, 2, 0) for cell in generate_random_cells(3, 0.6)],
    )
    rings = region_outlines(cells_df).collect()
    assert sum(ring.is_hole for ring in rings) > 20
    assert_outlines_enclose(rings, growth_regions(cells_df).toArrow().to_pylist())


def test_outlines_enclose_regions_of_sample_register(spark, releases):
    regions = run_duckdb_query(
        load_expected_sql("growth_regions"), releases["sample"]
    ).to_pylist()
    assert_outlines_enclose(
        patterns.growth_region_outlines(spark, releases["sample"]).collect(), regions
    )


def validate_and_collect_districts(rows) -> list[dict]:
    """Return each district's cells, asserting it is contiguous, identified by its smallest cell and has correct totals."""
    districts = defaultdict(dict)
    for row in rows:
        districts[row.level, row.district_x, row.district_y][row.x, row.y] = row
    for (level, *district_id), cells in districts.items():
        assert tuple(district_id) == min(cells)
        assert search([min(cells)], cells, level).keys() == cells.keys()
        totals = len(cells), sum(row.difference for row in cells.values())
        assert {
            (row.district_cells, row.district_difference) for row in cells.values()
        } == {totals}
    return list(districts.values())


@pytest.mark.parametrize("district_size", [400, 4000])
def test_districts_are_balanced_regardless_of_region_size(spark, district_size):
    q, h = STANDARD[0].q, STANDARD[0].h
    cells = [
        (
            0,
            ORIGIN_X + 3 * q * (200 * region + n % 64),
            ORIGIN_Y + h * (2 * (n // 64) + n % 2),
            2,
            0,
        )
        for region, size in enumerate([4096, 4097, 20_000])
        for n in range(size)
    ]
    rows = balanced_districts(
        growth_regions(make_df(spark, CELLS_SCHEMA, cells)), district_size
    ).collect()
    assert len(rows) == len(cells)
    assert all(
        2 * len(district) == pytest.approx(district_size, rel=0.05)
        for district in validate_and_collect_districts(rows)
    )


@pytest.mark.parametrize("clumps", [4096, 256])
def test_districts_are_contiguous_balanced_and_compact(spark, clumps):
    rng = random.Random(4)
    cells = generate_random_cells(4, 0.85)
    regions_df = growth_regions(
        make_df(
            spark, CELLS_SCHEMA, [(0, *cell, rng.randint(2, 12), 0) for cell in cells]
        )
    )
    rows = balanced_districts(regions_df, 200, clumps=clumps).collect()
    assert sorted((row.x, row.y) for row in rows) == sorted(
        search([cells[len(cells) // 2]], set(cells))
    )

    districts = validate_and_collect_districts(rows)
    weights = [
        sum(row.difference for row in district.values()) for district in districts
    ]
    assert statistics.mean(weights) == pytest.approx(200, rel=0.05)
    assert statistics.pstdev(weights) < 0.05 * 200
    # Normalize by a disc of equal area, whose mean squared distance from the centre is area / (2 * pi).
    dispersion_ratios = [
        np.var(list(cells), axis=0).sum()
        / (len(cells) * STANDARD[0].area_m2 / (2 * np.pi))
        for cells in districts
    ]
    assert statistics.median(dispersion_ratios) < 1.6


def test_districts_cover_large_regions_of_sample_register(spark, releases):
    regions = run_duckdb_query(
        load_expected_sql("growth_regions"), releases["sample"]
    ).to_pylist()
    large_region_cells = [
        tuple(cell.values())[:5]
        for cell in regions
        if cell["region_difference"] >= 200 * 4 ** cell["level"]
    ]
    rows = patterns.balanced_districts(spark, releases["sample"]).collect()
    assert sorted(row[:5] for row in rows) == sorted(large_region_cells)
    assert len(validate_and_collect_districts(rows)) > 1.5 * len(
        {(row.level, row.region_x, row.region_y) for row in rows}
    )
