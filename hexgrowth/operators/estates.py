"""Detect housing estates as dense clusters of sites using grid-based DBSCAN (Ester, Kriegel, Sander and Xu, 1996).

Grid squares are small enough that any two sites in the same square are within the radius. All sites in a square
with enough sites are therefore core without a distance check, and clusters are built by linking squares rather
than sites. Only sites in sparse squares need pairwise comparisons, which keeps the work linear at any density.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from hexgrowth.functions.levels import explode_constant_rows
from hexgrowth.operators.components import connected_components
from hexgrowth.operators.nearest import with_nearest
from hexgrowth.operators.projection import (
    PROJECTED_COLUMNS,
    POSITION_COLUMNS,
    has_valid_coordinates,
    project,
    squared_distance,
)
from hexgrowth.operators.relational import semi_join, skew_join
from hexgrowth.workspace import (
    keeps_only_its_result,
    materialize,
    materialize_with_metrics,
    get_target_task_count,
)

_SQUARE_KEY = ("i", "j")

# Square side as a fraction of the radius: below 1 / sqrt(2), with sites within the radius at most two squares apart.
_SQUARE_SIDE_RATIO = 0.7
_MAX_SQUARE_OFFSET = 2


@keeps_only_its_result
def cluster_sites(
    points: DataFrame, radius_m: float = 50, min_sites: int = 5, crowd: int = 32
) -> DataFrame:
    """Return one row per distinct position, with its smallest gid as ``site_gid``, its ``addresses`` and its cluster.

    ``role`` is ``core`` if at least ``min_sites`` sites, including itself, lie within the radius, ``border`` if
    a core site does, and ``noise`` otherwise. ``estate_gid`` is the smallest core ``site_gid`` in the cluster;
    a border site within range of several clusters takes the smallest. ``crowd`` affects only the algorithm, not
    the result: two squares that both have more than ``crowd`` sites are linked by a nearest-neighbour search.
    """
    crowd = max(crowd, min_sites)
    by_position = points.filter(has_valid_coordinates()).groupBy(*POSITION_COLUMNS)
    sites = project(
        by_position.agg(F.min("gid").alias("site_gid"), count("*").alias("addresses"))
    ).drop(*POSITION_COLUMNS)
    square_indices = {
        name: floor(col(axis) / (_SQUARE_SIDE_RATIO * radius_m)).cast("int")
        for name, axis in zip(_SQUARE_KEY, PROJECTED_COLUMNS)
    }
    sites = materialize(sites.withColumns(square_indices))
    sites = materialize(
        skew_join(
            sites,
            sites.groupBy(*_SQUARE_KEY).agg(count("*").alias("in_square")),
            _SQUARE_KEY,
        )
    )

    is_sparse = col("in_square") < min_sites
    pairs_by_site = _find_pairs_within_radius(
        sites.filter(is_sparse), sites, radius_m
    ).groupBy(*sites.columns)
    sites, max_counts = materialize_with_metrics(
        pairs_by_site.agg((count("*") >= min_sites).alias("is_core")).unionByName(
            sites.filter(~is_sparse).withColumn("is_core", lit(True))
        ),
        square=coalesce(F.max("in_square"), lit(0)),
    )
    core_sites = sites.filter("is_core")
    links_to_cores = materialize(
        _find_pairs_within_radius(
            sites.filter(col("in_square") <= crowd), core_sites, radius_m
        )
        .select(
            when(~col("is_core"), col("site_gid")).alias("border_gid"),
            *_SQUARE_KEY,
            "to_i",
            "to_j",
        )
        .distinct()
    )
    links = links_to_cores.filter("border_gid IS NULL").drop("border_gid")
    if max_counts["square"] > crowd:
        links = links.unionByName(
            _link_dense_squares(sites.filter(col("in_square") > crowd), radius_m)
        )

    estates = materialize(_assign_estate_ids(core_sites, links))
    border_candidates = links_to_cores.filter("border_gid IS NOT NULL").selectExpr(
        "border_gid", "to_i AS i", "to_j AS j"
    )
    border_labels = (
        skew_join(border_candidates, estates, _SQUARE_KEY)
        .groupBy(col("border_gid").alias("site_gid"))
        .agg(F.min("estate_gid").alias("estate_gid"))
    )
    labelled = skew_join(core_sites, estates, _SQUARE_KEY).unionByName(
        skew_join(sites.filter("NOT is_core"), border_labels, ["site_gid"], "left")
    )
    role = (
        when(col("is_core"), "core")
        .when(col("estate_gid").isNotNull(), "border")
        .otherwise("noise")
    )
    return labelled.select("site_gid", "addresses", role.alias("role"), "estate_gid")


def _find_pairs_within_radius(
    sites: DataFrame, candidates: DataFrame, radius_m: float
) -> DataFrame:
    """Join each site to the candidates within the radius, adding the candidate's square as ``to_i``, ``to_j``."""
    tile_size = 2.01 * radius_m
    padded_radius = 1.001 * radius_m
    sites = sites.repartition(get_target_task_count(sites.sparkSession), "site_gid")
    for tile_col, axis in zip(("column", "row"), map(col, PROJECTED_COLUMNS)):
        tiles = sequence(
            floor((axis - padded_radius) / tile_size),
            floor((axis + padded_radius) / tile_size),
        )
        sites = sites.withColumn(tile_col, explode(tiles))
    candidates = candidates.select(
        floor(col("easting") / tile_size).alias("column"),
        floor(col("northing") / tile_size).alias("row"),
        *(col(name).alias(f"to_{name}") for name in (*PROJECTED_COLUMNS, *_SQUARE_KEY)),
    )
    is_within_radius = (
        squared_distance(col("to_easting"), col("to_northing")) <= radius_m**2
    )
    return skew_join(sites, candidates, ["column", "row"]).filter(is_within_radius)


def _link_dense_squares(sites: DataFrame, radius_m: float) -> DataFrame:
    """Return the pairs of dense squares that have sites within the radius of each other, including self-pairs.

    Each site queries its nearest neighbour in the surrounding dense squares. To run all queries as one join, the
    squares are translated far apart, and each query site is translated by the offset of its target square.
    """

    def translate_by_square(i: str, j: str) -> dict:
        gap = 8 * radius_m
        return {
            "easting": col("easting") + gap * col(i),
            "northing": col("northing") + gap * col(j),
        }

    offset_range = range(-_MAX_SQUARE_OFFSET, _MAX_SQUARE_OFFSET + 1)
    forward_offsets = explode_constant_rows(
        {"across": di, "up": dj}
        for di, dj in product(offset_range, offset_range)
        if (di, dj) > (0, 0)
    )
    squares = sites.selectExpr(*_SQUARE_KEY, "i AS to_i", "j AS to_j").distinct()
    queries = sites.select("*", forward_offsets).selectExpr(
        *PROJECTED_COLUMNS, *_SQUARE_KEY, "i + across AS to_i", "j + up AS to_j"
    )
    queries = semi_join(queries, squares, ["to_i", "to_j"])
    targets = sites.withColumns(translate_by_square("i", "j"))
    matches = with_nearest(
        queries.withColumns(translate_by_square("to_i", "to_j")), targets, "site_gid"
    )
    return (
        matches.filter(col("distance_m") <= radius_m)
        .select(*squares.columns)
        .distinct()
        .unionByName(squares)
    )


def _assign_estate_ids(core_sites: DataFrame, links: DataFrame) -> DataFrame:
    root_key = ["root_i", "root_j"]
    min_core_gids = core_sites.groupBy(*_SQUARE_KEY).agg(
        F.min("site_gid").alias("site_gid")
    )
    components = connected_components(
        links.withColumn("layer", lit(0)), _MAX_SQUARE_OFFSET
    )
    squares = materialize(components.join(min_core_gids, list(_SQUARE_KEY)))
    estate_ids = squares.groupBy(*root_key).agg(F.min("site_gid").alias("estate_gid"))
    return skew_join(squares, estate_ids, root_key).select(*_SQUARE_KEY, "estate_gid")
