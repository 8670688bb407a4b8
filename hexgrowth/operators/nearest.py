"""An exact nearest-neighbour join between tables of projected points, with no limit on the distance.

Points and sites (distinct target positions) are sorted together along a Z-order curve. Each point first finds the
nearest site in its own run, a contiguous chunk of the sorted rows. That result is final unless the search circle
through that site may overlap another run.

For the few remaining points, the sites are packed into a bounding-box tree in Z-order, with one table per tier.
Each point uses its best distance so far as an upper bound and descends the tree with one join per tier, pruning
boxes that cannot contain a nearer site. The fanout is fixed, so a point is compared with a few dozen boxes per
tier regardless of site density.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
)

from hexgrowth.functions.albers import double_literal
from hexgrowth.operators.projection import PROJECTED_COLUMNS, squared_distance
from hexgrowth.operators.relational import skew_join, with_columns_evaluated_once
from hexgrowth.workspace import (
    materialize,
    materialize_with_metrics,
    get_target_task_count,
)

# Up to this many target positions are inlined into the query as literals, which avoids a shuffle.
_MAX_INLINE_TARGETS = 32

# Each tree node has 2**5 children.
_FANOUT_BITS = 5

# Arrow batches per run, fanout of each run's in-memory tree, and maximum (point, box) pairs tested at once.
_BATCHES_PER_RUN = 16
_RUN_FANOUT = 4
_MAX_PAIRS_PER_CHUNK = 2**16

_SENTINEL_ID = np.iinfo(np.int64).max

# Shifts and masks that spread the low 31 bits of an integer across the even bit positions for Morton encoding.
_MORTON_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def with_nearest(
    points: DataFrame, targets: DataFrame, target_id_col: str
) -> DataFrame:
    """Add the integer id of each point's nearest target as ``nearest``, and its ``distance_m``.

    Ties are broken by smallest id. Both columns are null only if there are no targets. Every row of both inputs
    must have a non-null ``easting`` and ``northing``.
    """
    sites, metrics = materialize_with_metrics(
        targets.groupBy(*PROJECTED_COLUMNS).agg(
            F.min(target_id_col).cast("long").alias("nearest")
        )
    )
    if metrics["rows"] <= _MAX_INLINE_TARGETS:
        inline_targets = {
            site.nearest: (site.easting, site.northing)
            for site in sites.take(_MAX_INLINE_TARGETS)
        }
        matched = with_nearest_constant(points, PROJECTED_COLUMNS, inline_targets)
        return matched.withColumn("distance_m", sqrt("squared_distance")).drop(
            "squared_distance"
        )
    points = materialize(points)
    return skew_join(
        points,
        _find_nearest_in_tree(points.select(*PROJECTED_COLUMNS).distinct(), sites),
        PROJECTED_COLUMNS,
    )


def with_nearest_constant(
    points: DataFrame, axes: Sequence[str], targets: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Add the ``nearest`` id and ``squared_distance`` for a small set of literal targets. Ties use the smallest id."""
    distance_cols = {
        target_id: f"_square_{index}" for index, target_id in enumerate(sorted(targets))
    }
    distance_exprs = {
        name: " + ".join(
            f"pow({axis} - {double_literal(value)}, 2)"
            for axis, value in zip(axes, targets[target_id])
        )
        for target_id, name in distance_cols.items()
    }
    min_expr = f"array_min(CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>))"
    match_exprs = [
        f"IF({name} = _least, {target_id}L, NULL)"
        for target_id, name in distance_cols.items()
    ]
    result_exprs = {
        "nearest": f"coalesce({', '.join([*match_exprs, 'bigint(NULL)'])})",
        "squared_distance": "_least",
    }
    return with_columns_evaluated_once(
        points, distance_exprs, {"_least": min_expr}, result_exprs
    )


def find_nearest_in_run(
    points: np.ndarray, sites: np.ndarray, ids: np.ndarray, seed_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to the nearest site, and the smallest site id at that distance.

    Distances are infinite if there are no sites. ``points`` and ``sites`` have one row per axis. The search is fast
    if the sites are sorted in Z-order and ``seed_indices`` holds the index of a nearby site for each point.
    """
    num_points = points.shape[1]
    nearest = np.full(num_points, _SENTINEL_ID)
    if not len(ids):
        return np.full(num_points, np.inf), nearest
    bounds = np.square(points - sites.take(seed_indices, axis=1, mode="clip")).sum(
        axis=0
    )
    box_mins, box_maxs = [sites], [sites]
    while box_mins[-1].shape[1] > 1:
        starts = np.arange(0, box_mins[-1].shape[1], _RUN_FANOUT)
        box_mins.append(np.minimum.reduceat(box_mins[-1], starts, axis=1))
        box_maxs.append(np.maximum.reduceat(box_maxs[-1], starts, axis=1))
    stack = [
        (len(box_mins) - 1, np.arange(num_points), np.zeros(num_points, dtype=np.int64))
    ]
    while stack:
        tier, point_idx, box_idx = stack.pop()
        coords = points.take(point_idx, axis=1)
        clamped = coords.clip(
            box_mins[tier].take(box_idx, axis=1, mode="clip"),
            box_maxs[tier].take(box_idx, axis=1, mode="clip"),
        )
        is_candidate = (
            np.square(coords - clamped).sum(axis=0) <= bounds[point_idx]
        ) & (box_idx < box_mins[tier].shape[1])
        point_idx, box_idx = point_idx[is_candidate], box_idx[is_candidate]
        first_site_idx = box_idx * _RUN_FANOUT**tier
        sq_distances = np.square(
            points.take(point_idx, axis=1) - sites.take(first_site_idx, axis=1)
        ).sum(axis=0)
        nearest[point_idx[sq_distances < bounds[point_idx]]] = _SENTINEL_ID
        np.minimum.at(bounds, point_idx, sq_distances)
        np.minimum.at(
            nearest,
            point_idx,
            np.where(
                sq_distances == bounds[point_idx], ids[first_site_idx], _SENTINEL_ID
            ),
        )
        if tier:
            point_idx, box_idx = (
                point_idx.repeat(_RUN_FANOUT),
                (_RUN_FANOUT * box_idx[:, None] + np.arange(_RUN_FANOUT)).ravel(),
            )
            chunks = (
                slice(start, start + _MAX_PAIRS_PER_CHUNK)
                for start in range(0, len(box_idx), _MAX_PAIRS_PER_CHUNK)
            )
            stack += [(tier - 1, point_idx[chunk], box_idx[chunk]) for chunk in chunks]
    return bounds, nearest


def _find_nearest_in_tree(positions: DataFrame, sites: DataFrame) -> DataFrame:
    num_tasks = get_target_task_count(positions.sparkSession)
    num_partitions = 4 * num_tasks
    local_results, metrics = materialize_with_metrics(
        _search_z_order_partitions(positions, sites, num_partitions), rank=F.max("rank")
    )
    rank_bits = metrics["rank"].bit_length()
    height = math.ceil((rank_bits + (num_partitions - 1).bit_length()) / _FANOUT_BITS)
    leaves = local_results.filter("is_site").selectExpr(
        f"shiftleft(bigint(stretch), {rank_bits}) + rank AS node",
        "easting AS west",
        "northing AS south",
        "easting AS east",
        "northing AS north",
        "nearest",
    )
    boxes = materialize(
        leaves.withColumn("tier", explode(sequence(lit(1), lit(height))))
        .groupBy("tier", expr(f"node >> (tier * {_FANOUT_BITS})").alias("node"))
        .agg(
            *(F.min(side).alias(side) for side in ("west", "south")),
            *(F.max(side).alias(side) for side in ("east", "north")),
        )
    )
    query_points = local_results.filter("NOT is_site")
    candidates = (
        query_points.filter("NOT is_final")
        .selectExpr(*PROJECTED_COLUMNS, "bound", "0L AS node")
        .repartition(num_tasks, *PROJECTED_COLUMNS)
    )
    for tier in range(height - 1, 0, -1):
        children = _expand_candidate_children(
            candidates, boxes.filter(col("tier") == tier)
        )
        new_bound = least(
            "bound",
            F.min(_squared_minmax_distance()).over(
                Window.partitionBy(*PROJECTED_COLUMNS)
            ),
        )
        candidates = (
            children.withColumn("bound", new_bound)
            .filter("gap <= bound")
            .select(*PROJECTED_COLUMNS, "bound", "node")
        )
    tree_matches = (
        _expand_candidate_children(candidates, leaves)
        .groupBy(*PROJECTED_COLUMNS)
        .agg(F.min(struct("gap", "nearest")).alias("best"))
    )
    matches = tree_matches.select(*PROJECTED_COLUMNS, "best.*").union(
        query_points.filter("is_final").select(*PROJECTED_COLUMNS, "bound", "nearest")
    )
    return matches.select(
        *PROJECTED_COLUMNS, "nearest", sqrt("gap").alias("distance_m")
    )


def _search_z_order_partitions(
    positions: DataFrame, sites: DataFrame, num_partitions: int
) -> DataFrame:
    """Range-partition and sort positions and sites together by Morton key, then search each run locally.

    Each site gets its ``rank`` among the sites in its partition (``stretch``). Each position gets the ``nearest``
    site in its run and the squared distance to it as ``bound``. All keys in a square lie between those of its
    south-west and north-east corners, so ``is_final`` is true if the run's key range covers both corners of the
    search circle's bounding square.
    """
    schema = "easting double, northing double, nearest long, bound double, is_site boolean, rank long, first long, last long"
    searched = (
        _with_morton_key(
            sites.dropna(subset="nearest").unionByName(
                positions, allowMissingColumns=True
            ),
            "key",
        )
        .repartitionByRange(num_partitions, "key")
        .sortWithinPartitions("key")
        .mapInArrow(_search_runs, schema)
    )
    # Pad the radius by a margin much larger than any floating-point error.
    radius = sqrt("bound") + 0.001
    with_corner_keys = _with_morton_key(
        _with_morton_key(searched, "lowest", -radius), "highest", radius
    )
    is_final = expr("first < lowest AND highest < last")
    for axis in PROJECTED_COLUMNS:
        is_final &= shiftright(_quantise_coordinate(axis, -radius), 31) == shiftright(
            _quantise_coordinate(axis, radius), 31
        )
    partition_id = spark_partition_id().alias("stretch")
    return with_corner_keys.select(
        *PROJECTED_COLUMNS,
        "nearest",
        "bound",
        "is_site",
        "rank",
        partition_id,
        is_final.alias("is_final"),
    )


def _search_runs(stretch: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each run of a sorted partition, yielding its rows with their results and its ``first`` and ``last`` key."""
    rank_offset = 0
    for batches in batched(stretch, _BATCHES_PER_RUN):
        run = pa.Table.from_batches(batches)
        coords = np.stack([run[axis].to_numpy() for axis in PROJECTED_COLUMNS])
        is_site = run["nearest"].is_valid().to_numpy()
        ids = run["nearest"].fill_null(0).to_numpy().copy()
        ranks = np.cumsum(is_site) - 1
        bounds = np.zeros(len(run))
        bounds[~is_site], ids[~is_site] = find_nearest_in_run(
            coords.compress(~is_site, axis=1),
            coords.compress(is_site, axis=1),
            ids[is_site],
            ranks[~is_site],
        )
        key_range = {
            name: pa.repeat(run["key"][row], len(run))
            for name, row in (("first", 0), ("last", -1))
        }
        results = {
            "nearest": ids,
            "bound": bounds,
            "is_site": is_site,
            "rank": rank_offset + ranks,
        }
        yield pa.record_batch(
            dict(zip(PROJECTED_COLUMNS, coords)) | results | key_range
        )
        rank_offset += is_site.sum()


def _quantise_coordinate(axis: str, offset: Column | int) -> Column:
    """Quantise a coordinate to 1/32 metre from an origin outside the projection. Morton keys wrap every 2**31 units."""
    return floor((col(axis) + offset + 2**25) * 32)


def _with_morton_key(
    points: DataFrame, output_col: str, offset: Column | int = 0
) -> DataFrame:
    """Add a Morton (Z-order) key by interleaving the bits of both coordinates, after adding ``offset`` to each."""
    for axis in PROJECTED_COLUMNS:
        points = points.withColumn(
            f"_{axis}", pmod(_quantise_coordinate(axis, offset), 2**31)
        )
        for shift, mask in _MORTON_MASKS:
            points = points.withColumn(
                f"_{axis}", expr(f"(_{axis} | (_{axis} << {shift})) & {mask}")
            )
    return points.withColumn(output_col, expr("_easting | (_northing << 1)")).drop(
        "_easting", "_northing"
    )


def _expand_candidate_children(candidates: DataFrame, children: DataFrame) -> DataFrame:
    """Join each candidate node to its children, keeping those whose squared distance (``gap``) is within the bound."""
    closest_point = expr("greatest(west, least(east, easting))"), expr(
        "greatest(south, least(north, northing))"
    )
    return (
        candidates.withColumnRenamed("node", "parent")
        .join(children.withColumn("parent", shiftright("node", _FANOUT_BITS)), "parent")
        .withColumn("gap", squared_distance(*closest_point))
        .filter("gap <= bound")
    )


def _squared_minmax_distance() -> Column:
    """Return the squared MINMAXDIST, an upper bound on the squared distance to the nearest site in a box.

    The bound holds because every side of a minimum bounding box touches a site.
    """
    dx_squared = [F.pow(col("easting") - col(side), 2) for side in ("west", "east")]
    dy_squared = [F.pow(col("northing") - col(side), 2) for side in ("south", "north")]
    return least(
        least(*dx_squared) + greatest(*dy_squared),
        greatest(*dx_squared) + least(*dy_squared),
    )
