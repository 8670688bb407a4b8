"""Exact range sums over the points in many bounding boxes, without a box-to-point join.

A box can cover a continent, so joining boxes to points is quadratic. Instead, each box's sum is computed by
inclusion-exclusion from the dominance sums at its four corners (the total of all points south-west of the
corner). Points and corners are partitioned by quantile into vertical slabs and, separately, horizontal bands.
A corner's dominance sum then has three parts:

- points in the same slab, summed by one task per slab;
- points in the same band in slabs further west, summed by one task per band;
- whole slab-by-band rectangles, looked up in a 2D prefix-sum table.

Each point and corner is shuffled to two groups, regardless of box size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, rint, when

from hexgrowth.functions.boxes import BOX_COLUMNS
from hexgrowth.operators.projection import has_valid_coordinates
from hexgrowth.operators.relational import skew_join
from hexgrowth.workspace import (
    materialize,
    materialize_with_metrics,
    get_target_task_count,
)


def sum_in_boxes(
    boxes: DataFrame,
    points: DataFrame,
    weight_cols: Sequence[str],
    rows_per_slab: int = 25_000,
) -> DataFrame:
    """Sum the integer ``weight_cols`` over the points in each distinct box. Bounds must be ordered and are inclusive."""
    sites = (
        points.where(has_valid_coordinates())
        .groupBy(
            col("longitude").cast("double").alias("x"),
            col("latitude").cast("double").alias("y"),
        )
        .agg(*_sum_weights(weight_cols))
    )
    # x_side and y_side break ties: a corner sorts before (-1) or after (1) points with the same coordinate.
    corners = (
        boxes.select(*BOX_COLUMNS)
        .distinct()
        .selectExpr(
            "*",
            "stack(4, west, south, -1, -1, east, south, 1, -1, west, north, -1, 1, east, north, 1, 1)"
            " AS (x, y, x_side, y_side)",
        )
    )
    corners_and_sites, metrics = materialize_with_metrics(
        corners.unionByName(sites, allowMissingColumns=True).fillna(0)
    )
    if not metrics["rows"]:
        return boxes.select(*BOX_COLUMNS).withColumns(
            {name: lit(0).cast("long") for name in weight_cols}
        )
    num_slabs = compute_slab_count(metrics["rows"], rows_per_slab)
    bucketed = _assign_slabs_and_bands(corners_and_sites, num_slabs)
    partial_sums = _sum_within_strips(bucketed, weight_cols).unionByName(
        _sum_whole_rectangles(bucketed, weight_cols, 2 * num_slabs)
    )
    signed_sums = [
        F.sum(col("x_side") * col("y_side") * col(name)).alias(name)
        for name in weight_cols
    ]
    return partial_sums.groupBy(*BOX_COLUMNS).agg(*signed_sums)


def compute_slab_count(num_rows: int, rows_per_slab: int) -> int:
    """Return the slab count for ``rows_per_slab``, capped to keep the prefix-sum table within a quarter of ``num_rows``."""
    return max(min(math.ceil(num_rows / rows_per_slab), math.isqrt(num_rows) // 4), 2)


def estimate_in_boxes(
    boxes: DataFrame, points: DataFrame, weight_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Snap each box's bounds by less than ``tolerance`` times its width or height, and add the snapped box's sums.

    Bounds are rounded to multiples of a power of two, so boxes that differ by a few pixels are deduplicated and
    summed once. Bounds along an axis with zero extent are left unchanged.
    """

    def snap_bound(bound: str, extent: Column) -> Column:
        step = F.pow(2.0, floor(log2(extent * tolerance)))
        return when(
            extent.between(1e-9, 1e9), rint(col(bound) / step) * step
        ).otherwise(col(bound))

    width = col("east") - col("west")
    height = col("north") - col("south")
    snapped_bounds = {
        bound: snap_bound(bound, extent)
        for bound, extent in zip(BOX_COLUMNS, (width, height, width, height))
    }
    snapped_boxes = materialize(boxes.withColumns(snapped_bounds))
    return skew_join(
        snapped_boxes, sum_in_boxes(snapped_boxes, points, weight_cols), BOX_COLUMNS
    )


def _sum_weights(weight_cols: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in weight_cols]


def _assign_slabs_and_bands(corners_and_sites: DataFrame, num_slabs: int) -> DataFrame:
    """Bucket rows into strips (slabs and bands), giving each quantile its own zero-width, odd-numbered strip.

    A heavily skewed value is always a quantile. Its strip lies entirely on one side of any corner, so it never
    needs a task. ``slabs_west`` and ``bands_south`` count the strips that lie entirely before a corner.
    """
    quantiles = corners_and_sites.approxQuantile(
        ["x", "y"],
        [index / num_slabs for index in range(1, num_slabs)],
        0.25 / num_slabs,
    )
    splits = [
        sorted(
            {
                -math.inf,
                math.inf,
                *values,
                *(math.nextafter(value, math.inf) for value in values),
            }
        )
        for values in (
            [quantile + 0.0 for quantile in axis_quantiles]
            for axis_quantiles in quantiles
        )
    ]
    unsigned_zeros = corners_and_sites.withColumns(
        {axis: col(axis) + 0.0 for axis in ("x", "y")}
    )
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=["x", "y"], outputCols=["slab", "band"]
    ).transform(unsigned_zeros)
    return bucketed.selectExpr(
        "* EXCEPT (slab, band)",
        "int(slab) AS slab",
        "int(band) AS band",
        "int(slab + IF(x_side > 0, slab % 2, 0)) AS slabs_west",
        "int(band + IF(y_side > 0, band % 2, 0)) AS bands_south",
    )


def _sum_within_strips(bucketed: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    passthrough_cols = [*BOX_COLUMNS, "x_side", "y_side"]
    weight_names = list(weight_cols)

    def sum_strip(strip: pd.DataFrame) -> pd.DataFrame:
        is_corner = strip["y_side"] != 0
        corners = strip[is_corner]
        points = strip.loc[~is_corner, ["across", "y", *weight_names]]
        limits = (
            np.where(
                corners[side] > 0, np.nextafter(corners[axis], np.inf), corners[axis]
            )
            for axis, side in (("across", "across_side"), ("y", "y_side"))
        )
        sums = compute_dominance_sums(
            points["across"].to_numpy(),
            points["y"].to_numpy(),
            points[weight_names].to_numpy(),
            *limits,
        )
        return corners[passthrough_cols].assign(**dict(zip(weight_names, sums.T)))

    strips = bucketed.selectExpr(
        *passthrough_cols,
        *weight_cols,
        "y",
        "stack(2, 0, slab, x, x_side, 1, band, double(slabs_west), -1) AS (direction, strip, across, across_side)",
    )
    return (
        strips.where("strip % 2 = 0")
        .repartition(get_target_task_count(bucketed.sparkSession), "direction", "strip")
        .groupBy("direction", "strip")
        .applyInPandas(
            sum_strip, bucketed.select(*passthrough_cols, *weight_cols).schema
        )
    )


def compute_dominance_sums(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    x_limits: np.ndarray,
    y_limits: np.ndarray,
) -> np.ndarray:
    """For each (x, y) limit pair, sum each weight column over the points strictly below both limits.

    Uses a wavelet matrix (Claude, Navarro and Ordonez, 2015). Each query starts with the range of points left of
    its x limit. Points are then stably partitioned on each bit of their y rank, most significant first. If the
    query's rank has that bit set, it adds the whole lower partition of its range; it then descends into the
    partition that matches its bit.
    """
    x_order = np.argsort(x)
    distinct_limits, limit_ranks = np.unique(y_limits, return_inverse=True)
    ranks = np.searchsorted(distinct_limits, y[x_order], side="right")
    weights = weights[x_order]
    ranges = np.stack(
        [np.zeros(len(x_limits), dtype=np.int64), np.searchsorted(x[x_order], x_limits)]
    )
    sums = np.zeros((len(x_limits), weights.shape[1]), dtype=weights.dtype)
    for bit in reversed(range(len(distinct_limits).bit_length())):
        is_lower = (ranks >> bit) % 2 == 0
        includes_lower = ((limit_ranks + 1) >> bit) % 2 == 1
        partition_order = np.argsort(~is_lower, kind="stable")
        ranks = ranks[partition_order]
        weights = weights.take(partition_order, axis=0)
        lower_ranges = np.cumulative_sum(is_lower, include_initial=True)[ranges]
        prefix_sums = np.cumulative_sum(weights, axis=0, include_initial=True)
        sums += includes_lower[:, None] * (
            prefix_sums[lower_ranges[1]] - prefix_sums[lower_ranges[0]]
        )
        ranges = np.where(
            includes_lower, is_lower.sum() + ranges - lower_ranges, lower_ranges
        )
    return sums


def _sum_whole_rectangles(
    bucketed: DataFrame, weight_cols: Sequence[str], num_strips: int
) -> DataFrame:
    key = ["slabs_west", "bands_south"]
    zero_grid = bucketed.sparkSession.range(num_strips * num_strips).selectExpr(
        f"int(id DIV {num_strips}) AS slabs_west",
        f"int(id % {num_strips}) AS bands_south",
        *(f"0L AS {w}" for w in weight_cols),
    )
    sites = bucketed.where("x_side = 0").selectExpr(
        "slab + 1 AS slabs_west", "band + 1 AS bands_south", *weight_cols
    )
    totals = sites.unionByName(zero_grid).groupBy(*key).agg(*_sum_weights(weight_cols))
    for partition_col, order_col in (key, reversed(key)):
        window = Window.partitionBy(partition_col).orderBy(order_col)
        totals = totals.withColumns(
            {name: F.sum(name).over(window) for name in weight_cols}
        )
    return skew_join(
        bucketed.where("x_side != 0").select(*key, *BOX_COLUMNS, "x_side", "y_side"),
        totals,
        key,
    ).drop(*key)
