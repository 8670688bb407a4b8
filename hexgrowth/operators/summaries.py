"""Summaries of a large register: approximate distinct counts, heavy-hitter cells and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    xxhash64,
)

from hexgrowth.functions.measures import count_addresses, is_new
from hexgrowth.grid import BASELINE_YEAR, STANDARD, Level
from hexgrowth.operators.relational import top_n_per_group
from hexgrowth.operators.tagging import CELL_KEY, tag_points_or_drop, tag_levels_or_drop
from hexgrowth.workspace import materialize

# HyperLogLog with 2**13 registers has a standard error of about 1.2%, and is nearly exact at low cardinality.
_SKETCH_BITS = 13


def estimate_streets_per_cell(
    addresses: DataFrame,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Count each cell's ``new_addresses`` with a known street and estimate their number of distinct ``streets``."""
    new_with_street = addresses.filter(
        is_new(baseline_year) & col("street_locality_pid").isNotNull()
    )
    sketch = hll_sketch_agg("street", _SKETCH_BITS)
    # A sketch's estimate depends on input order but a union's does not, so union the sketch with itself.
    approx_street_count = hll_sketch_estimate(hll_union(sketch, sketch))
    return (
        tag_levels_or_drop(
            new_with_street.withColumn("street", xxhash64("street_locality_pid")),
            levels,
        )
        .groupBy(*CELL_KEY)
        .agg(
            count_addresses().alias("new_addresses"),
            approx_street_count.alias("streets"),
        )
    )


def find_heavy_hitter_cells(
    addresses: DataFrame,
    min_share: float,
    levels: Sequence[Level] = STANDARD,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Return the cells whose ``new_addresses`` make up at least ``min_share`` of their level's ``total``.

    The counts are exact: the total already requires tagging every new address with its cell, and aggregating
    per cell adds little cost.
    """
    new_addresses = tag_levels_or_drop(addresses.filter(is_new(baseline_year)), levels)
    counts = materialize(
        new_addresses.groupBy(*CELL_KEY).agg(count_addresses().alias("new_addresses"))
    )
    level_totals = counts.groupBy("level").agg(F.sum("new_addresses").alias("total"))
    is_heavy_hitter = col("new_addresses") / col("total") >= min_share
    return counts.join(broadcast(level_totals), "level").filter(is_heavy_hitter)


def sample_points_per_cell(
    points: DataFrame, level: Level, max_per_cell: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_per_cell`` points per cell, each with a ``weight`` giving how many points it represents.

    Points are ranked by a hash of the seed and the ``gid``, so the sample is independent of row order and retries.
    """
    tagged = tag_points_or_drop(points, level)
    hashed = tagged.withColumn("_lot", xxhash64(lit(seed), "gid"))
    sampled = top_n_per_group(hashed, ["x", "y"], ["_lot", "gid"], max_per_cell, "_nth")
    weights = tagged.groupBy("x", "y").agg(
        greatest(count("*") / max_per_cell, lit(1.0)).alias("weight")
    )
    return sampled.drop("_lot", "_nth").join(weights, ["x", "y"])
