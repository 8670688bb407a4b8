"""Exact medians for groups that are too large to hold in a single task's memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from hexgrowth.operators.relational import skew_join


def compute_exact_medians(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Return each group's count as ``rows`` and the exact median of each non-null column as ``median_<column>``.

    Spark's ``median`` buffers every distinct value of a group in one task. To limit memory use, a quantile sketch
    first finds bounds around each group's median, and values are clamped to those bounds. This preserves the median
    and limits the distinct values to a small multiple of the square root of ``row_count``. The input is read twice.
    """
    accuracy = max(1000, math.isqrt(row_count))
    quantiles = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    bounds = df.groupBy(*key).agg(
        *(
            percentile_approx(name, quantiles, accuracy).alias(f"_{name}_bracket")
            for name in value_cols
        )
    )
    medians = (
        expr(
            f"median(greatest(_{name}_bracket[0], least(_{name}_bracket[1], {name}))) AS median_{name}"
        )
        for name in value_cols
    )
    return (
        skew_join(df, bounds, key).groupBy(*key).agg(count("*").alias("rows"), *medians)
    )
