"""Table constraints, and data quality checks for address register errors that distort the growth map."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    min_by,
    raise_error,
    row_number,
    sqrt,
    struct,
    trim,
    when,
    xxhash64,
)

from hexgrowth.functions.text import normalise_text
from hexgrowth.grid import STANDARD, Level
from hexgrowth.operators.medians import compute_exact_medians
from hexgrowth.operators.projection import (
    has_valid_coordinates,
    project,
    squared_distance,
)
from hexgrowth.operators.relational import skew_join, with_columns_evaluated_once
from hexgrowth.operators.tagging import tag_points
from hexgrowth.workspace import materialize, materialize_with_metrics

MAX_ID_LENGTH = 16


def require_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy check that fails the job if any of ``columns`` contains a null."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in columns
        }
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows with a lazy check that fails the job on a duplicate key.

    This adds no shuffle or sort if the input is already partitioned by a subset of the key and sorted by the key.
    """
    numbered = df.withColumn(
        "_nth", row_number().over(Window.partitionBy(*key).orderBy(key[-1]))
    )
    error_message = concat(lit("repeated key "), struct(*key).cast("string"))
    return numbered.filter(assert_true(col("_nth") == 1, error_message).isNull()).drop(
        "_nth"
    )


def audit_constraints(
    df: DataFrame, key: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Return one row counting total rows, duplicate keys, excess duplicate rows and rows missing a required value."""
    is_incomplete = reduce(or_, map(isnull, required_cols))
    key_counts = (
        df.select(*key, is_incomplete.alias("incomplete"))
        .groupBy(*key)
        .agg(count("*").alias("rows"), count_if("incomplete").alias("incomplete"))
    )
    return key_counts.agg(
        F.sum("rows").alias("row_count"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        F.sum(col("rows") - 1).alias("surplus_rows"),
        F.sum("incomplete").alias("incomplete_rows"),
    ).fillna(0)


def find_address_problems(
    points: DataFrame, dates: DataFrame, level: Level = STANDARD[0]
) -> DataFrame:
    """Return points that a build would drop, duplicate, leave untagged or count as undated, with their ``problems``."""
    id_occurrences = points.selectExpr(
        "gnaf_pid", "true AS is_point", "false AS is_undated"
    ).unionByName(
        dates.selectExpr(
            "address_detail_pid AS gnaf_pid",
            "false AS is_point",
            "date_created IS NULL AS is_undated",
        )
    )
    flagged_ids = (
        id_occurrences.groupBy("gnaf_pid")
        .agg(
            count_if("is_point").alias("_points"),
            count_if(~col("is_point")).alias("_dates"),
            count_if("is_undated").alias("_undated"),
        )
        .filter("_points > 0 AND (_points > 1 OR _dates != 1 OR _undated > 0)")
    )
    checks = {
        "bad_length": (length("gnaf_pid") > MAX_ID_LENGTH)
        | (length("alias_principal") != 1),
        "repeated_id": col("_points") > 1,
        "no_position": isnull("latitude") | isnull("longitude"),
        "out_of_range": ~has_valid_coordinates(),
        "undecodable_cell": col("y") >= 0,
        "no_detail": col("_dates") == 0,
        "repeated_detail": col("_dates") > 1,
        "no_date": col("_undated") > 0,
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    tagged = tag_points(skew_join(points, flagged_ids, ["gnaf_pid"], "left"), level)
    return tagged.filter(reduce(or_, checks.values())).select(
        *points.columns, problems.alias("problems")
    )


def find_duplicate_addresses(
    points: DataFrame, level: Level = STANDARD[0]
) -> DataFrame:
    """Return addresses that appear under multiple ids within a locality, ignoring case and whitespace.

    Nearly all addresses are unique, so rows are prefiltered to duplicate hashes before the full aggregation.
    """
    group_key = ["locality_pid", "address_key"]
    valid_points = points.filter(
        col("locality_pid").isNotNull() & (trim("address") != "")
    )
    keyed = with_columns_evaluated_once(
        valid_points, {"address_key": normalise_text("address")}
    )
    keyed = keyed.withColumn("hash", xxhash64(*group_key))
    duplicate_hashes = materialize(
        keyed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    groups = (
        tag_points(skew_join(keyed, duplicate_hashes, ["hash"]), level)
        .groupBy(*group_key)
        .agg(
            count_distinct("gnaf_pid").alias("ids"),
            count("*").alias("row_count"),
            min_by("gnaf_pid", "gid").alias("first_pid"),
            count_distinct("x", "y").alias("cells"),
        )
    )
    return groups.filter(col("ids") > 1)


def find_misplaced_addresses(
    points: DataFrame, min_distance_m: float = 5000, median_multiplier: float = 10
) -> DataFrame:
    """Return outlier points far from their locality's median position, with ``distance_m`` and ``locality_rows``.

    A point is an outlier if its distance exceeds both ``min_distance_m`` and ``median_multiplier`` times the
    locality's median distance. Medians are used because the outliers themselves would bias a mean.
    """
    locality_key = ["locality_pid"]
    valid_points = points.filter(
        has_valid_coordinates() & col("locality_pid").isNotNull()
    )
    projected, metrics = materialize_with_metrics(
        project(valid_points).drop("latitude", "longitude")
    )
    centres = materialize(
        compute_exact_medians(
            projected, locality_key, ["easting", "northing"], metrics["rows"]
        ).drop("rows")
    )
    distance = sqrt(squared_distance(col("median_easting"), col("median_northing")))
    with_distance = skew_join(projected, centres, locality_key).withColumn(
        "distance_m", distance
    )
    median_distances = compute_exact_medians(
        with_distance, locality_key, ["distance_m"], metrics["rows"]
    )
    return (
        skew_join(
            with_distance.filter(col("distance_m") > min_distance_m),
            median_distances,
            locality_key,
        )
        .filter(col("distance_m") > median_multiplier * col("median_distance_m"))
        .select(*projected.columns, "distance_m", col("rows").alias("locality_rows"))
    )
