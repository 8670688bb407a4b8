"""Estimate whether an undated address is new, based on nearby addresses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64, year

from hexgrowth.grid import BASELINE_YEAR, STANDARD
from hexgrowth.learning.linear import fit_logistic
from hexgrowth.operators.projection import (
    POSITION_COLUMNS,
    has_valid_coordinates,
    project,
)
from hexgrowth.operators.relational import skew_join
from hexgrowth.operators.tagging import with_cell
from hexgrowth.workspace import materialize

_FOLDS = range(3)

# Grid levels at which neighbouring addresses are counted, in addition to the address's own site.
_AREAS = {"block": STANDARD[0], "town": STANDARD[4]}
_SPATIAL_SCOPES = ("site", *_AREAS)


def estimate_new_probability(
    points: DataFrame, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Return the ``is_new`` label (null if unknown) and its predicted ``probability`` for each point with valid coordinates.

    ``points`` must carry their earliest ``date_created``, or null. The features are the log odds that nearby
    addresses are new, and the address format. Ids are hashed into three folds. The model that scores one fold is
    trained on labels from the second and neighbour counts from the third. This prevents target leakage from an
    id's own date, so the scores of dated points can be used to estimate accuracy on undated ones.
    """
    projected = project(points.filter(has_valid_coordinates()))
    for area, level in _AREAS.items():
        projected = with_cell(projected, level.q, level.h).withColumn(
            area, xxhash64("x", "y")
        )
    base_df = materialize(
        projected.select(
            "gid",
            pmod(xxhash64("gnaf_pid"), lit(len(_FOLDS))).alias("fold"),
            (year("date_created") > baseline_year).alias("is_new"),
            coalesce(col("address").rlike("(?i)^ *LOT "), lit(False)).alias("is_lot"),
            coalesce(col("address").contains(","), lit(False)).alias("has_parts"),
            xxhash64(*POSITION_COLUMNS).alias("site"),
            *_AREAS,
        )
    )
    features_df = base_df
    for scope in _SPATIAL_SCOPES:
        count_exprs = (
            expr(f"count_if(fold = {fold} AND {condition}) AS {scope}_{label}_{fold}")
            for fold in _FOLDS
            for label, condition in (("new", "is_new"), ("old", "NOT is_new"))
        )
        features_df = skew_join(
            features_df, base_df.groupBy(scope).agg(*count_exprs), [scope]
        ).drop(scope)
    features_df = materialize(features_df)

    probabilities = []
    for fold in _FOLDS:
        training_fold = (fold + 1) % len(_FOLDS)
        training_df = features_df.filter(
            (col("fold") == training_fold) & col("is_new").isNotNull()
        )
        model = fit_logistic(
            training_df, _build_features(without={fold, training_fold}), col("is_new")
        )
        probabilities.append(
            when(
                col("fold") == fold, model.probability(_build_features(without={fold}))
            )
        )
    return features_df.select(
        "gid", "is_new", coalesce(*probabilities).alias("probability")
    )


def _build_features(without: Collection[int]) -> list[Column]:
    def smoothed_count_sql(scope: str, label: str) -> str:
        return " + ".join(
            [
                "0.5D",
                *(f"{scope}_{label}_{fold}" for fold in _FOLDS if fold not in without),
            ]
        )

    log_odds = (
        expr(
            f"ln(({smoothed_count_sql(scope, 'new')}) / ({smoothed_count_sql(scope, 'old')}))"
        )
        for scope in _SPATIAL_SCOPES
    )
    return [col("is_lot"), col("has_parts"), *log_odds]
