"""Classify new address records as new dwellings or as new records for existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, year

from hexgrowth.grid import BASELINE_YEAR
from hexgrowth.learning.linear import fit_logistic
from hexgrowth.operators.projection import POSITION_COLUMNS
from hexgrowth.operators.reissues import match_reissues
from hexgrowth.operators.relational import alias_columns, skew_join
from hexgrowth.workspace import materialize


def score_new_dwellings(
    points: DataFrame,
    history: DataFrame,
    reviews: DataFrame,
    baseline_year: int = BASELINE_YEAR,
) -> DataFrame:
    """Predict the ``probability`` that each id created after the baseline year is a new dwelling.

    ``points`` must carry their earliest ``date_created``. Each labelled review is one training example, and
    ``in_training`` flags the ids that have one. The features capture whether the address replaces a retired one
    and how much of its locality was created on the same day, which indicates a bulk rename.
    """
    points = materialize(
        points.select(
            "gid",
            "gnaf_pid",
            "address",
            "locality_pid",
            *POSITION_COLUMNS,
            "date_created",
        )
    )
    new_points = points.filter(year("date_created") > baseline_year)
    join_keys = ["locality_pid", "date_created"]
    daily_counts = points.groupBy(*join_keys).agg(count("*").alias("that_day"))
    daily_counts = daily_counts.withColumn(
        "share",
        col("that_day") / F.sum("that_day").over(Window.partitionBy("locality_pid")),
    )
    raw_features = (
        skew_join(new_points, daily_counts, join_keys, "left")
        .select("gnaf_pid", "that_day", "share")
        .unionByName(
            match_reissues(new_points, history).select("gnaf_pid", "edits"),
            allowMissingColumns=True,
        )
    )
    feature_exprs = {
        "replaces_one": count("edits") > 0,
        "edits": coalesce(F.min("edits"), lit(0)),
        "created_together": log(coalesce(F.max("that_day"), lit(1))),
        "share_of_locality": coalesce(F.max("share"), lit(0.0)),
    }
    features_df = materialize(
        raw_features.groupBy("gnaf_pid").agg(*alias_columns(feature_exprs))
    )

    labelled_reviews = reviews.filter(col("is_new_dwelling").isNotNull())
    features = [col(name) for name in feature_exprs]
    model = fit_logistic(
        skew_join(labelled_reviews, features_df, ["gnaf_pid"]),
        features,
        col("is_new_dwelling"),
    )
    training_ids = labelled_reviews.select(
        "gnaf_pid", lit(True).alias("in_training")
    ).distinct()
    scoring_df = skew_join(features_df, training_ids, ["gnaf_pid"], "left").fillna(
        False, ["in_training"]
    )
    return scoring_df.select(
        "gnaf_pid", "in_training", model.probability(features).alias("probability")
    )
