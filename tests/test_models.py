"""Tests that the models are accurate on held-out data and free of data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from hexgrowth import STANDARD
from hexgrowth.learning.forecast import forecast_additions
from hexgrowth.learning.kmeans import fit_clusters
from hexgrowth.learning.linear import LinearModel, fit_least_squares
from hexgrowth.learning.periods import estimate_new_probability
from hexgrowth.queries import models
from hexgrowth.queries.inputs import Inputs
from tests.comparison import get_reference_rows
from tests.made_up import (
    AWAY_COORDS,
    HOME_COORDS,
    NEW,
    OLD,
    make_df,
    make_address_tables,
    write_release,
)


def compute_roc_auc(labels, scores) -> float:
    labels = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.fixture(scope="module")
def hamlet(tmp_path_factory) -> str:
    """Write a release that is too small for meaningful training: three locations, two of them 1 cm apart."""
    nearby_coords = {**HOME_COORDS, "latitude": HOME_COORDS["latitude"] + 1e-7}
    addresses = [
        {**coords, "date_created": date(2016, 1, 1)}
        for coords in (HOME_COORDS, nearby_coords) * 10
    ]
    addresses += [{**AWAY_COORDS, "date_created": day} for day in (OLD, NEW) * 10]
    return write_release(
        tmp_path_factory.mktemp("hamlet"), **make_address_tables(addresses)
    )


def test_forecast_outperforms_previous_year_and_mean_baselines(spark, releases):
    rows = sorted(models.cell_growth_forecast(spark, releases["sample"]).collect())
    assert [row[:4] for row in rows] == get_reference_rows(
        "SELECT x, y, count(*) FILTER (year_added = 2016), count(*) FILTER (year_added = 2017) FROM placed"
        " WHERE level = 2 GROUP BY ALL HAVING min(year_added) <= 2016",
        releases["sample"],
    )
    previous, actual, predicted = np.array(rows)[:, 2:].T
    assert predicted.min() >= 0
    mse = np.mean((predicted - actual) ** 2)
    assert mse < np.mean((previous - actual) ** 2) and mse <= 0.7 * np.mean(
        (previous.mean() - actual) ** 2
    )

    history_df = (
        Inputs(spark, releases["sample"])
        .addresses(by_day=True)
        .where("year_added <= 2016")
    )
    history_only_forecast = sorted(
        forecast_additions(history_df, STANDARD[2], 2017).collect()
    )
    assert [row.predicted for row in history_only_forecast] == pytest.approx(
        predicted, abs=1e-9
    )


def test_forecast_falls_back_to_previous_year_only_without_history(spark, hamlet):
    addresses_df = Inputs(spark, hamlet).addresses(by_day=True)
    predicted_by_previous = dict(
        forecast_additions(addresses_df, STANDARD[2], 2017)
        .select("previous", "predicted")
        .collect()
    )
    assert (
        predicted_by_previous.keys() == {0, 20} and 0 <= predicted_by_previous[20] != 20
    )
    (cell,) = forecast_additions(
        addresses_df.where("year_added = 2016"), STANDARD[2], 2017
    ).collect()
    assert cell[2:] == (20, 0, 20)


@pytest.mark.parametrize(
    ("labels", "expected"), [([3], 3), ([0, 0], 0), ([0, 2, 4], 6)]
)
def test_least_squares_fits_small_training_sets(spark, labels, expected):
    training_df = make_df(spark, "step int, label int", enumerate(labels))
    features = [col("step"), lit(1)]
    model = fit_least_squares(
        training_df, features, col("label"), fallback=LinearModel(-1.0)
    )
    assert spark.range(3, 4).toDF("step").select(model.score(features)).first()[
        0
    ] == pytest.approx(expected, abs=0.01)


def test_kmeans_raises_unless_converged(spark):
    points_df = make_df(
        spark, "x double, weight bigint", [(float(x), 1) for x in range(100)]
    )
    with pytest.raises(RuntimeError, match="still moving"):
        fit_clusters(
            points_df, ["x"], 2, 0.01, summary=points_df.where("x < 2"), max_steps=2
        )
    assert all(
        cluster.centre == cluster.mean
        for cluster in fit_clusters(
            points_df, ["x"], 2, 0.0, summary=points_df.where("x < 2")
        )
    )


def test_new_dwelling_classifier_is_accurate_on_held_out_reviews(spark, releases):
    scores = sorted(models.new_dwelling_classifier(spark, releases["sample"]).collect())
    assert [row[:2] for row in scores] == get_reference_rows(
        "SELECT DISTINCT gnaf_pid, gnaf_pid IN (SELECT gnaf_pid FROM address_reviews WHERE reviewed_on < '2018-05-01'"
        " AND is_new_dwelling IS NOT NULL) FROM first_dated WHERE year(date_created) > 2012",
        releases["sample"],
    )
    assert all(0 <= row.probability <= 1 for row in scores)
    unseen_scores = {
        row.gnaf_pid: row.probability for row in scores if not row.in_training
    }
    later_reviews = get_reference_rows(
        "SELECT gnaf_pid, is_new_dwelling FROM address_reviews"
        " WHERE reviewed_on >= '2018-05-01' AND is_new_dwelling IS NOT NULL",
        releases["sample"],
    )
    held_out = [
        (label, unseen_scores[pid])
        for pid, label in later_reviews
        if pid in unseen_scores
    ]
    assert len(held_out) > 200 and compute_roc_auc(*zip(*held_out)) >= 0.8


def test_new_dwelling_probability_defaults_to_half_without_reviews(spark, releases):
    scores = models.new_dwelling_classifier(
        spark, releases["awkward"], reviews_before=date(2018, 4, 30)
    ).collect()
    assert {row[1:] for row in scores} == {(False, 0.5)}


def test_creation_period_is_accurate_and_calibrated(spark, releases):
    rows = sorted(models.creation_period_estimate(spark, releases["sample"]).collect())
    assert [row[:2] for row in rows] == get_reference_rows(
        "SELECT gid, year(date_created) > 2012 FROM address_principals SEMI JOIN projected USING (longitude, latitude)"
        " LEFT JOIN first_dated USING (gid)",
        releases["sample"],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    labels, scores = zip(*(row[1:] for row in rows if row.is_new is not None))
    assert compute_roc_auc(labels, scores) >= 0.8
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.02)


def test_address_creation_date_does_not_leak_into_own_score(spark, releases):
    points_df = Inputs(spark, releases["awkward"]).first_dated_points()

    def score_with_date(date_created: date) -> dict[int, float]:
        date_col = when(col("gnaf_pid") == "A1", date_created).otherwise(
            col("date_created")
        )
        return {
            row.gid: row.probability
            for row in estimate_new_probability(
                points_df.withColumn("date_created", date_col)
            ).collect()
        }

    old_date_scores = score_with_date(OLD)
    new_date_scores = score_with_date(NEW)
    assert (old_date_scores[1], old_date_scores[5001]) == pytest.approx(
        (new_date_scores[1], new_date_scores[5001]), abs=1e-12
    )
    assert old_date_scores != pytest.approx(new_date_scores, abs=1e-6)


def test_creation_period_probability_defaults_to_half_without_dates(spark, tmp_path):
    release_dir = write_release(
        tmp_path, **make_address_tables([HOME_COORDS, AWAY_COORDS, {}])
    )
    assert sorted(models.creation_period_estimate(spark, release_dir).collect()) == [
        (0, None, 0.5),
        (1, None, 0.5),
    ]


def test_growth_profiles_form_five_compact_clusters(spark, releases):
    share_exprs = ", ".join(
        f"avg((year_added <= {year})::INT)" for year in range(2004, 2018)
    )
    from_clause = "FROM placed WHERE level = 2 AND year_added IS NOT NULL"
    cells = np.array(
        get_reference_rows(
            f"SELECT x, y, count(*) AS n, {share_exprs} {from_clause} GROUP BY ALL HAVING n >= 20",
            releases["sample"],
        )
    )
    rows = np.array(
        sorted(models.growth_profile_clusters(spark, releases["sample"]).collect())
    )
    profiles = cells[:, 3:]
    clusters = rows[:, 4].astype(int)
    np.testing.assert_allclose(
        rows[:, :4], cells[:, [0, 1, 2, 3 + 2012 - 2004]], rtol=1e-12
    )

    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert np.all(np.diff(centroids[:, 2012 - 2004]) >= 0)
    assert (
        np.mean(
            ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.95
    )
    assert ((profiles - centroids[clusters]) ** 2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 4


def test_clustering_handles_fewer_profiles_than_clusters(spark, hamlet):
    assert sorted(
        row[2:] for row in models.growth_profile_clusters(spark, hamlet).collect()
    ) == [(20, 0, 0), (20, 0.5, 1)]


@pytest.mark.parametrize("release", ["sample", "awkward"])
def test_growth_centres_approximate_centroids_of_assigned_addresses(
    spark, releases, release
):
    new_addresses = get_reference_rows(
        "SELECT easting, northing FROM joined JOIN projected USING (longitude, latitude)"
        " WHERE is_new AND longitude BETWEEN 96 AND 168 AND latitude BETWEEN -55 AND -9",
        releases[release],
    )
    points = np.array(new_addresses)
    centres = sorted(models.growth_centres(spark, releases[release]).collect())
    assert [centre.centre_id for centre in centres] == list(range(20))
    squared_distances = (
        (points[:, None] - [centre[1:3] for centre in centres]) ** 2
    ).sum(axis=2)
    for centre in centres:
        is_assigned = squared_distances.argmin(axis=1) == centre.centre_id
        assert centre.addresses == is_assigned.sum()
        assert centre.rms_m == pytest.approx(
            np.sqrt(squared_distances[is_assigned, centre.centre_id].mean()), abs=1e-5
        )
        assert (
            np.linalg.norm(points[is_assigned].mean(axis=0) - centre[1:3])
            <= 0.1 * centre.rms_m + 1e-5
        )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.05 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_clustering_handles_fewer_locations_than_centres(spark, hamlet):
    centres = sorted(models.growth_centres(spark, hamlet).collect())
    assert [
        (centre.centre_id, centre.addresses, centre.rms_m) for centre in centres
    ] == [(n, 10, 0) for n in range(3)]
