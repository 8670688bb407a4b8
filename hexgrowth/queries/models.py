"""Queries that train and apply machine learning models on the address register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hexgrowth.grid import STANDARD
from hexgrowth.learning import clusters, dwellings, forecast, periods
from hexgrowth.operators.addresses import with_first_date
from hexgrowth.queries.inputs import Inputs

# Bounding box of Australia, including outlying islands: west, south, east, north.
NATIONAL_EXTENT = (96, -55, 168, -9)


def cell_growth_forecast(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Forecast each 1.2 km cell's new addresses in ``year`` from earlier years, alongside the actual count."""
    return forecast.forecast_additions(
        Inputs(spark, data_dir).addresses(by_day=True), STANDARD[2], year
    )


def new_dwelling_classifier(
    spark: SparkSession, data_dir: str, reviews_before: date = date(2018, 5, 1)
) -> DataFrame:
    """Predict the probability that each apparently new address is a new dwelling. Later reviews are held out for testing."""
    inputs = Inputs(spark, data_dir)
    training_reviews = inputs["address_reviews"].filter(
        col("reviewed_on") < reviews_before
    )
    return dwellings.score_new_dwellings(
        inputs.first_dated_points(), inputs["address_history"], training_reviews
    )


def creation_period_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each geocoded address was created after 2012, without using its own date."""
    inputs = Inputs(spark, data_dir)
    return periods.estimate_new_probability(
        with_first_date(inputs["address_principals"], inputs["address_detail"], "left")
    )


def growth_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster built-up 1.2 km cells into five growth profiles, from recently built to long established."""
    clustered_cells = clusters.cluster_histories(
        Inputs(spark, data_dir).addresses(), STANDARD[2], range(2004, 2018), 5
    )
    return clustered_cells.select("x", "y", "addresses", "share_2012", "cluster")


def growth_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 cluster centres of new housing to use as map bookmarks."""
    return clusters.find_growth_centres(
        Inputs(spark, data_dir).addresses(), 20, NATIONAL_EXTENT
    )
