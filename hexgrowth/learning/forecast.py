"""Forecast the number of addresses added to each cell in a year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, greatest, inline, lit, struct

from hexgrowth.functions.measures import count_addresses
from hexgrowth.grid import Level
from hexgrowth.learning.linear import LinearModel, fit_least_squares
from hexgrowth.operators.tagging import tag_points_or_drop
from hexgrowth.workspace import materialize

# Fallback when there is no training data: predict the previous year's count, which is the first feature.
_PERSISTENCE_MODEL = LinearModel(0.0, [1.0])


def forecast_additions(
    addresses: DataFrame, level: Level, year: int, training_years: int = 3
) -> DataFrame:
    """Return the ``previous``, ``actual`` and ``predicted`` yearly additions for each cell with addresses before ``year``.

    ``addresses`` must have day-level dates. The model is trained on the preceding ``training_years``, each with
    features from earlier years only. Addresses added in or after ``year`` do not leak into the forecast.
    """
    grouped_by_day = tag_points_or_drop(
        addresses.filter(col("year_added") <= year), level
    ).groupBy("x", "y", "year_added", "date_created")
    year_structs = [
        struct(
            lit(target_year).alias("year"),
            count_addresses(col("year_added") == target_year).alias("actual"),
            *(
                feature.alias(name)
                for name, feature in _history_aggregates(target_year).items()
            ),
        )
        for target_year in range(year - training_years, year + 1)
    ]
    cells = (
        grouped_by_day.agg(count_addresses().alias("copies"))
        .groupBy("x", "y")
        .agg(array(*year_structs).alias("cases"))
    )
    cell_years = materialize(
        cells.select("x", "y", inline("cases")).filter(col("stock") > 0)
    )

    features = [col(name) for name in _history_aggregates(year)]
    model = fit_least_squares(
        cell_years.filter(col("year") < year),
        features,
        col("actual"),
        _PERSISTENCE_MODEL,
    )
    predicted = greatest(model.score(features), lit(0.0))
    return cell_years.filter(col("year") == year).select(
        "x", "y", "previous", "actual", predicted.alias("predicted")
    )


def _history_aggregates(year: int) -> dict[str, Column]:
    """Return the aggregate expressions that compute a cell's features for ``year`` from its daily counts.

    Building activity is measured as the number of days with any addition, because an apartment tower or a bulk
    rename adds hundreds of addresses in one day and is a poor predictor of the next year.
    """
    return {
        "previous": count_addresses(expr(f"year_added = {year - 1}")),
        "stock": count_addresses(expr(f"year_added < {year}")),
        "days_last_half": expr(
            f"count_if(year_added = {year - 1} AND month(date_created) > 6)"
        ),
        **{
            f"days_{lag}_back": expr(f"count_if(year_added = {year - lag})")
            for lag in (1, 2, 3)
        },
    }
