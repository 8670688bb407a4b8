"""Colour classes and labels for the choropleth map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

METRICS = ("percent", "difference")

# A cell's class index is the number of these breaks that its value exceeds.
CLASS_BREAKS = (0, 25, 50, 100, 200, 500)

# Fill colour per class, from the seven-class ColorBrewer Reds and Oranges palettes.
PALETTES = {
    "percent": (
        "#fee5d9",
        "#fcbba1",
        "#fc9272",
        "#fb6a4a",
        "#ef3b2c",
        "#cb181d",
        "#99000d",
    ),
    "difference": (
        "#feedde",
        "#fdd0a2",
        "#fdae6b",
        "#fd8d3c",
        "#f16913",
        "#d94801",
        "#8c2d04",
    ),
}

# Below this zoom, the difference metric is scaled down by cell area so that the same class breaks apply.
UNSCALED_ZOOM = 11


def metric_for_theme(theme: Column) -> Column:
    """Return the metric for a theme, defaulting to ``percent`` for unknown themes."""
    return when(theme == "difference", "difference").otherwise("percent")


def metric_value(metric: Column) -> Column:
    return when(metric == "difference", col("difference")).otherwise(col("percent"))


def class_index(metric: Column, zoom: Column) -> Column:
    scale = when(
        (metric == "difference") & (zoom < UNSCALED_ZOOM),
        F.pow(4.0, UNSCALED_ZOOM - zoom),
    ).otherwise(1)
    scaled_value = metric_value(metric) / scale
    return sum((scaled_value > class_break).cast("int") for class_break in CLASS_BREAKS)


def colour(metric: Column, index: Column) -> Column:
    difference_colour, percent_colour = (
        lit(list(PALETTES[name]))[index] for name in ("difference", "percent")
    )
    return when(metric == "difference", difference_colour).otherwise(percent_colour)


def opacity(index: Column) -> Column:
    return (index + 1) / 10


def label(metric: Column) -> Column:
    """Return the tooltip text for a cell."""
    suffix = when(metric == "difference", " new addresses").otherwise("% increase")
    return concat(metric_value(metric).cast("string"), suffix)
