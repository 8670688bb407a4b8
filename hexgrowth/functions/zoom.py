"""Derive the grid level and coordinate precision from a web map zoom."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import ceil, lit, log10, when

# Zoom levels supported by the web map.
MAP_ZOOMS = range(4, 16)

# The finest grid level is shown at this zoom and above; each lower zoom shows the next coarser level.
FINEST_LEVEL_ZOOM = 13

# At zoom 0, a web map renders 360 degrees of longitude in 256 pixels.
_DEGREES_PER_PIXEL = 360 / 256


def clamp_zoom(zoom: Column) -> Column:
    """Clamp a zoom to the supported range."""
    return (
        when(zoom < MAP_ZOOMS[0], MAP_ZOOMS[0])
        .when(zoom > MAP_ZOOMS[-1], MAP_ZOOMS[-1])
        .otherwise(zoom)
    )


def level_for_zoom(zoom: Column, level_count: int) -> Column:
    """Return the grid level to display at a zoom, given the number of levels."""
    coarsest_level = level_count - 1
    return (
        when(zoom >= FINEST_LEVEL_ZOOM, 0)
        .when(zoom <= FINEST_LEVEL_ZOOM - coarsest_level, coarsest_level)
        .otherwise(FINEST_LEVEL_ZOOM - zoom)
    )


def decimals_for_zoom(zoom: Column) -> Column:
    """Return the number of decimal places needed for pixel-accurate coordinates, with a minimum of one."""
    decimals = ceil(zoom * log10(lit(2.0)) - log10(lit(_DEGREES_PER_PIXEL))).cast("int")
    return when(decimals < 1, 1).otherwise(decimals)
