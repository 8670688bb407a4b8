"""Reproject points between geographic degrees (EPSG:4326) and equal-area metres (EPSG:3577)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hexgrowth.functions import albers
from hexgrowth.operators.relational import with_columns_evaluated_once

POSITION_COLUMNS = ("longitude", "latitude")
PROJECTED_COLUMNS = ("easting", "northing")


def has_valid_coordinates(lon: str = "longitude", lat: str = "latitude") -> Column:
    """Test whether both coordinates are non-null and in range. The predicate can be pushed down to the scan."""
    return col(lon).between(-180, 180) & col(lat).between(-90, 90)


def project(
    points: DataFrame, lon: str = "longitude", lat: str = "latitude"
) -> DataFrame:
    """Add the unrounded ``easting`` and ``northing``; both are null if the coordinates are missing or invalid."""
    polar_cols = {
        "_radius": albers.polar_radius("_sine"),
        "_angle": albers.polar_angle(lon),
    }
    projected_cols = {
        "easting": albers.easting(*polar_cols),
        "northing": albers.northing(*polar_cols),
    }
    return with_columns_evaluated_once(
        points, {"_sine": albers.latitude_sine(lon, lat)}, polar_cols, projected_cols
    )


def unproject(
    points: DataFrame, easting: str = "easting", northing: str = "northing"
) -> DataFrame:
    """Add the unrounded ``longitude`` and ``latitude``; both are null outside the projection's valid area."""
    conic_cols = {
        "_east": albers.meridian_offset(easting, northing),
        "_sine": albers.authalic_sine(easting, northing),
    }
    authalic_cols = {"_authalic": albers.authalic_latitude(*conic_cols)}
    geographic_cols = {
        "longitude": albers.longitude("_east", "_authalic"),
        "latitude": albers.latitude("_authalic"),
    }
    return with_columns_evaluated_once(
        points, conic_cols, authalic_cols, geographic_cols
    )


def squared_distance(easting: Column | float, northing: Column | float) -> Column:
    """Return the squared Euclidean distance (m^2) from a row's ``easting`` and ``northing`` to another point."""
    dx = col("easting") - easting
    dy = col("northing") - northing
    return dx * dx + dy * dy
