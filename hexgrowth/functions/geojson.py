"""Serialize cells as compact GeoJSON, with no whitespace and each rounded coordinate in its shortest form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    rint,
    struct,
    to_json,
    transform,
    when,
)

from hexgrowth.functions import cell_ids
from hexgrowth.functions.boxes import is_ring_complete

_COLLECTION_START = '{"type":"FeatureCollection","features":['
_COLLECTION_END = "]}"
EMPTY_COLLECTION = _COLLECTION_START + _COLLECTION_END

# Coordinates with up to this many decimal places (about 0.0001 mm on the ground) fit Spark's compact decimals.
_COMPACT_DECIMALS = 12


def format_positions(ring: Column | str, decimals: Column) -> Column:
    """Format a ring with no exponents, trailing zeros or negative zero, e.g. ``[145,-37.8],[0.0001,0]``.

    Spark's rounding functions require a constant scale, so values are scaled and rounded to integers instead.
    Values with no more digits than requested are written unrounded.
    """
    scale_factor = F.pow(10.0, decimals)

    def format_coordinate(value: Column) -> Column:
        rounded = when(
            F.abs(value * scale_factor) < 2.0**53,
            rint(value * scale_factor) / scale_factor,
        ).otherwise(value)
        # Unlike cast, try_cast never uses scientific notation, regardless of the session's ANSI mode.
        compact, wide = (
            rounded.cast(f"decimal({n + 4}, {n})").try_cast("string")
            for n in (_COMPACT_DECIMALS, 34)
        )
        return when(decimals <= _COMPACT_DECIMALS, compact).otherwise(wide)

    def format_position(point: Column) -> Column:
        return concat(
            lit("["),
            format_coordinate(point["lon"]),
            lit(","),
            format_coordinate(point["lat"]),
            lit("]"),
        )

    return regexp_replace(
        array_join(transform(ring, format_position), ","), r"\.?0++(?=[,\]])", ""
    )


def geometry(decimals: Column) -> Column:
    """Serialize a cell's ``ring`` as a Polygon, or return null if a vertex is missing."""
    polygon = concat(
        lit('{"type":"Polygon","coordinates":[['),
        format_positions("ring", decimals),
        lit("]]}"),
    )
    return when(is_ring_complete(), polygon)


def feature(decimals: Column) -> Column:
    """Serialize a growth cell as a Feature. The web map expects all properties to be strings."""
    properties = struct(
        cell_ids.encode().alias("id"),
        col("percent").cast("string").alias("percent"),
        col("difference").cast("string").alias("difference"),
    )
    return concat(
        lit('{"type":"Feature","geometry":'),
        coalesce(geometry(decimals), lit("null")),
        lit(',"properties":'),
        to_json(properties),
        lit("}"),
    )


def feature_collection(features: Column) -> Column:
    """Wrap an array of serialized features in a FeatureCollection."""
    return concat(
        lit(_COLLECTION_START), array_join(features, ","), lit(_COLLECTION_END)
    )
