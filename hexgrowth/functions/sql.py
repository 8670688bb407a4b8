"""SQL UDFs for the hexagonal grid. They are defined in SQL, so Spark inlines them into the calling query."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from hexgrowth.functions import albers, hexagon, wkt
from hexgrowth.grid import MIN_WIDTH_KM

_RING_TYPE = "ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>"

# The west vertex coordinates of wider cells would overflow 32-bit integers.
_MAX_WIDTH_KM = 1_000_000


def register_functions(spark: SparkSession) -> None:
    """Register the following temporary functions in the session. The width may be a literal or a column.

    - ``hex_id(width_km, lon, lat)``: the id of the cell containing a point, or null if there is none.
    - ``hex_polygon(width_km, x, y)``: a cell's ring as seven ``struct<lon, lat>`` points.
    - ``polygon_wkt(ring)``: a ring as well-known text (WKT).
    """
    for signature, body in _function_definitions().items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _function_definitions() -> dict[str, str]:
    """Map function signatures to bodies, helpers first. Each argument is evaluated once, even if reused."""
    # Round to micrometres first so that a width such as 0.3D * 3 does not fall just short of a whole metre.
    quarter_width = f"IF(width_km >= {MIN_WIDTH_KM}D AND width_km <= {_MAX_WIDTH_KM}, rint(width_km * 1e9) / 4e6, NULL)"
    size_args = (
        f"double(floor({quarter_width})), double(ceil({quarter_width} * sqrt(3D)))"
    )
    polar_args = f"_hex_cone_radius({albers.latitude_sine('lon', 'lat')}), {albers.polar_angle('lon')}"
    planar_args = (
        f"{albers.easting('radius', 'angle')}, {albers.northing('radius', 'angle')}"
    )
    cell = hexagon.CellFormula("q", "h")
    ring = hexagon.cell_ring("x", "y", "q", "h")
    size_params = "q DOUBLE, h DOUBLE"
    return {
        "_hex_cone_radius(sine DOUBLE) RETURNS DOUBLE": albers.polar_radius("sine"),
        f"_hex_id_at({size_params}, easting DOUBLE, northing DOUBLE) RETURNS STRING": _inline_steps(
            cell.id(), *cell.steps()
        ),
        f"_hex_id_on_cone({size_params}, radius DOUBLE, angle DOUBLE) RETURNS STRING": f"_hex_id_at(q, h, {planar_args})",
        f"_hex_ring({size_params}, x INT, y INT) RETURNS {_RING_TYPE}": f"IF(q + x + y IS NULL, NULL, {ring})",
        "hex_id(width_km DOUBLE, lon DOUBLE, lat DOUBLE) RETURNS STRING": f"_hex_id_on_cone({size_args}, {polar_args})",
        f"hex_polygon(width_km DOUBLE, x INT, y INT) RETURNS {_RING_TYPE}": f"_hex_ring({size_args}, x, y)",
        f"polygon_wkt(ring {_RING_TYPE}) RETURNS STRING": wkt.polygon("ring"),
    }


def _inline_steps(expr: str, *steps: Mapping[str, str]) -> str:
    """Inline the intermediate columns defined by ``steps`` into a single expression."""
    for step in reversed(steps):
        for name, formula in step.items():
            expr = re.sub(rf"\b{name}\b", f"({formula})", expr)
    return expr
