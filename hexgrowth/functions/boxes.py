"""Intersection predicates for a cell polygon and a box in the columns ``west``, ``south``, ``east`` and ``north``.

Edges are straight lines in lon/lat coordinates, and touching counts as intersecting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from hexgrowth.grid import CORNERS

BOX_COLUMNS = ("west", "south", "east", "north")
BOUNDS_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")

# The placeholder is the cell's field prefix: empty for top-level columns, or "<struct>." for struct fields.
_BOUNDS_INTERSECT_SQL = "{0}min_lon <= east AND {0}max_lon >= west AND {0}min_lat <= north AND {0}max_lat >= south"
_BOX_SPANS_CELL_SQL = "(west <= {0}min_lon AND {0}max_lon <= east) OR (south <= {0}min_lat AND {0}max_lat <= north)"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input yields null."""
    return F.abs(value) < float("inf")


def normalise_box(
    west: Column | str, south: Column | str, east: Column | str, north: Column | str
) -> dict[str, Column]:
    """Return the box columns for two opposite corners given in any order."""
    return {
        "west": least(west, east),
        "south": least(south, north),
        "east": greatest(west, east),
        "north": greatest(south, north),
    }


def is_ring_complete() -> Column:
    """Check that no vertex is null. False for the few boundary cells with a vertex outside the projection domain."""
    return expr(
        " AND ".join(f"ring[{index}].lon IS NOT NULL" for index in range(len(CORNERS)))
    )


def bounds_intersect_box() -> Column:
    return expr(_BOUNDS_INTERSECT_SQL.format(""))


def polygon_intersects_box() -> Column:
    """Check whether the cell polygon intersects the box, assuming that its bounds do."""
    return box_spans_cell() | edges_intersect_box()


def box_spans_cell() -> Column:
    """Check whether the box spans the cell on either axis. This fast path covers all but cells at the box corners."""
    return expr(_BOX_SPANS_CELL_SQL.format(""))


def edges_intersect_box() -> Column:
    """Check whether an edge intersects the box or the polygon contains it. Spark codegen does not support this test."""
    return expr(_edges_intersect_sql("ring"))


def any_bounds_intersect_box(cells_col: str) -> Column:
    """Check whether the bounds of any cell in an array intersect the box."""
    return expr(f"exists({cells_col}, cell -> {_BOUNDS_INTERSECT_SQL.format('cell.')})")


def filter_cells_intersecting_box(cells_col: str) -> Column:
    """Filter an array to the cells that intersect the box, preserving order. Requires bounds and complete rings."""
    bounds_intersect = _BOUNDS_INTERSECT_SQL.format("cell.")
    box_spans = _BOX_SPANS_CELL_SQL.format("cell.")
    return expr(
        f"filter({cells_col}, cell -> {bounds_intersect} AND ({box_spans} OR {_edges_intersect_sql('cell.ring')}))"
    )


def _edges_intersect_sql(ring: str) -> str:
    # The cross product of edge a->b with a box corner is a south/north term minus a west/east term.
    south_term, north_term = (
        f"(b.lon - a.lon) * ({side} - a.lat)" for side in ("south", "north")
    )
    west_term, east_term = (
        f"(b.lat - a.lat) * ({side} - a.lon)" for side in ("west", "east")
    )
    edge_intersections = _map_edges_sql(
        "least(a.lon, b.lon) <= east AND greatest(a.lon, b.lon) >= west"
        " AND least(a.lat, b.lat) <= north AND greatest(a.lat, b.lat) >= south"
        f" AND least({south_term}, {north_term}) <= greatest({west_term}, {east_term})"
        f" AND greatest({south_term}, {north_term}) >= least({west_term}, {east_term})",
        ring,
    )
    ray_crossings = _map_edges_sql(
        f"(a.lat > south) != (b.lat > south) AND ({south_term} > {west_term}) = (b.lat > a.lat)",
        ring,
    )
    contains_corner = f"array_size(array_remove({ray_crossings}, false)) % 2 = 1"
    return f"array_contains({edge_intersections}, true) OR {contains_corner}"


def _map_edges_sql(predicate: str, ring: str) -> str:
    return f"zip_with(slice({ring}, 1, {len(CORNERS)}), slice({ring}, 2, {len(CORNERS)}), (a, b) -> {predicate})"
