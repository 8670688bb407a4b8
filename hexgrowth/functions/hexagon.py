"""SQL expression builders that map projected points to hexagonal cells and cells to polygon rings.

The formulas are SQL strings so that the DataFrame operators and the SQL functions share one definition. ``q``
and ``h``, a cell's quarter width and half height, are DOUBLE expressions in whole metres.
"""

from __future__ import annotations

from dataclasses import dataclass

from hexgrowth.functions import albers
from hexgrowth.grid import CORNERS, ORIGIN_X, ORIGIN_Y


@dataclass(frozen=True)
class CellFormula:
    """Expressions for the cell that strictly contains the point in the columns ``easting`` and ``northing``.

    Lines through the cell centres divide the plane into ``3q`` by ``h`` rectangles. Each rectangle has cell
    centres at two opposite corners, and the slanted edge between those cells passes through its midpoint. A
    half-plane test against that edge selects the cell, and is exact for coordinates in binary fractions of a metre.

    ``steps`` returns the intermediate columns, named with ``prefix``, that must be added before using the other
    expressions. ``tilt`` is 1 if the rectangle's eastern cell is the upper one and -1 if it is the lower. ``side``
    is 1 for the eastern cell, -1 for the western cell and 0 on their shared edge.
    """

    q: str
    h: str
    prefix: str = "_"

    def steps(self) -> list[dict[str, str]]:
        q, h, prefix = self.q, self.h, self.prefix
        # Replace null with NaN to avoid null checks in downstream expressions.
        point = {
            f"_{axis}": f"coalesce({axis}, double('NaN'))"
            for axis in ("easting", "northing")
        }
        rectangle = {
            f"{prefix}column": f"coalesce(floor((_easting - ({ORIGIN_X}D - {q})) / (3D * {q})), 0L)",
            f"{prefix}row": f"coalesce(floor((_northing - {ORIGIN_Y}D) / {h}), 0L)",
        }
        midpoint = {
            f"{prefix}middle_x": f"{ORIGIN_X}D + 0.5D * {q} + 3D * {q} * {prefix}column",
            f"{prefix}middle_y": f"{ORIGIN_Y}D + 0.5D * {h} + {h} * {prefix}row",
            f"{prefix}tilt": f"2D * (({prefix}column ^ {prefix}row) & 1L) - 1D",
        }
        dx = f"(_easting - {prefix}middle_x)"
        dy = f"(_northing - {prefix}middle_y)"
        side = {
            f"{prefix}side": f"coalesce(signum({h} * {dx} + {q} * {prefix}tilt * {dy}), 0D)"
        }
        return [point, rectangle, midpoint, side]

    def x(self) -> str:
        return self._unless_on_edge(f"int({self._x()})")

    def y(self) -> str:
        return self._unless_on_edge(f"int({self._y()})")

    def id(self) -> str:
        return self._unless_on_edge(
            cell_id(f"floor({self._x()})", f"floor({self._y()})")
        )

    def _x(self) -> str:
        return f"{self.prefix}middle_x + {self.q} * (1.5D * {self.prefix}side - 2D)"

    def _y(self) -> str:
        return f"{self.prefix}middle_y + 0.5D * {self.h} * {self.prefix}tilt * {self.prefix}side"

    def _unless_on_edge(self, value: str) -> str:
        return f"IF({self.prefix}side != 0D AND abs({self._y()} - _northing) < {self.h}, {value}, NULL)"


def cell_id(x: str, y: str) -> str:
    """Concatenate x and y into a cell id with no delimiter. Null if either is null."""
    return f"concat(string({x}), string({y}))"


def cell_ring(x: str, y: str, q: str, h: str) -> str:
    """Return a cell's closed, clockwise ring: seven ``struct<lon, lat>`` points starting at its west vertex.

    Vertices outside the projection domain have null coordinates.
    """
    vertex_offsets = ", ".join(
        f"named_struct('east', {dx}D, 'north', {dy}D)"
        for dx, dy in (*CORNERS, CORNERS[0])
    )
    easting = f"({x} + corner.east * {q})"
    northing = f"({y} + corner.north * {h})"
    cone_coords = (
        f"transform(array({vertex_offsets}), corner -> named_struct("
        f"'east', {albers.meridian_offset(easting, northing)}, 'sine', {albers.authalic_sine(easting, northing)}))"
    )
    sphere_coords = (
        f"transform({cone_coords}, cone -> named_struct("
        f"'east', cone.east, 'authalic', {albers.authalic_latitude('cone.east', 'cone.sine')}))"
    )
    return (
        f"transform({sphere_coords}, sphere -> named_struct("
        f"'lon', {albers.longitude('sphere.east', 'sphere.authalic')}, 'lat', {albers.latitude('sphere.authalic')}))"
    )
