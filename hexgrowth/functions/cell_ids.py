"""Encoding and decoding of string cell ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, pmod, regexp_extract, when

from hexgrowth.functions import hexagon
from hexgrowth.grid import ORIGIN_X, ORIGIN_Y

# The minus sign of y is the only delimiter, so only ids with a negative y can be decoded.
_CELL_ID_PATTERN = r"\A(-?[0-9]+)(-[0-9]+)\z"


def encode(x: str = "x", y: str = "y") -> Column:
    """The id of the cell with this west vertex, such as ``1146004-4191794``."""
    return expr(hexagon.cell_id(x, y))


def decode(hex_pid: Column | str) -> tuple[Column, Column]:
    """Parse a cell id into (x, y). Both are null if the id is malformed or either value overflows 32 bits."""
    x, y = (
        regexp_extract(hex_pid, _CELL_ID_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def is_west_vertex(x: Column, y: Column, q: Column, h: Column) -> Column:
    """Check whether (x, y) is the west vertex of a cell in the grid with this cell size. Never null."""
    dx = x.cast("long") - ORIGIN_X
    dy = y.cast("long") - ORIGIN_Y
    dx, dy = pmod(dx, 6 * q), pmod(dy, 2 * h)
    return coalesce(((dx == 0) & (dy == 0)) | ((dx == 3 * q) & (dy == h)), lit(False))
