"""Hexagonal grid definition: the fixed origin and the sequence of cell widths.

A cell is a flat-topped hexagon in EPSG:3577 metres, identified by its west vertex. With ``q`` a quarter of the
width and ``h`` half the height, the west vertices are ``(ORIGIN_X + 3*q*i, ORIGIN_Y + h*j)`` for integers
``i`` and ``j`` of equal parity. Cells of different widths do not nest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from itertools import count, takewhile

# Longitude 84, latitude -44 in whole projected metres. A fixed origin keeps cell ids stable between runs.
ORIGIN_X = -3906146
ORIGIN_Y = -5549514

# Growth is measured against the addresses created up to the end of this year.
BASELINE_YEAR = 2012

# Vertex offsets of a cell, clockwise from its west vertex, in multiples of (q, h).
CORNERS = ((0, 0), (1, 1), (3, 1), (4, 0), (3, -1), (1, -1))

# Offset of the adjacent cell across the edge that starts at each vertex, in multiples of (3q, h).
NEIGHBOURS = ((-1, 1), (0, 2), (1, 1), (1, -1), (0, -2), (-1, -1))

# Narrower cells would have q = 0.
MIN_WIDTH_KM = Decimal("0.004")


def _to_decimal(number: Decimal | float | str) -> Decimal:
    """Convert a number to ``Decimal`` via its string form, so that 0.3 * 3 is exactly 0.9."""
    value = Decimal(str(number))
    if not value.is_finite():
        raise ValueError(f"{number} is not a finite number")
    return value.normalize()


@dataclass(frozen=True)
class Level:
    """A single grid resolution. A cell at this level is a growth cell if it gained more than ``threshold`` addresses."""

    width_km: Decimal | float | str
    index: int = 0
    threshold: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "width_km", _to_decimal(self.width_km))
        if self.width_km < MIN_WIDTH_KM:
            raise ValueError(
                f"a cell must be at least {MIN_WIDTH_KM} km wide, not {self.width_km:f} km"
            )

    @property
    def width_m(self) -> int:
        return int(self.width_km * 1000)

    @property
    def q(self) -> int:
        """A quarter of the width, rounded down to whole metres."""
        return math.floor(self.width_km * 250)

    @property
    def h(self) -> int:
        """Half the height, rounded up to whole metres."""
        return math.ceil(float(self.width_km * 250) * math.sqrt(3))

    @property
    def area_m2(self) -> int:
        return 6 * self.q * self.h

    @property
    def label(self) -> str:
        """The width in km as it appears in column and table names: ``0_3``, ``15``, ``153_6``."""
        return f"{self.width_km:f}".replace(".", "_")

    @property
    def id_column(self) -> str:
        return f"hex_pid_{self.label}"


@dataclass(frozen=True)
class Ladder(Sequence[Level]):
    """The sequence of grid levels with widths ``min_width_km * multiplier**index`` strictly below ``max_width_km``.

    Edited addresses appear as new records, so small gains are treated as noise. The growth threshold starts at 1
    and is multiplied by ``threshold_factor`` at each level.
    """

    min_width_km: Decimal | float | str = "0.3"
    multiplier: int = 2
    max_width_km: Decimal | float | str = "200"
    threshold_factor: int = 4

    def __post_init__(self) -> None:
        object.__setattr__(self, "min_width_km", Level(self.min_width_km).width_km)
        object.__setattr__(self, "max_width_km", _to_decimal(self.max_width_km))
        if not isinstance(self.multiplier, int) or self.multiplier < 2:
            raise ValueError(
                f"the multiplier must be a whole number of 2 or more, not {self.multiplier}"
            )
        if self.max_width_km <= self.min_width_km:
            raise ValueError("the largest width must be above the smallest width")
        if self.threshold_factor < 1:
            raise ValueError(
                f"the threshold factor must be 1 or more, not {self.threshold_factor}"
            )

    @cached_property
    def _levels(self) -> tuple[Level, ...]:
        candidates = (
            Level(self.min_width_km * self.multiplier**i, i, self.threshold_factor**i)
            for i in count()
        )
        return tuple(
            takewhile(lambda level: level.width_km < self.max_width_km, candidates)
        )

    def __getitem__(self, index):
        return self._levels[index]

    def __len__(self) -> int:
        return len(self._levels)

    def settings(self) -> dict:
        """Return the constructor arguments as a JSON-serializable dict."""
        return {
            "min_width_km": f"{self.min_width_km:f}",
            "multiplier": self.multiplier,
            "max_width_km": f"{self.max_width_km:f}",
            "threshold_factor": self.threshold_factor,
        }


# Ten levels, from 0.3 km to 153.6 km.
STANDARD = Ladder()
