"""SQL expression builders for EPSG:3577, the Australian Albers equal-area projection.

The formulas are SQL strings so that the DataFrame operators and the SQL functions share one definition. They
follow Snyder, "Map Projections: A Working Manual" (1987), chapters 3 and 14. The authalic-to-geodetic latitude
series is from Karney, "On auxiliary latitudes" (2023).

The forward and inverse projections both use polar coordinates on the unrolled cone: a ``radius`` in metres from
its apex and an ``angle`` in radians from the central meridian.
"""

from __future__ import annotations

import math

# The GRS80 ellipsoid and the parameters of EPSG:3577. The latitude of origin is the equator.
SEMI_MAJOR_AXIS = 6378137.0
ECCENTRICITY_SQUARED = 0.006694380022900787
STANDARD_PARALLELS = (-18.0, -36.0)
CENTRAL_MERIDIAN = 132.0

# Relative tolerance for boundary points that floating-point error pushes outside the projection domain.
_BOUNDARY_TOLERANCE = 1e-13


def double_literal(value: float) -> str:
    """Format a number as a SQL DOUBLE literal. Without the suffix, Spark would parse it as a DECIMAL."""
    return f"({float(value)!r}D)"


# Snyder's q(latitude) as a power series in sin(latitude). Eight terms reach double precision and avoid
# computing a logarithm per row.
_Q_SERIES = [
    (1 - ECCENTRICITY_SQUARED) * (2 * k + 2) / (2 * k + 1) * ECCENTRICITY_SQUARED**k
    for k in range(8)
]


def _authalic_q(sin_lat: float) -> float:
    return math.fsum(
        coeff * sin_lat ** (2 * k + 1) for k, coeff in enumerate(_Q_SERIES)
    )


def _cone_constants() -> tuple[float, float]:
    sines = [math.sin(math.radians(parallel)) for parallel in STANDARD_PARALLELS]
    m_squared = [
        (1 - sin_lat**2) / (1 - ECCENTRICITY_SQUARED * sin_lat**2) for sin_lat in sines
    ]
    n = (m_squared[0] - m_squared[1]) / (_authalic_q(sines[1]) - _authalic_q(sines[0]))
    return n, m_squared[0] + n * _authalic_q(sines[0])


def _geodetic_series() -> list[float]:
    """Return the coefficients of sin(2b), sin(4b), ... for converting authalic latitude b to geodetic latitude."""
    axis_ratio = math.sqrt(1 - ECCENTRICITY_SQUARED)
    n = (1 - axis_ratio) / (1 + axis_ratio)
    return [
        4 / 3 * n
        + 4 / 45 * n**2
        - 16 / 35 * n**3
        - 2582 / 14175 * n**4
        + 60136 / 467775 * n**5,
        46 / 45 * n**2 + 152 / 945 * n**3 - 11966 / 14175 * n**4 - 21016 / 51975 * n**5,
        3044 / 2835 * n**3 + 3802 / 14175 * n**4 - 94388 / 66825 * n**5,
        6059 / 4725 * n**4 + 41072 / 93555 * n**5,
        768272 / 467775 * n**5,
    ]


_N, _C = _cone_constants()
_SCALE = SEMI_MAJOR_AXIS / -_N
_APEX_NORTHING = -_SCALE * math.sqrt(_C)


def latitude_sine(lon: str, lat: str) -> str:
    """Return the sine of the latitude, or null if either coordinate is missing or out of range."""
    return f"IF(abs(double({lon})) <= 180D AND abs(double({lat})) <= 90D, sin(radians({lat})), NULL)"


def polar_radius(sin_lat: str) -> str:
    series = double_literal(_Q_SERIES[-1])
    for coeff in reversed(_Q_SERIES[:-1]):
        series = f"({double_literal(coeff)} + {sin_lat} * {sin_lat} * {series})"
    return f"({double_literal(_SCALE)} * sqrt({double_literal(_C)} - {double_literal(_N)} * {sin_lat} * {series}))"


def polar_angle(lon: str) -> str:
    lon_offset = f"(double({lon}) - {double_literal(CENTRAL_MERIDIAN)})"
    return f"({double_literal(math.radians(-_N))} * IF({lon_offset} < -180, {lon_offset} + 360, {lon_offset}))"


def easting(radius: str, angle: str) -> str:
    return f"({radius} * sin({angle}))"


def northing(radius: str, angle: str) -> str:
    return f"({double_literal(_APEX_NORTHING)} + {radius} * cos({angle}))"


def meridian_offset(x: str, y: str) -> str:
    """Return degrees east of the central meridian. The magnitude exceeds 180 in the gap of the unrolled cone."""
    return f"(atan2({x}, {y} - {double_literal(_APEX_NORTHING)}) * {double_literal(1 / math.radians(-_N))})"


def authalic_sine(x: str, y: str) -> str:
    """Return the sine of the authalic latitude. The magnitude exceeds 1 for points beyond the polar arcs."""
    squared_radius = f"(pow({x}, 2) + pow({y} - {double_literal(_APEX_NORTHING)}, 2))"
    return f"(({double_literal(_C)} - {squared_radius} * {double_literal(_SCALE**-2)}) * {double_literal(1 / (_N * _authalic_q(1)))})"


def is_in_projection_domain(lon_offset: str, sin_authalic: str) -> str:
    return f"(abs({lon_offset}) <= {double_literal(180 * (1 + _BOUNDARY_TOLERANCE))} AND abs({sin_authalic}) <= {double_literal(1 + _BOUNDARY_TOLERANCE)})"


def authalic_latitude(lon_offset: str, sin_authalic: str) -> str:
    """Return the authalic latitude in radians, or null outside the projection domain."""
    return f"IF({is_in_projection_domain(lon_offset, sin_authalic)}, asin(greatest(-1D, least(1D, {sin_authalic}))), NULL)"


def longitude(lon_offset: str, authalic_lat: str) -> str:
    lon = f"({lon_offset} + {double_literal(CENTRAL_MERIDIAN)})"
    return f"CASE WHEN {authalic_lat} IS NULL THEN NULL WHEN {lon} > 180 THEN {lon} - 360 ELSE {lon} END"


def latitude(authalic_lat: str) -> str:
    terms = [
        f"{double_literal(coeff)} * sin({2 * k}D * {authalic_lat})"
        for k, coeff in enumerate(_geodetic_series(), 1)
    ]
    return f"degrees({authalic_lat} + ({' + '.join(terms)}))"
