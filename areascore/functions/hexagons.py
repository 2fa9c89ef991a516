"""An equal-area hexagonal grid. Cells are computed from point coordinates, without a join."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from areascore.frames import with_columns_no_inline
from areascore.functions.geometry import EARTH_RADIUS_KM

# Cylindrical equal-area projection in km, with standard parallels near 37 degrees.
X_SCALE = 0.8 * EARTH_RADIUS_KM
Y_SCALE = 1.25 * EARTH_RADIUS_KM

# Standard-resolution cells cover about 36 square km; each finer resolution divides that by seven.
STANDARD_RESOLUTION = 6
STANDARD_EDGE_KM = 3.7291

# A closed anticlockwise ring, as offsets from the centre in half cell widths and half edge lengths.
_CORNER_OFFSETS = ((1, 1), (0, 2), (-1, 1), (-1, -1), (0, -2), (1, -1), (1, 1))


def plane_x(lon: str) -> str:
    return f"({X_SCALE!r}D * radians({lon}))"


def plane_y(lat: str) -> str:
    return f"({Y_SCALE!r}D * sin(radians({lat})))"


def _longitude(x: str) -> str:
    return f"degrees(({x}) / {X_SCALE!r}D)"


def _latitude(y: str) -> str:
    return f"degrees(asin(greatest(-1D, least(1D, ({y}) / {Y_SCALE!r}D))))"


def has_valid_coordinates() -> Column:
    """Check that ``lon`` and ``lat`` are both non-null and in range."""
    return expr("abs(lat) <= 90 AND abs(lon) <= 180")


def cell_id() -> Column:
    """Build the string cell id from the q and r columns."""
    return expr("concat(q, ':', r) AS cell_id")


def edge_km(resolution: int) -> float:
    """Return the cell edge length in km at the given resolution."""
    return STANDARD_EDGE_KM * math.sqrt(7) ** (STANDARD_RESOLUTION - resolution)


def with_cell(
    points: DataFrame, edge_length: float | Column = STANDARD_EDGE_KM
) -> DataFrame:
    """Add the axial coordinates q and r of the nearest cell centre, or null for invalid points.

    Only the cell rows just below and above the point need checking. Ties go to the smallest (q, r).
    """
    width = "(sqrt(3D) * _edge)"
    height = "(1.5D * _edge)"
    projected = points.select(
        "*",
        lit(edge_length).alias("_edge"),
        when(has_valid_coordinates(), expr(plane_x("lon"))).alias("_x"),
        when(has_valid_coordinates(), expr(plane_y("lat"))).alias("_y"),
    )
    with_grid_row = projected.selectExpr("*", f"int(floor(_y / {height})) AS _r")
    candidates = with_grid_row.selectExpr(
        "*",
        f"int(ceil(_x / {width} - _r / 2 - 0.5D)) AS _q_below",
        f"int(ceil(_x / {width} - (_r + 1) / 2 - 0.5D)) AS _q_above",
    )
    dist2_below, dist2_above = (
        f"(pow(_x - {width} * ({q} + {r} / 2), 2) + pow(_y - {height} * {r}, 2))"
        for q, r in (("_q_below", "_r"), ("_q_above", "(_r + 1)"))
    )
    use_above = f"if(_q_above < _q_below, {dist2_above} <= {dist2_below}, {dist2_above} < {dist2_below})"
    flagged = candidates.selectExpr("*", f"{use_above} AS _up")
    cells = with_columns_no_inline(
        flagged, q="if(_up, _q_above, _q_below)", r="_r + int(_up)"
    )
    return cells.select(*points.columns, "q", "r")


@dataclass(frozen=True)
class HexGrid:
    """Geometry of pointy-top hexagons in axial coordinates (q, r), with the edge length in km."""

    edge: float = STANDARD_EDGE_KM

    def __post_init__(self) -> None:
        if not self.edge > 0:
            raise ValueError(f"a cell's edge must be positive, not {self.edge}")

    @property
    def width(self) -> float:
        return math.sqrt(3) * self.edge

    @property
    def row_height(self) -> float:
        return 1.5 * self.edge

    @property
    def resolution(self) -> int:
        """The resolution whose cells are closest in size."""
        return STANDARD_RESOLUTION - round(
            2 * math.log(self.edge / STANDARD_EDGE_KM, 7)
        )

    def _point(self, half_widths: int, half_edges: int) -> tuple[str, str]:
        return (
            _longitude(
                f"{self.width!r}D * (q + r / 2) + {half_widths * self.width / 2!r}D"
            ),
            _latitude(f"{self.row_height!r}D * r + {half_edges * self.edge / 2!r}D"),
        )

    def centre(self) -> tuple[Column, Column]:
        """Return the longitude and latitude of the cell's centre."""
        lon, lat = self._point(0, 0)
        return expr(lon), expr(lat)

    def ring(self) -> Column:
        """Return the closed ring in degrees. Longitudes are not wrapped; latitudes are clamped."""
        corners = (
            "named_struct('x', {}, 'y', {})".format(*self._point(*c))
            for c in _CORNER_OFFSETS
        )
        return expr(f"array({', '.join(corners)})")
