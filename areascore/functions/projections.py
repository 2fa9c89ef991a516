"""Coordinate reference systems (CRS) for polygon layers, as column expressions on WGS 84 degrees.

Formulas follow Snyder, Map Projections: A Working Manual (1987), and the Krueger series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    atan,
    atan2,
    atanh,
    col,
    cos,
    cosh,
    degrees,
    exp,
    hypot,
    lit,
    log,
    pmod,
    radians,
    sin,
    sinh,
    sqrt,
    tan,
    when,
)

from areascore.frames import with_columns_no_inline
from areascore.functions.hexagons import has_valid_coordinates

LON_LAT = "EPSG:4326"
WEB_MERCATOR_RADIUS = 6378137.0
WEB_MERCATOR_MAX_LATITUDE = 85.06

Point = tuple[Column, Column]


def to_web_mercator(lon: Column, lat: Column) -> Point:
    """Return the easting and northing in metres, or nulls outside the Web Mercator bounds."""
    in_bounds = (F.abs(lat) <= WEB_MERCATOR_MAX_LATITUDE) & (F.abs(lon) <= 180)
    return (
        when(in_bounds, WEB_MERCATOR_RADIUS * radians(lon)),
        when(in_bounds, WEB_MERCATOR_RADIUS * asinh(tan(radians(lat)))),
    )


def from_web_mercator(x: Column, y: Column) -> Point:
    return degrees(x / WEB_MERCATOR_RADIUS), degrees(
        atan(sinh(y / WEB_MERCATOR_RADIUS))
    )


@dataclass(frozen=True)
class Datum:
    """A reference ellipsoid and the offset of its centre from WGS 84, in metres.

    If ``centre`` is None, WGS 84 coordinates are used without a datum shift.
    """

    radius: float
    flattening: float
    centre: tuple[float, float, float] | None = None

    @property
    def e2(self) -> float:
        """The squared eccentricity."""
        return self.flattening * (2 - self.flattening)

    def parallel_radius(self, lat: Column | float) -> Column:
        """Return the radius of the parallel at ``lat`` degrees, in equatorial radii."""
        phi = radians(lit(lat))
        return cos(phi) / sqrt(1 - self.e2 * sin(phi) ** 2)

    def isometric_latitude(self, lat: Column | float) -> Column:
        sin_phi = sin(radians(lit(lat)))
        e = self.e2**0.5
        return atanh(sin_phi) - e * atanh(e * sin_phi)

    def from_wgs84(self, lon: Column, lat: Column) -> Point:
        """Convert WGS 84 degrees to this datum via geocentric (ECEF) coordinates."""
        lam, phi = radians(lon), radians(lat)
        normal_radius = WGS84.radius / sqrt(1 - WGS84.e2 * sin(phi) ** 2)
        x = normal_radius * cos(phi) * cos(lam) - self.centre[0]
        y = normal_radius * cos(phi) * sin(lam) - self.centre[1]
        z = normal_radius * (1 - WGS84.e2) * sin(phi) - self.centre[2]
        axis_distance = hypot(x, y)
        axis_ratio = 1 - self.flattening
        reduced_lat = atan2(z, axis_distance * axis_ratio)
        latitude = atan2(
            z + self.e2 * self.radius / axis_ratio * sin(reduced_lat) ** 3,
            axis_distance - self.e2 * self.radius * cos(reduced_lat) ** 3,
        )
        return degrees(atan2(y, x)), degrees(latitude)


WGS84 = Datum(6378137.0, 1 / 298.257223563)
NAD83 = Datum(6378137.0, 1 / 298.257222101)
# Mean datum shift for the contiguous US, accurate to about ten metres.
NAD27 = Datum(6378206.4, 1 / 294.9786982, (-8.0, 160.0, 176.0))


def _longitude_offset(lon: Column, central_meridian: float) -> Column:
    return radians(pmod(lon - central_meridian + 180, lit(360)) - 180)


@dataclass(frozen=True)
class Albers:
    """Albers equal-area conic projection with two standard parallels."""

    parallels: tuple[float, float]
    origin_lon: float
    origin_lat: float

    def __call__(self, datum: Datum, lon: Column, lat: Column) -> Point:
        e2, e = datum.e2, datum.e2**0.5

        def authalic_q(latitude: Column | float) -> Column:
            sin_phi = sin(radians(lit(latitude)))
            return (1 - e2) * (sin_phi / (1 - e2 * sin_phi**2) + atanh(e * sin_phi) / e)

        south, north = self.parallels
        radius_sq_diff = (
            datum.parallel_radius(south) ** 2 - datum.parallel_radius(north) ** 2
        )
        cone_constant = radius_sq_diff / (authalic_q(north) - authalic_q(south))

        def compute_rho(latitude: Column | float) -> Column:
            q_term = cone_constant * (authalic_q(latitude) - authalic_q(south))
            return (
                datum.radius
                / cone_constant
                * sqrt(datum.parallel_radius(south) ** 2 - q_term)
            )

        theta = cone_constant * _longitude_offset(lon, self.origin_lon)
        rho = compute_rho(lat)
        return rho * sin(theta), compute_rho(self.origin_lat) - rho * cos(theta)


@dataclass(frozen=True)
class Lambert:
    """Lambert conformal conic projection with two standard parallels."""

    parallels: tuple[float, float]
    origin_lon: float
    origin_lat: float

    def __call__(self, datum: Datum, lon: Column, lat: Column) -> Point:
        (south, north), isometric_lat = self.parallels, datum.isometric_latitude
        log_radius_ratio = log(
            datum.parallel_radius(south) / datum.parallel_radius(north)
        )
        cone_constant = log_radius_ratio / (isometric_lat(north) - isometric_lat(south))

        def compute_rho(latitude: Column | float) -> Column:
            scale = exp(
                cone_constant * (isometric_lat(south) - isometric_lat(latitude))
            )
            return datum.radius * datum.parallel_radius(south) / cone_constant * scale

        theta = cone_constant * _longitude_offset(lon, self.origin_lon)
        rho = compute_rho(lat)
        return rho * sin(theta), compute_rho(self.origin_lat) - rho * cos(theta)


@dataclass(frozen=True)
class FalseOriginProjection:
    """A projection with a false easting and northing in metres, and a custom output unit."""

    projection: Callable[[Datum, Column, Column], Point]
    easting: float
    northing: float
    unit_metres: float

    def __call__(self, datum: Datum, lon: Column, lat: Column) -> Point:
        x, y = self.projection(datum, lon, lat)
        return (self.easting + x) / self.unit_metres, (
            self.northing + y
        ) / self.unit_metres


@dataclass(frozen=True)
class Utm:
    """A northern zone of the Universal Transverse Mercator system."""

    zone: int

    def __call__(self, datum: Datum, lon: Column, lat: Column) -> Point:
        n = datum.flattening / (2 - datum.flattening)
        lam = _longitude_offset(lon, 6 * self.zone - 183)
        tan_chi = sinh(datum.isometric_latitude(lat))
        north = xi = atan2(tan_chi, cos(lam))
        east = eta = atanh(sin(lam) / sqrt(1 + tan_chi**2))
        coefficients = {
            2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
            4: 13 * n**2 / 48 - 3 * n**3 / 5,
            6: 61 * n**3 / 240,
        }
        for k, alpha in coefficients.items():
            east += alpha * cos(k * xi) * sinh(k * eta)
            north += alpha * sin(k * xi) * cosh(k * eta)
        scaled_radius = 0.9996 * datum.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        return 500_000 + scaled_radius * east, scaled_radius * north


@dataclass(frozen=True)
class CoordinateSystem:
    """A CRS: a datum, a projection (None for geographic systems) and an optional inverse."""

    datum: Datum
    projection: Callable[[Datum, Column, Column], Point] | None = None
    inverse: Callable[[Column, Column], Point] | None = None

    @property
    def is_lon_lat(self) -> bool:
        """Whether WGS 84 coordinates can be used without transformation."""
        return self.projection is None and self.datum.centre is None

    def with_xy(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Add columns ``x`` and ``y`` with WGS 84 ``lon`` and ``lat`` transformed to this CRS."""
        if self.is_lon_lat:
            return points.selectExpr("*", f"lon AS {x}", f"lat AS {y}")
        coords = [when(has_valid_coordinates(), col(name)) for name in ("lon", "lat")]
        transforms = [] if self.datum.centre is None else [self.datum.from_wgs84]
        transforms += [partial(self.projection, self.datum)] if self.projection else []
        for transform in transforms:
            # Spark eliminates common subexpressions in plain columns, but not in a generator.
            points = points.withColumns(
                dict(zip((x, y), transform(*coords), strict=True))
            )
            coords = col(x), col(y)
            points = with_columns_no_inline(
                points, **dict(zip((x, y), coords, strict=True))
            )
        return points


# Common coordinate systems of US census and postal layers, keyed by EPSG code.
CRS_REGISTRY = {
    LON_LAT: CoordinateSystem(WGS84),
    "EPSG:4269": CoordinateSystem(NAD83),
    "EPSG:4267": CoordinateSystem(NAD27),
    "EPSG:3857": CoordinateSystem(
        WGS84, lambda _, lon, lat: to_web_mercator(lon, lat), from_web_mercator
    ),
    "EPSG:5070": CoordinateSystem(NAD83, Albers((29.5, 45.5), -96, 23)),
    "EPSG:5069": CoordinateSystem(NAD27, Albers((29.5, 45.5), -96, 23)),
    "EPSG:3338": CoordinateSystem(NAD83, Albers((55, 65), -154, 50)),
    **{
        f"EPSG:{32600 + zone}": CoordinateSystem(WGS84, Utm(zone))
        for zone in range(1, 61)
    },
    **{
        f"EPSG:{26900 + zone}": CoordinateSystem(NAD83, Utm(zone))
        for zone in range(1, 24)
    },
    **{
        f"EPSG:{26700 + zone}": CoordinateSystem(NAD27, Utm(zone))
        for zone in range(1, 23)
    },
}


def crs_from_definition(definition: Mapping) -> CoordinateSystem:
    """Build a CRS from a row of the ``coordinate_systems`` table."""
    centre = tuple(-definition[f"shift_{axis}"] for axis in "xyz")
    datum = Datum(
        definition["semi_major"], 1 / definition["inverse_flattening"], centre
    )
    conic_classes = {"albers": Albers, "lambert": Lambert}
    projection_name = definition["projection"]
    if projection_name == "geographic":
        return CoordinateSystem(datum)
    if projection_name not in conic_classes:
        raise ValueError(
            f"unknown projection {projection_name!r} in the system {definition['crs']!r}"
        )
    parallels = definition["parallel_1"], definition["parallel_2"]
    projection = conic_classes[projection_name](
        parallels, definition["lon_origin"], definition["lat_origin"]
    )
    grid_params = (
        definition[name] for name in ("false_easting", "false_northing", "unit_metres")
    )
    return CoordinateSystem(datum, FalseOriginProjection(projection, *grid_params))


def set_crs(
    layer: DataFrame, code: str, definition: Mapping | None = None
) -> DataFrame:
    """Set the layer's CRS in the ``geom`` column metadata, where spatial joins read it.

    The metadata is persisted in Parquet. A CRS not in CRS_REGISTRY requires a ``definition``.
    """
    if definition is not None:
        crs_from_definition(definition)
        return layer.withMetadata("geom", {"crs": code, "definition": dict(definition)})
    if code not in CRS_REGISTRY:
        raise ValueError(
            f"unknown coordinate system {code!r}; define it in coordinate_systems"
        )
    return layer.withMetadata("geom", {"crs": code})


def get_crs_code(layer: DataFrame) -> str:
    """Return the CRS code from the ``geom`` column metadata, defaulting to EPSG:4326."""
    return layer.schema["geom"].metadata.get("crs", LON_LAT)


def get_crs(layer: DataFrame) -> CoordinateSystem:
    definition = layer.schema["geom"].metadata.get("definition")
    return (
        crs_from_definition(definition)
        if definition
        else CRS_REGISTRY[get_crs_code(layer)]
    )
