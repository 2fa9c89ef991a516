"""Expressions for geometries stored as nested arrays of polygons, rings and vertices.

The functions take column names and use SQL expressions, which keep nested lambdas readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, transform

EARTH_RADIUS_KM = 6371.0

EDGES_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"


def _ring_edges(ring: str) -> str:
    num_edges = f"size({ring}) - 1"
    return f"""cast(arrays_zip(
        slice({ring}.x, 1, {num_edges}), slice({ring}.y, 1, {num_edges}),
        slice({ring}.x, 2, {num_edges}), slice({ring}.y, 2, {num_edges})) AS {EDGES_TYPE})"""


def _signed_area(ring: str) -> str:
    """Build SQL for a ring's signed area (shoelace formula), positive if anticlockwise.

    Coordinates are taken relative to the first vertex to preserve floating-point precision.
    """
    x0, y0 = f"{ring}[0].x", f"{ring}[0].y"
    return f"""aggregate({_ring_edges(ring)}, 0D, (area, e) ->
        area + ((e.x1 - {x0}) * (e.y2 - {y0}) - (e.x2 - {x0}) * (e.y1 - {y0})) / 2)"""


def bounding_box(rings: str) -> dict[str, Column]:
    """Return the west, south, east and north bounds of an array of rings."""
    return {
        "west": expr(f"array_min(flatten({rings}).x)"),
        "south": expr(f"array_min(flatten({rings}).y)"),
        "east": expr(f"array_max(flatten({rings}).x)"),
        "north": expr(f"array_max(flatten({rings}).y)"),
    }


def area_km2(geom: str) -> Column:
    """Compute the geometry's area, excluding holes, in a cylindrical equal-area projection."""
    projected = f"""transform(polygon, ring -> transform(ring, v -> named_struct(
        'x', {EARTH_RADIUS_KM}D * radians(v.x), 'y', {EARTH_RADIUS_KM}D * sin(radians(v.y)))))"""
    ring_areas = f"""flatten(transform({geom}, polygon -> transform({projected}, (ring, place) ->
        if(place = 0, 1, -1) * abs({_signed_area("ring")}))))"""
    return expr(f"aggregate({ring_areas}, 0D, (total, area) -> total + area)")


def orient_rings(geom: str) -> Column:
    """Orient exterior rings anticlockwise and holes clockwise, as GIS tools expect."""
    return expr(f"""transform({geom}, polygon -> transform(polygon, (ring, place) ->
        if(({_signed_area("ring")} >= 0) = (place = 0), ring, reverse(ring))))""")


def vertex(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def map_vertices(
    geom: str, transform_fn: Callable[[Column, Column], tuple[Column, Column]]
) -> Column:
    """Apply ``transform_fn(x, y) -> (x, y)`` to every vertex of the geometry."""

    def transform_ring(ring: Column) -> Column:
        return transform(ring, lambda v: vertex(*transform_fn(v["x"], v["y"])))

    return transform(geom, lambda polygon: transform(polygon, transform_ring))


def swap_axes(geom: str) -> Column:
    """Convert a geometry from (latitude, longitude) to (longitude, latitude) axis order."""
    return map_vertices(geom, lambda x, y: (y, x))


def distance_to_edge(x: str, y: str) -> Column:
    """Return the planar distance from a point to the segment in columns x1, y1, x2 and y2."""
    fraction = f"""least(1D, greatest(0D, try_divide(
        ({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1),
        (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))))"""
    dx = f"({x} - (x1 + {fraction} * (x2 - x1)))"
    dy = f"({y} - (y1 + {fraction} * (y2 - y1)))"
    return expr(f"sqrt({dx} * {dx} + {dy} * {dy})")
