"""Polyfills boundary polygons with the grid cells whose centres they cover."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from areascore.frames import get_shuffle_partitions
from areascore.functions import geometry, h3, hexagons
from areascore.operators.spatial import (
    ShapeIndex,
    explode_chain_edges,
    split_rings_into_chains,
)

# FIPS codes of the 50 states and DC: 01 to 56, five of which were never assigned.
UNASSIGNED_STATE_CODES = (3, 7, 14, 43, 52)
STATE_CODES = tuple(
    f"{code:02}" for code in range(1, 57) if code not in UNASSIGNED_STATE_CODES
)


def filter_to_states(boundaries: DataFrame) -> DataFrame:
    return boundaries.where(col("statefp").isin(*STATE_CODES))


def _repartition_spans(spans: DataFrame) -> DataFrame:
    """Distribute spans across all shuffle partitions before each is exploded into many cells."""
    num_partitions = get_shuffle_partitions(spans)
    return spans.repartition(num_partitions, *spans.columns)


def _polygon_bounds(boundaries: DataFrame) -> DataFrame:
    return boundaries.select(explode("geom").alias("rings")).withColumns(
        geometry.bounding_box("rings")
    )


def generate_candidate_cells(
    boundaries: DataFrame, grid: hexagons.HexGrid
) -> DataFrame:
    """Return the distinct cells (q, r) centred in or just outside any polygon's bounding box."""
    west, east = (
        f"{hexagons.plane_x(side)} / {grid.width!r}D" for side in ("west", "east")
    )
    south, north = (
        f"{hexagons.plane_y(side)} / {grid.row_height!r}D"
        for side in ("south", "north")
    )
    spans = _polygon_bounds(boundaries).selectExpr(
        "west",
        "east",
        f"explode(sequence(int(floor({south})), int(ceil({north})))) AS r",
    )
    q_range = f"sequence(int(floor({west} - r / 2)), int(ceil({east} - r / 2)))"
    return (
        _repartition_spans(spans).selectExpr(f"explode({q_range}) AS q", "r").distinct()
    )


def filter_covered_cells(centres: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Keep cells whose centre (lon, lat) is covered by a boundary, adding the lowest such id."""
    matches = ShapeIndex.build(boundaries).matches(centres, borders=True)
    cell_columns = centres.drop("lon", "lat").columns
    return matches.groupBy(*cell_columns).agg(
        F.min("area_id").alias(boundaries.columns[0])
    )


def cover_with_hexagons(boundaries: DataFrame, grid: hexagons.HexGrid) -> DataFrame:
    """Polyfill the boundaries with equal-area hexagons, with centres and geometries in degrees."""
    lon, lat = grid.centre()
    centres = generate_candidate_cells(boundaries, grid).withColumns(
        {"lon": lon, "lat": lat}
    )
    return filter_covered_cells(centres, boundaries).select(
        hexagons.cell_id(),
        lit(grid.resolution).alias("resolution"),
        boundaries.columns[0],
        lon.alias("centre_lon"),
        lat.alias("centre_lat"),
        array(array(grid.ring())).alias("geom"),
    )


def spans_by_row(boundaries: DataFrame, height: float) -> DataFrame:
    """Return the ``west`` and ``east`` bounds of each polygon in each ``row`` it intersects.

    Row n is the latitude band of the given ``height`` centred on ``n * height``.
    """
    step = f"{height!r}D"
    exteriors = boundaries.selectExpr("explode(geom) AS rings").selectExpr(
        "xxhash64(rings[0]) AS polygon", "array(array(rings[0])) AS geom"
    )
    first_row, last_row = (f"floor({y} / {step} + 0.5D)" for y in ("y1", "y2"))
    # Fractions along an edge where it enters and exits a band. Horizontal edges lie fully inside.
    fractions = (
        f"coalesce(try_divide((row + {side - 0.5}D) * {step} - y1, y2 - y1), {side})"
        for side in (0, 1)
    )
    clipped_xs = ", ".join(
        f"x1 + (x2 - x1) * greatest(0D, least(1D, {t}))" for t in fractions
    )
    return (
        explode_chain_edges(
            split_rings_into_chains(exteriors).select("polygon", "_xs", "_ys")
        )
        .selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS row")
        .groupBy("polygon", "row")
        .agg(
            expr(f"min(least({clipped_xs})) AS west"),
            expr(f"max(greatest({clipped_xs})) AS east"),
        )
        .drop("polygon")
    )


def cover_with_h3(boundaries: DataFrame, resolution: int) -> DataFrame:
    """Polyfill the boundaries with H3 cells, with centres and geometries in degrees.

    Candidate cells are found by sampling points along scanlines across each polygon, densely
    enough that the sample nearest to a cell's centre falls inside that cell.
    """
    spacing = math.sqrt(2) * h3.smallest_inradius(resolution)
    step = f"{spacing!r}D"
    samples = (
        _repartition_spans(spans_by_row(boundaries, spacing))
        .selectExpr("*", f"greatest(-90D, least(90D, row * {step})) AS lat")
        .selectExpr("*", f"least({step} / cos(radians(lat)), 60D) AS stride")
        .selectExpr(
            "*",
            "explode(sequence(floor(west / stride), ceil(east / stride))) AS column",
        )
        .selectExpr("greatest(-180D, least(180D, column * stride)) AS lon", "lat")
    )
    candidates = (
        h3.with_cell_coords(samples, resolution)
        .select(*h3.CELL_COORD_COLUMNS)
        .distinct()
    )
    centres = h3.with_centre(candidates, resolution)
    covered = filter_covered_cells(
        centres.selectExpr("*", "lon centre_lon", "lat centre_lat"), boundaries
    )
    id_column = boundaries.columns[0]
    cells = (
        h3.with_h3_id(covered, resolution)
        .groupBy("h3id")
        .agg(
            F.min(
                struct(id_column, *h3.CELL_COORD_COLUMNS, "centre_lon", "centre_lat")
            ).alias("cell")
        )
        .select("h3id", "cell.*")
    )
    return h3.with_boundary(cells, resolution).selectExpr(
        "h3id",
        f"{resolution} AS resolution",
        id_column,
        "centre_lon",
        "centre_lat",
        "geom",
    )
