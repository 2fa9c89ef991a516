"""H3 grid indexing. Cell coordinates and ids are computed with native column expressions.

H3 defines a hexagonal lattice on each face of an icosahedron. A cell is represented by its ``face``
and coordinates ``i``, ``j`` on two axes 120 degrees apart. Each resolution splits a cell into seven
children, and an id encodes a base (resolution 0) cell plus one child digit per resolution.
"""

from __future__ import annotations

import cmath
import math
from collections.abc import Sequence
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, coalesce, lit

from areascore.frames import with_columns_no_inline, create_local_df
from areascore.functions.hexagons import has_valid_coordinates
from areascore.session import register_module_by_value

register_module_by_value(__name__)

CELL_COORD_COLUMNS = ("face", "i", "j")

# Standard H3 faces: centre latitude, centre longitude and i-axis azimuth, in radians.
_FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)
# Home face of each base cell, from north to south. H3 numbers child cells on that face's axes.
_HOME_FACES = """
    1 2 1 2 0 1 1 2 0 2 1 1 3 3 11 4 0 6 0 2 7 2 0 6 10 6 3 11 4 3 0 4 5 0 7 11 7 10 12 6 7 4 3 3 4
    6 11 8 5 14 5 12 10 4 12 7 11 10 13 10 11 9 8 6 8 9 14 5 16 8 5 12 7 12 10 9 13 16 15 15 16 14
    13 5 8 14 9 14 17 12 16 17 15 16 9 15 13 8 13 17 19 14 19 17 13 17 16 9 15 15 18 18 19 17 19 18
    18 19 19 18 19 18"""
# Child digit for each direction, anticlockwise from the i axis in steps of 60 degrees.
_DIGITS = (4, 6, 2, 3, 1, 5)
# The five directions of a pentagon's children, anticlockwise from its home face.
_PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)

# Distance between base cells on a face tangent to the unit sphere; also the face's inradius.
_BASE_SPACING = (3 - math.sqrt(5)) / 2
_J_AXIS = cmath.rect(1, math.tau / 3)
# Angle between the normals of adjacent faces.
_FOLD_ANGLE = math.asin(2 / 3)
_VERTEX_TYPE = "struct<x:double,y:double>"


def _compute_face_basis(lat: float, lon: float, azimuth: float) -> np.ndarray:
    """Return a face's x axis, y axis and centre as unit vectors."""
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0])
    x_axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
    return np.array([x_axis, np.cross(centre, x_axis), centre])


_FACE_BASES = np.array([_compute_face_basis(*face) for face in _FACES])
# The twelve vertices of the icosahedron. Every face's i axis points at one.
_ICOSAHEDRON_VERTICES = list(
    {round(v[2], 9): v for v in [2 * _BASE_SPACING, 0, 1] @ _FACE_BASES}.values()
)


def _count_rotation_steps(
    start: np.ndarray, end: np.ndarray, axis: np.ndarray, steps_per_turn: int
) -> int:
    """Return the anticlockwise angle between two vectors about an axis, rounded to whole steps."""
    angle = math.atan2(
        np.cross(start, end) @ axis, start @ end - (start @ axis) * (end @ axis)
    )
    return round(angle / math.tau * steps_per_turn) % steps_per_turn


@cache
def _build_base_cells() -> list[tuple[int, ...]]:
    """Build lookup rows of (face, i, j, leading direction, base cell, rotation to home face)."""
    unit_vectors = {}
    for face, i, j in product(range(len(_FACES)), range(-2, 3), range(-2, 3)):
        if abs(point := (i + j * _J_AXIS) * _BASE_SPACING) < 2.1 * _BASE_SPACING:
            vector = np.array([point.real, point.imag, 1]) @ _FACE_BASES[face]
            unit_vectors[face, i, j] = vector / np.linalg.norm(vector)
    on_face = (
        v
        for (_, i, j), v in unit_vectors.items()
        if max(i + j, j - 2 * i, i - 2 * j) <= 2
    )
    centres = np.array(
        sorted({round(v[2], 9): v for v in on_face}.values(), key=lambda v: -v[2])
    )
    pentagons = {np.argmax(centres @ vertex) for vertex in _ICOSAHEDRON_VERTICES}

    rows = []
    home_bases = _FACE_BASES[[int(face) for face in _HOME_FACES.split()]]
    for (face, i, j), vector in unit_vectors.items():
        cell = int(np.argmax(centres @ vector))
        rotations = [
            _count_rotation_steps(
                home_bases[cell, 0], _FACE_BASES[face, 0], centres[cell], 6
            )
        ] * 6
        if cell in pentagons:
            face_offset = _count_rotation_steps(
                home_bases[cell, 2], _FACE_BASES[face, 2], centres[cell], 5
            )
            inward = round(cmath.phase(-i - j * _J_AXIS) / math.tau * 6)
            sectors = (
                face_offset + (direction - inward + 3) % 6 - 3 for direction in range(6)
            )
            rotations = [
                _PENTAGON_DIRECTIONS[s % 5] - direction
                for direction, s in enumerate(sectors)
            ]
        rows += [
            (face, i, j, direction, cell, rotation % 6)
            for direction, rotation in enumerate(rotations)
        ]
    return rows


def _lattice_scale(resolution: int) -> complex:
    """Return the complex factor from face plane to lattice. Odd resolutions include a rotation."""
    if resolution not in range(16):
        raise ValueError(f"H3 resolutions run from 0 to 15, not {resolution}")
    return 7 ** (resolution // 2) * (2 - _J_AXIS) ** (resolution % 2) / _BASE_SPACING


def smallest_inradius(resolution: int) -> float:
    """Return a lower bound, in degrees, on the inradius of any cell at this resolution."""
    return math.degrees(0.3 / abs(_lattice_scale(resolution)))


def _face_basis_sql(axis: int, component: int) -> str:
    return f"array({', '.join(f'{value}D' for value in _FACE_BASES[:, axis, component])})[face]"


def with_cell_coords(points: DataFrame, resolution: int) -> DataFrame:
    """Add CELL_COORD_COLUMNS for each point's cell, dropping points with invalid coordinates."""
    vectors = points.where(has_valid_coordinates()).selectExpr(
        "*",
        "cos(radians(lat)) * cos(radians(lon)) AS _v0",
        "cos(radians(lat)) * sin(radians(lon)) AS _v1",
        "sin(radians(lat)) AS _v2",
    )
    dot_products = ", ".join(
        f"{x}D * _v0 + {y}D * _v1 + {z}D * _v2" for x, y, z in _FACE_BASES[:, 2]
    )
    faces = vectors.selectExpr("*", f"array({dot_products}) AS _heights").selectExpr(
        "*", "int(array_position(_heights, array_max(_heights))) - 1 AS face"
    )
    x, y = (
        " + ".join(f"{_face_basis_sql(axis, n)} * _v{n}" for n in range(3))
        for axis in (0, 1)
    )
    projected = faces.selectExpr(
        "*", f"({x}) / _heights[face] AS _x", f"({y}) / _heights[face] AS _y"
    )
    scale = _lattice_scale(resolution)
    lattice_x = f"{scale.real}D * _x - {scale.imag}D * _y"
    half_j = f"({scale.imag}D * _x + {scale.real}D * _y) / sqrt(3D)"
    # Cube rounding: of i, j and j - i, derive the one with the largest error from the other two.
    i_error, j_error, k_error = (
        f"abs(rint({v}) - ({v}))" for v in ("_i", "_j", "_j - _i")
    )
    i = f"if({i_error} >= greatest({j_error}, {k_error}), rint(_j) - rint(_j - _i), rint(_i))"
    j = f"if({j_error} > greatest({i_error}, {k_error}), rint(_i) + rint(_j - _i), rint(_j))"
    lattice = with_columns_no_inline(
        projected, _i=f"{lattice_x} + {half_j}", _j=f"2 * {half_j}"
    )
    return lattice.selectExpr(
        *points.columns, "face", f"int({i}) AS i", f"int({j}) AS j"
    )


def with_h3_id(cells: DataFrame, resolution: int) -> DataFrame:
    """Add each cell's ``h3id``. A cell on the edge between two faces has coordinates on both."""
    levels = range(1, resolution + 1)
    ancestors = cells.selectExpr("*", "i AS _i", "j AS _j")
    for level in reversed(levels):
        # This sum modulo 7 is distinct for each of a cell's seven children.
        if level % 2:
            child_key = "_i + 2 * _j"
            directions = "NULL, 0, 2, 1, 4, 5, 3"
            parent = {"_i": "3 * _i - _j", "_j": "_i + 2 * _j"}
        else:
            child_key = "_i + 4 * _j"
            directions = "NULL, 0, 4, 5, 2, 1, 3"
            parent = {"_i": "2 * _i + _j", "_j": "3 * _j - _i"}
        ancestors = with_columns_no_inline(
            ancestors,
            **{f"_d{level}": f"get(array({directions}), pmod({child_key}, 7))"},
            **{
                name: f"int(rint(({numerator}) / 7))"
                for name, numerator in parent.items()
            },
        )
    base_cells = create_local_df(
        cells.sparkSession,
        _build_base_cells(),
        "face int, _i int, _j int, _first int, _base bigint, _turn int",
    )
    leading_direction = coalesce(*(f"_d{level}" for level in levels), lit(0))
    joined = ancestors.withColumn("_first", leading_direction).join(
        broadcast(base_cells), base_cells.columns[:4], "left"
    )
    # An id packs the index mode, resolution, base cell and 15 digits. Unused digits are set to 7.
    fixed_bits = 1 << 59 | resolution << 52 | 8 ** (15 - resolution) - 1
    digits = (
        f"coalesce(get(array{_DIGITS}, (_d{level} + _turn) % 6), 0) * {8 ** (15 - level)}L"
        for level in levels
    )
    id_sql = " + ".join([f"{fixed_bits}L + shiftleft(_base, 45)", *digits])
    return joined.selectExpr(*cells.columns, f"lower(hex({id_sql})) AS h3id")


def _offsets_to_vectors(
    cell_coords: Sequence[pa.Array], resolution: int, offsets: np.ndarray | float
) -> np.ndarray:
    """Convert lattice offsets from each cell's centre to 3D vectors, indexed by cell and offset.

    A point beyond its face's edge is rotated onto the adjacent face.
    """
    face, i, j = (column.to_numpy() for column in cell_coords)
    points = ((i + j * _J_AXIS)[:, None] + offsets) / _lattice_scale(resolution)
    edge_normals = -(_J_AXIS ** np.arange(3))
    overage = np.maximum((points[..., None] / edge_normals).real - _BASE_SPACING, 0)
    points = points - (1 - math.cos(_FOLD_ANGLE)) * (overage * edge_normals).sum(
        axis=-1
    )
    heights = 1 - math.sin(_FOLD_ANGLE) * overage.sum(axis=-1)
    return np.stack([points.real, points.imag, heights], axis=-1) @ _FACE_BASES[face]


def _vectors_to_lon_lat(vectors: np.ndarray) -> pa.StructArray:
    x, y, z = vectors.reshape(-1, 3).T
    angles = np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))])
    return pa.StructArray.from_arrays(angles, ["x", "y"])


def with_centre(cells: DataFrame, resolution: int) -> DataFrame:
    """Add ``lon`` and ``lat`` of each cell's centre."""

    @arrow_udf(_VERTEX_TYPE)
    def compute_centre(*cell_coords: pa.Array) -> pa.Array:
        return _vectors_to_lon_lat(_offsets_to_vectors(cell_coords, resolution, 0))

    centres = with_columns_no_inline(cells, _centre=compute_centre(*CELL_COORD_COLUMNS))
    return centres.selectExpr(*cells.columns, "_centre.x AS lon", "_centre.y AS lat")


def with_boundary(cells: DataFrame, resolution: int) -> DataFrame:
    """Add ``geom``, each cell's boundary as a closed anticlockwise ring."""
    if resolution % 2:
        raise ValueError(
            "boundaries need an even resolution; odd ones bend at the faces' edges"
        )
    corner_offsets = np.exp(
        1j * np.radians([30, 90, 150, 210, 270, 330, 30])
    ) / math.sqrt(3)

    @arrow_udf(f"array<{_VERTEX_TYPE}>")
    def compute_ring(*cell_coords: pa.Array) -> pa.Array:
        rings = _offsets_to_vectors(cell_coords, resolution, corner_offsets)
        centres = _offsets_to_vectors(cell_coords, resolution, 0)[:, 0]
        vertex_mask = np.ones(rings.shape[:2], bool)
        # A cell on an icosahedron vertex is a pentagon, with one corner on each incident edge.
        for cell in np.flatnonzero(
            (centres**2).sum(axis=1) > 1 + 4 * _BASE_SPACING**2 - 1e-12
        ):
            vertex = centres[cell]
            ends = sorted(_ICOSAHEDRON_VERTICES, key=lambda other: -other @ vertex)[1:6]
            ends = sorted(
                ends, key=lambda end: _count_rotation_steps(ends[0], end, vertex, 5)
            )
            rings[cell, :6] = vertex + (np.array([*ends, ends[0]]) - vertex) / (
                6 * 7 ** (resolution / 2)
            )
            vertex_mask[cell, 6] = False
        ends = np.append(0, vertex_mask.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(ends, _vectors_to_lon_lat(rings[vertex_mask]))

    return cells.withColumn("geom", array(array(compute_ring(*CELL_COORD_COLUMNS))))
