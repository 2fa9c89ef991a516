"""Test the spatial join against an exact point-in-polygon reference implementation."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from areascore.frames import create_local_df
from areascore.functions.projections import set_crs
from areascore.operators import joins
from areascore.operators.spatial import ShapeIndex, split_rings_into_chains
from areascore.sources.schemas import GEOMETRY
from tests.support import box, ring, star

LAYER_SCHEMA = f"area string, geom {GEOMETRY}"
POINTS_SCHEMA = "id bigint, lon double, lat double"


def _classify_point(shape, x, y) -> str:
    """Classify a point as 'border', 'inside' or 'outside' using exact rational arithmetic."""
    crossings = 0
    for a, b in (
        edge for polygon in shape for vertices in polygon for edge in pairwise(vertices)
    ):
        if not min(a["y"], b["y"]) <= y <= max(a["y"], b["y"]):
            continue
        ax, ay, bx, by, px, py = map(Fraction, (a["x"], a["y"], b["x"], b["y"], x, y))
        if (bx - ax) * (py - ay) == (by - ay) * (px - ax) and min(ax, bx) <= px <= max(
            ax, bx
        ):
            return "border"
        if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
            crossings += 1
    return "inside" if crossings % 2 else "outside"


def _assert_index_matches_reference(spark, shapes, points) -> ShapeIndex:
    index = ShapeIndex.build(create_local_df(spark, shapes.items(), LAYER_SCHEMA))
    points_df = create_local_df(
        spark, ((n, *point) for n, point in enumerate(points)), POINTS_SCHEMA
    )
    locations = {
        (n, area): _classify_point(shapes[area], *p)
        for n, p in enumerate(points)
        for area in shapes
    }
    for include_borders, accepted in (
        (True, ("inside", "border")),
        (False, ("inside",)),
    ):
        matches = (
            index.matches(points_df, borders=include_borders)
            .select("id", "area_id")
            .collect()
        )
        assert sorted(matches) == sorted(
            pair for pair, location in locations.items() if location in accepted
        )
    return index


_vertex_lists = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=3, max_size=40
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_vertex_lists, min_size=3, max_size=8))
def test_index_matches_reference_for_random_lattice_rings(spark, rings):
    shapes = {f"shape {n}": [[ring(*vertices)]] for n, vertices in enumerate(rings)}
    _assert_index_matches_reference(
        spark, shapes, [(x / 2, y / 2) for x in range(-9, 10) for y in range(-9, 10)]
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_index_matches_reference_for_complex_multipolygon_with_hole(
    spark, request, shuffled
):
    if shuffled:
        request.getfixturevalue("large_layers")
    rng = np.random.default_rng(5)
    exterior = star(0, 0, rng.uniform(3, 4, 1500))
    hole = star(0, 0, rng.uniform(1, 2, 200))
    shapes = {
        "land": [[exterior, hole], [star(0, 0, [0.5] * 7)]],
        "overlapping": [[box(0, 0, 5, 5)]],
    }
    vertex_points = [(v["x"], v["y"]) for v in exterior[::16] + hole[15::16]]
    _assert_index_matches_reference(
        spark,
        shapes,
        [*rng.uniform(-4.5, 4.5, (300, 2)), *vertex_points, *[(2.5, 0.1)] * 150],
    )


def test_small_and_large_shapes_use_separate_grids(spark):
    blocks = {
        f"block {x} {y}": [[box(x / 1024, y / 1024, (x + 1) / 1024, (y + 1) / 1024)]]
        for x in range(25)
        for y in range(25)
    }
    shapes = {
        "desert": [[box(-50, -50, 0, 50)]],
        "plains": [[box(0, -50, 50, 50)]],
        **blocks,
    }
    index = _assert_index_matches_reference(
        spark, shapes, [(n / 2048, n / 3072) for n in range(60)] + [(-20.0, 3.0)]
    )
    (tiles,) = index.tiles.values()
    assert len(tiles.grids) == 2
    tile_counts_df = tiles.rows.groupBy("_tile").count()
    assert tile_counts_df.agg(F.max("count")).first()[0] <= 9
    assert tiles.rows.count() <= 9 * tiles.boxes


def test_left_join_keeps_null_and_invalid_points_unmatched(spark):
    invalid_points = [
        (None, 0.5),
        (0.5, None),
        (float("nan"), 0.5),
        (1e300, 0.5),
        (0.5, float("-inf")),
    ]
    points_df = create_local_df(
        spark, ((n, *point) for n, point in enumerate(invalid_points)), POINTS_SCHEMA
    )
    for shapes in ([("a", [[box(0, 0, 1, 1)]])], []):
        joined_df = ShapeIndex.build(
            create_local_df(spark, shapes, LAYER_SCHEMA)
        ).attach_first(points_df, "id")
        assert [row.area for row in joined_df.collect()] == [None] * len(invalid_points)


def test_index_supports_layers_with_different_crs(spark):
    wgs84_df = create_local_df(spark, [("a", [[box(0, 0, 1, 1)]])], LAYER_SCHEMA)
    mercator_df = create_local_df(
        spark, [("b", [[box(1e5, 0, 3e5, 1e5)]])], f"zone string, geom {GEOMETRY}"
    )
    index = ShapeIndex.build(wgs84_df, set_crs(mercator_df, "EPSG:3857"))
    points_df = create_local_df(
        spark, [(1, 0.5, 0.5), (2, 0.95, 0.5), (3, 2.0, 0.5)], POINTS_SCHEMA
    )
    joined_rows = sorted(index.attach_first(points_df, "id").collect())
    assert [(row.area, row.zone) for row in joined_rows] == [
        ("a", None),
        ("a", "b"),
        (None, "b"),
    ]


@pytest.mark.parametrize("other_id", [None, "1a", "1\n", "1" * 18])
def test_smallest_ids_is_lexicographic_and_avoids_sort_for_short_numeric_ids(
    spark, capsys, other_id
):
    numeric_ids = [
        "",
        "0",
        "00",
        "007",
        "01",
        "1",
        "10",
        "100",
        "2",
        "9" * 16,
        "9" * 17,
    ]
    ids = sorted(numeric_ids if other_id is None else [*numeric_ids, other_id])
    nested_shapes = [(area, [[box(0, 0, n + 1, 1)]]) for n, area in enumerate(ids)]
    points_df = create_local_df(
        spark, [(n, n + 0.5, 0.5) for n in range(len(ids))], POINTS_SCHEMA
    )
    min_ids_df = ShapeIndex.build(
        create_local_df(spark, nested_shapes, LAYER_SCHEMA)
    ).smallest_ids(points_df, "id")
    min_ids_df.explain()
    assert ("SortAggregate" in capsys.readouterr().out) == (other_id is not None)
    assert sorted(min_ids_df.collect()) == list(enumerate(ids))


def test_salted_join_distributes_hot_keys(spark, large_layers):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 7, if(id % 3 = 1, NULL, id)) AS key"
    )
    lookup_df = spark.range(0, 9000, 7).selectExpr("id AS key", "id * 2 AS value")
    hot_keys_df = joins.find_hot_keys(skewed_df, "key")
    assert {row[0] for row in hot_keys_df.collect()} == {7, None}

    joined_df = joins.salted_join(skewed_df, lookup_df, "key", hot_keys_df, "left")
    assert (
        joined_df.groupBy("key", joins.SLICE).count().agg(F.max("count")).first()[0]
        < 400
    )
    expected_df = skewed_df.join(lookup_df, "key", "left")
    assert set(joined_df.drop(joins.SLICE).collect()) == set(expected_df.collect())
    assert joined_df.count() == 9000


@pytest.mark.parametrize("shuffled", [False, True])
def test_spatial_join_bounds_partition_size(spark, request, monkeypatch, shuffled):
    if shuffled:
        request.getfixturevalue("large_layers")
    monkeypatch.setattr(
        "areascore.operators.spatial.POINTS_PER_TASK", 100, raising=False
    )
    index = ShapeIndex.build(
        create_local_df(spark, [("a", [[box(0, 0, 1, 1)]])], LAYER_SCHEMA)
    )
    points_df = create_local_df(
        spark, [(n, 0.5, 0.5) for n in range(3000)], POINTS_SCHEMA
    ).dropDuplicates(["id"])
    for joined_df in (
        index.matches(points_df, borders=True),
        index.attach_all(points_df, "id"),
    ):
        assignments = joined_df.withColumn("task", spark_partition_id()).toPandas()
        assert sorted(assignments.id) == list(range(3000))
        assert assignments.task.value_counts().max() < 400


def test_shape_extent_is_not_recomputed_per_chain(spark, capsys):
    chains_df = split_rings_into_chains(
        create_local_df(spark, [("a", [[star(5, 0, [1.0] * 160)]])], LAYER_SCHEMA)
    )
    chains_df.explain()
    assert capsys.readouterr().out.count("Generate inline(") == 2
    assert chains_df.select("_extent", "_ring_west").collect() == [(2.0, 4.0)] * 10
