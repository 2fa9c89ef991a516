"""Exact point-in-polygon joins, implemented as one equi-join and one aggregation.

Uses ray casting: a point is inside a shape if an eastward ray from it crosses the shape's rings an
odd number of times. Rings are split into short chains of edges, and each chain is indexed by the
tiles from which a ray can reach it. Points are joined to the chains of their tile and crossings
are summed per point and shape. Each point is therefore tested only against the few edges at its
own latitude, regardless of the shape's size, and all of the work runs in generated code.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode_outer,
    posexplode,
    struct,
)

from areascore.frames import with_columns_no_inline, union_by_name
from areascore.functions.geometry import distance_to_edge
from areascore.functions.projections import CoordinateSystem, get_crs
from areascore.operators import joins
from areascore.operators.tiles import JOIN_KEYS, TileIndex
from areascore.sources.storage import materialize

EDGES_PER_CHAIN = 16
# Sentinel for a point that lies on an edge. It exceeds any sum of crossings, which count 1 each.
ON_BORDER = 1 << 32
# Maximum number of id digits that can be packed into a bigint along with the id's length.
ID_DIGITS = 17
# Each task holds an aggregation buffer for every pair of a point and a nearby shape.
POINTS_PER_TASK = joins.ROWS_PER_TASK

# Evaluate each edge from its lower endpoint, so two shapes that share it get the same result.
_CROSSING = f"""CASE
    WHEN (y1 > _y) != (y2 > _y) THEN
        CASE signum(if(y1 < y2,
            (y2 - y1) * (_x - x1) - (x2 - x1) * (_y - y1),
            (y1 - y2) * (_x - x2) - (x1 - x2) * (_y - y2)))
        WHEN -1 THEN 1 WHEN 0 THEN {ON_BORDER} ELSE 0 END
    WHEN y1 = _y AND (x1 = _x OR y2 = _y AND (x1 < _x) != (x2 < _x)) THEN {ON_BORDER}
    ELSE 0 END"""


def split_rings_into_chains(shapes: DataFrame) -> DataFrame:
    """Split each ring into vertex chains (``_xs``, ``_ys``), keeping the shapes' other columns."""
    attributes = [column for column in shapes.columns if column != "geom"]
    x_coords = "flatten(flatten(geom)).x"
    chain = f"slice(_ring, _start, {EDGES_PER_CHAIN + 1})"
    starts = f"sequence(1, greatest(size(_ring) - 1, 1), {EDGES_PER_CHAIN})"
    # Prevent inlining, which would repeat these passes over all vertices for every chain.
    with_extent = with_columns_no_inline(
        shapes, _extent=f"array_max({x_coords}) - array_min({x_coords})"
    )
    rings = with_extent.selectExpr(
        *attributes, "_extent", "explode(flatten(geom)) AS _ring"
    )
    return (
        with_columns_no_inline(rings, _ring_west="array_min(_ring.x)")
        .selectExpr("*", f"explode({starts}) AS _start")
        .selectExpr(
            *attributes,
            "_extent",
            "_ring_west",
            f"{chain}.x AS _xs",
            f"{chain}.y AS _ys",
        )
    )


def explode_chain_edges(rows: DataFrame) -> DataFrame:
    """Explode each chain into one row per edge (x1, y1, x2, y2)."""
    other_columns = [column for column in rows.columns if column not in ("_xs", "_ys")]
    vertices = rows.select("*", posexplode("_ys").alias("_place", "y2")).where(
        "_place > 0"
    )
    return vertices.selectExpr(
        *other_columns,
        "_xs[_place - 1] AS x1",
        "_ys[_place - 1] AS y1",
        "_xs[_place] AS x2",
        "y2",
    )


def _build_ray_index(layers: Mapping[int, DataFrame]) -> TileIndex:
    shapes = union_by_name(
        layer.selectExpr(
            f"{layer_no} AS layer_no", f"{layer.columns[0]} AS area_id", "geom"
        )
        for layer_no, layer in layers.items()
    )
    # Crossings cancel out for points west of a ring, so a chain's bounding box can end there.
    chain_bounds = split_rings_into_chains(shapes).selectExpr(
        "* EXCEPT (_ring_west)",
        "_ring_west AS _west",
        "array_min(_ys) AS _south",
        "array_max(_xs) AS _east",
        "array_max(_ys) AS _north",
    )
    return TileIndex.build(chain_bounds)


def _get_partition_count(points: DataFrame) -> int | None:
    return joins.get_partition_count(points, POINTS_PER_TASK)


def _layer_area_id(layer_no: int) -> str:
    return f"if(layer_no = {layer_no}, area_id, NULL)"


def _min_digit_string(text: str) -> str:
    """Return SQL for the ``min`` of digit strings, using an order-preserving integer encoding.

    Spark needs a sort aggregate for strings, but can use a hash aggregate for integers.
    """
    radix = ID_DIGITS + 1
    encoded = f"min(bigint(rpad({text}, {ID_DIGITS}, '0')) * {radix} + length({text}))"
    return f"left(lpad(string({encoded} DIV {radix}), {ID_DIGITS}, '0'), int({encoded} % {radix}))"


@dataclass(frozen=True)
class ShapeIndex:
    """Spatial index for matching polygon layers against points in ``lon`` and ``lat``.

    All layers in one coordinate system share a single join, for which the points are projected.
    The ``density`` argument is any cheaper-to-scan DataFrame with a similar number and distribution
    of points; it is used only to size partitions and detect skewed tiles.
    """

    layers: Sequence[DataFrame]
    tiles: Mapping[CoordinateSystem, TileIndex]

    @classmethod
    def build(cls, *layers: DataFrame) -> ShapeIndex:
        """Index layers that each have a unique string id first, a ``geom`` and any attributes."""
        layers_by_crs = defaultdict(dict)
        for layer_no, layer in enumerate(layers):
            layers_by_crs[get_crs(layer)][layer_no] = layer
        return cls(
            layers,
            {crs: _build_ray_index(group) for crs, group in layers_by_crs.items()},
        )

    def stored(self) -> ShapeIndex:
        """Return a copy of the index with its tiles materialized, for reuse across batches."""
        tiles = {
            crs: replace(index, rows=materialize(index.rows, "tiles"))
            for crs, index in self.tiles.items()
        }
        return replace(self, tiles=tiles)

    def matches(
        self, points: DataFrame, *, borders: bool, density: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per point and containing shape, with ``layer_no`` and ``area_id``.

        The coordinates are dropped. The other columns of ``points`` must uniquely identify a row,
        and should be few. ``borders`` controls whether a point on a boundary matches.
        """
        density = points if density is None else density
        return self._matches(points, borders, density, _get_partition_count(density))

    def _matches(
        self, points: DataFrame, borders: bool, density: DataFrame, tasks: int | None
    ) -> DataFrame:
        is_inside = f"if(_crossings >= {ON_BORDER}, {borders}, _crossings % 2 = 1)"
        partitioned = joins.repartition_by_keys(
            points, tasks, *points.drop("lon", "lat").columns
        )
        crs_matches = []
        for crs, tiles in self.tiles.items():
            projected, projected_density = (
                crs.with_xy(rows, "_x", "_y").drop("lon", "lat")
                for rows in (partitioned if tiles.is_small else points, density)
            )
            candidates = tiles.join(projected, projected_density, tasks)
            # Include the join keys in the grouping to reuse a shuffle join's partitioning.
            crossings = (
                explode_chain_edges(candidates)
                .where("(y1 - _y) * (y2 - _y) <= 0")
                .groupBy(*candidates.drop("_x", "_y", "_xs", "_ys").columns)
                .agg(F.expr(f"sum({_CROSSING}) AS _crossings"))
            )
            crs_matches.append(
                crossings.where(is_inside).drop(*JOIN_KEYS, "_crossings")
            )
        return union_by_name(crs_matches)

    def smallest_ids(
        self, records: DataFrame, key: str, density: DataFrame | None = None
    ) -> DataFrame:
        """Return the key of each matched record, with the smallest covering shape id per layer."""
        density = records.select("lon", "lat") if density is None else density
        return self._smallest_ids(records, key, density, _get_partition_count(density))

    def _smallest_ids(
        self, records: DataFrame, key: str, density: DataFrame, tasks: int | None
    ) -> DataFrame:
        ids = map(_layer_area_id, range(len(self.layers)))
        min_exprs = [
            _min_digit_string(expr) if self._digit_ids else f"min({expr})"
            for expr in ids
        ]
        matches = self._matches(records.select(key, "lon", "lat"), True, density, tasks)
        return self._per_record(
            joins.repartition_by_keys(matches, tasks, key), key, min_exprs
        )

    def attach_first(
        self, records: DataFrame, key: str, density: DataFrame | None = None
    ) -> DataFrame:
        """Add the columns of each layer's covering shape with the smallest id, or nulls if none.

        ``key`` identifies a record. No record is dropped or duplicated, and only its key and point
        go through the spatial join. Records from ``deduplicate_by_key`` are not shuffled again.
        """
        density = records.select("lon", "lat") if density is None else density
        tasks = _get_partition_count(density)
        ids = self._smallest_ids(records, key, density, tasks)
        areas = self.with_attributes(ids, *self.layers, tasks=tasks)
        records, areas = (
            joins.repartition_by_keys(rows, tasks, key) for rows in (records, areas)
        )
        return joins.merge_join(records, areas, key, "left")

    def attach_all(
        self, records: DataFrame, key: str, density: DataFrame | None = None
    ) -> DataFrame:
        """Add an array of all covering shape ids per layer, named after the layer's id column."""
        list_exprs = [
            f"collect_list({_layer_area_id(i)})" for i in range(len(self.layers))
        ]
        points = records.select(key, "lon", "lat")
        density = points if density is None else density
        tasks = _get_partition_count(density)
        matches = self._matches(points, True, density, tasks)
        records, matches = (
            joins.repartition_by_keys(rows, tasks, key) for rows in (records, matches)
        )
        covering_ids = self._per_record(matches, key, list_exprs)
        ids_or_empty = {
            name: coalesce(name, array()) for name in covering_ids.drop(key).columns
        }
        return joins.merge_join(records, covering_ids, key, "left").withColumns(
            ids_or_empty
        )

    def one_row_per_shape(
        self, attached: DataFrame, key: str, layer: DataFrame, tasks: int | None = None
    ) -> DataFrame:
        """Explode one layer's ids from ``attach_all`` and left join that layer's attributes."""
        id_column = layer.columns[0]
        ids = attached.select(key, explode_outer(id_column).alias(id_column))
        return self.with_attributes(ids, layer, tasks=tasks)

    def with_attributes(
        self, ids: DataFrame, *layers: DataFrame, tasks: int | None = None
    ) -> DataFrame:
        """Look up the attributes of the given layers by their id columns.

        Layers too large to broadcast are joined to the distinct id combinations, so the input goes
        through one salted shuffle (into ``tasks`` partitions, if given) instead of one per layer.
        """
        lookups = [layer.drop("geom") for layer in layers if len(layer.columns) > 2]
        columns = [name for layer in layers for name in layer.columns if name != "geom"]
        keys = [lookup.columns[0] for lookup in lookups]

        def join_lookups(rows: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
            for key, table in zip(keys, tables, strict=True):
                rows = rows.join(table, key, "left")
            return rows

        # The box count is an upper bound on the shape count, so a small index needs no count().
        is_small_index = (
            sum(tiles.boxes for tiles in self.tiles.values()) <= joins.BROADCAST_ROWS
        )
        if is_small_index or all(
            lookup.count() <= joins.BROADCAST_ROWS for lookup in lookups
        ):
            joined = join_lookups(ids, map(broadcast, lookups))
        else:
            stored = materialize(
                ids.withColumn("_areas", struct(*keys)).drop(*keys), "area-ids"
            )
            areas = join_lookups(
                stored.select("_areas").distinct().select("*", "_areas.*"), lookups
            )
            hot_keys = joins.find_hot_keys(stored, "_areas", tasks)
            joined = joins.salted_join(stored, areas, "_areas", hot_keys, tasks=tasks)
        return joined.select(*ids.drop(*columns).columns, *columns)

    @cached_property
    def _digit_ids(self) -> bool:
        """Whether all ids are short digit strings, such as census and postal area ids."""
        ids = union_by_name(layer.select(layer[0].alias("id")) for layer in self.layers)
        unencodable_ids = ids.where(~col("id").rlike(rf"\A[0-9]{{0,{ID_DIGITS}}}\z"))
        return ids.dtypes == [("id", "string")] and unencodable_ids.count() == 0

    def _per_record(
        self, found: DataFrame, key: str, agg_exprs: Sequence[str]
    ) -> DataFrame:
        layer_aggs = (
            F.expr(expr).alias(layer.columns[0])
            for expr, layer in zip(agg_exprs, self.layers, strict=True)
        )
        return found.groupBy(key).agg(*layer_aggs)


def join_within(
    points: DataFrame, layer: DataFrame, density: DataFrame | None = None
) -> DataFrame:
    """Replace each point's coordinates with the id of every shape that strictly contains it."""
    matches = ShapeIndex.build(layer).matches(points, borders=False, density=density)
    return matches.drop("layer_no").withColumnRenamed("area_id", layer.columns[0])


def join_nearest(
    points: DataFrame, layer: DataFrame, max_distance: float, tolerance: float = 1e-12
) -> DataFrame:
    """Inner join distinct points to the shape with the nearest edge within ``max_distance``.

    Adds the shape's id and the planar ``distance``, in the layer's units. Distances within
    ``tolerance`` of the minimum count as ties, which are broken by the smallest id.
    """
    id_column = layer.columns[0]
    margin = f"{max_distance + tolerance!r}D"
    buffered_chains = split_rings_into_chains(
        layer.select(id_column, "geom")
    ).selectExpr(
        id_column,
        "_xs",
        "_ys",
        f"_extent + 2 * {margin} AS _extent",
        f"array_min(_xs) - {margin} AS _west",
        f"array_min(_ys) - {margin} AS _south",
        f"array_max(_xs) + {margin} AS _east",
        f"array_max(_ys) + {margin} AS _north",
    )
    projected = get_crs(layer).with_xy(points, "_x", "_y")
    candidates = (
        explode_chain_edges(TileIndex.build(buffered_chains).join(projected, projected))
        .groupBy(*points.columns, id_column)
        .agg(F.min(distance_to_edge("_x", "_y")).alias("distance"))
        .where(col("distance") <= max_distance)
    )
    min_distance = F.min("distance").over(Window.partitionBy(*points.columns))
    return (
        candidates.withColumn("_shortest", min_distance)
        .where(col("distance") <= col("_shortest") + tolerance)
        .groupBy(*points.columns)
        .agg(F.min(struct(id_column, "distance")).alias("_nearest"))
        .select(*points.columns, "_nearest.*")
    )
