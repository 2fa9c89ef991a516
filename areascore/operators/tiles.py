"""Point-in-bounding-box spatial join, implemented as an equi-join on tile ID."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from areascore.operators.joins import SLICE, find_hot_keys, salted_join

TILE = "_tile"
JOIN_KEYS = (TILE, SLICE)
BOX = ("_west", "_south", "_east", "_north")

# Broadcast threshold. A box intersects at most nine tiles on average (usually four), and each
# row is under 400 bytes.
BROADCAST_BOXES = 50_000
# Shapes this many times narrower than a tile are assigned to a finer grid, unless there are too
# few of them to overload a tile.
FINER_GRID_RATIO = 16
CROWDED_TILE_BOXES = 500

_SIZE_CLASS = "coalesce(floor(log2(_extent)), -1074)"


@dataclass(frozen=True)
class Grid:
    """Tile dimensions for shapes at or above a given size class."""

    size_class: int
    width: float
    height: float


@dataclass(frozen=True)
class TileIndex:
    """Spatial index that replicates each row to every tile its bounding box intersects."""

    rows: DataFrame
    grids: tuple[Grid, ...]
    boxes: int

    @classmethod
    def build(cls, boxes: DataFrame) -> TileIndex:
        """Build an index from rows with the BOX columns and ``_extent`` (the full shape width)."""
        size_classes = boxes.groupBy(expr(f"{_SIZE_CLASS} AS size_class")).agg(
            expr("count(*) AS boxes"),
            expr("sum(pow(_east - _west, 2)) AS squared_width"),
            expr("sum(pow(_north - _south, 2)) AS squared_height"),
        )
        # Safe to collect: one row per power of two in the range of shape widths.
        size_stats = sorted(size_classes.collect(), reverse=True)
        grids = _plan_grids(size_stats)

        payload_cols = boxes.drop(*BOX, "_extent").columns
        when_clauses = " ".join(
            f"WHEN {_SIZE_CLASS} >= {grid.size_class} THEN struct({', '.join(BOX)}, "
            f"{grid_id}L AS _grid, {grid.width!r}D AS _width, {grid.height!r}D AS _height)"
            for grid_id, grid in enumerate(grids)
        )
        column_range = "sequence(floor(_west / _width), floor(_east / _width))"
        row_range = "sequence(floor(_south / _height), floor(_north / _height))"
        tiled = (
            boxes.selectExpr(*payload_cols, f"inline(array(CASE {when_clauses} END))")
            .selectExpr("*", f"explode({column_range}) AS _column")
            .selectExpr("*", f"explode({row_range}) AS _row")
            .selectExpr(
                *payload_cols, *BOX, f"{_tile_id('_grid', '_column', '_row')} AS {TILE}"
            )
        )
        return cls(tiled, tuple(grids), sum(row.boxes for row in size_stats))

    @property
    def is_small(self) -> bool:
        return self.boxes <= BROADCAST_BOXES

    def join(
        self, points: DataFrame, density: DataFrame, tasks: int | None = None
    ) -> DataFrame:
        """Join each point (``_x``, ``_y``) exactly once to every row whose box contains it.

        A small index is broadcast. A large index uses a shuffle join, with ``tasks`` partitions if
        given: hot tiles are detected from the points in ``density`` and salted, and the result
        retains the JOIN_KEYS columns.
        """
        tiled_points = self._with_tiles(points)
        if self.is_small:
            candidates = tiled_points.join(broadcast(self.rows), TILE).drop(TILE)
        else:
            hot_keys = find_hot_keys(self._with_tiles(density), TILE, tasks)
            candidates = salted_join(
                tiled_points, self.rows, TILE, hot_keys, tasks=tasks
            )
        within_bbox = "_y >= _south AND _y <= _north AND _x >= _west AND _x <= _east"
        return candidates.where(within_bbox).drop(*BOX)

    def _with_tiles(self, points: DataFrame) -> DataFrame:
        tile_exprs = ", ".join(
            _tile_id(
                f"{grid_id}L",
                f"floor(_x / {grid.width!r}D)",
                f"floor(_y / {grid.height!r}D)",
            )
            for grid_id, grid in enumerate(self.grids)
        )
        return points.selectExpr("*", f"explode(array({tile_exprs})) AS {TILE}")


def _tile_id(grid: str, column: str, row: str) -> str:
    """Return SQL for a bigint tile ID. Distant tiles may collide; the box filter handles this."""
    mask = (1 << 28) - 1
    return (
        f"shiftleft({grid}, 56) | shiftleft({column} & {mask}, 28) | ({row} & {mask})"
    )


def _plan_grids(size_stats: Sequence[Row]) -> list[Grid]:
    """Choose grids for size classes sorted in descending order. Similar sizes share one grid.

    Tile dimensions are the root-mean-square width and height of the boxes. By the Cauchy-Schwarz
    inequality, a box then intersects at most nine tiles on average, for any size distribution.
    """
    if not size_stats:
        return [Grid(0, 1.0, 1.0)]
    box_count = sum(row.boxes for row in size_stats)
    width = math.sqrt(sum(row.squared_width for row in size_stats) / box_count) or 1.0
    height = math.sqrt(sum(row.squared_height for row in size_stats) / box_count) or 1.0
    finer_stats = [
        row for row in size_stats[1:] if 2.0**row.size_class * FINER_GRID_RATIO < width
    ]
    if sum(row.boxes for row in finer_stats) > CROWDED_TILE_BOXES:
        return _plan_grids(size_stats[: -len(finer_stats)]) + _plan_grids(finer_stats)
    return [Grid(size_stats[-1].size_class, width, height)]
