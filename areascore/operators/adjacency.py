"""Grid cell adjacency, connected components and neighbour-based imputation."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, xxhash64

from areascore.frames import union_by_name
from areascore.operators.joins import salted_repartition
from areascore.operators.spatial import explode_chain_edges, split_rings_into_chains
from areascore.session import register_module_by_value
from areascore.sources.storage import (
    materialize,
    materialize_and_count,
    scratch_folder,
    write_and_count,
)

register_module_by_value(__name__)

LINKS_PER_TASK = 250_000
RINGS_PER_PRUNING = 4


def build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Return (cell, neighbour) pairs, in both directions, for distinct cells that share an edge.

    The layer's first column is the cell ID. A grid edge has at most one cell on each side, so the
    self-join produces no more rows than there are edges.
    """
    start = "struct(x1 AS x, y1 AS y)"
    end = "struct(x2 AS x, y2 AS y)"
    cell_edges = (
        explode_chain_edges(
            split_rings_into_chains(
                cells.select(col(cells.columns[0]).alias("cell"), "geom")
            )
        )
        .where("x1 != x2 OR y1 != y2")
        .selectExpr(
            "cell", f"least({start}, {end}) AS low", f"greatest({start}, {end}) AS high"
        )
    )
    neighbour_edges = cell_edges.withColumnRenamed("cell", "neighbour").hint("merge")
    pairs = cell_edges.join(neighbour_edges, ["low", "high"]).where("cell != neighbour")
    return pairs.select("cell", "neighbour").distinct()


def _find_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each cell with the minimum cell ID of its connected component within the partition."""
    pdfs = list(batches)
    if not pdfs:
        return
    edges = pd.concat(pdfs)
    cell_indices, cells = pd.factorize(
        pd.concat([edges["cell"], edges["neighbour"]]), sort=True
    )
    src, dst = np.split(cell_indices, 2)
    root = np.arange(len(cells))
    while (root[src] != root[dst]).any():
        min_root, max_root = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, max_root, min_root)
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"cell": cells, "region_id": cells[root]})


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``cell`` in the graph a ``region_id``: the minimum cell ID in its component.

    Each partition computes its local components. Cells that span partitions connect those
    components, forming a contracted graph for the next iteration. Edges are partitioned by their
    lower endpoint hash, so whole neighbourhoods contract and even a long path shrinks by a constant
    factor per iteration. High-degree cells are salted across partitions. Partitions hold at most
    about LINKS_PER_TASK edges, and iteration ends once the graph fits in a single partition.
    """
    levels = []
    schema = edges.selectExpr("cell", "cell AS region_id").schema
    edges, edge_count = materialize_and_count(edges, "links")
    while not levels or edge_count:
        n_partitions = max(math.ceil(edge_count / LINKS_PER_TASK), 1)
        keys = (
            xxhash64(lit(len(levels)), endpoint) for endpoint in ("cell", "neighbour")
        )
        salted = salted_repartition(
            edges.withColumn("_owner", least(*keys)), "_owner", n_partitions
        )
        local_regions = materialize(
            salted.mapInPandas(_find_local_components, schema), "regions"
        )
        if n_partitions == 1:
            levels.append(local_regions)
            break
        min_regions = local_regions.groupBy("cell").agg(
            F.min("region_id").alias("region_id")
        )
        levels.append(min_regions)
        edges, edge_count = materialize_and_count(
            local_regions.withColumnRenamed("region_id", "neighbour")
            .join(min_regions, "cell")
            .selectExpr("region_id AS cell", "neighbour")
            .where("cell != neighbour")
            .distinct(),
            "links",
        )
    regions = levels.pop()
    for level in reversed(levels):
        region_mapping = regions.selectExpr(
            "cell AS region_id", "region_id AS merged_into"
        )
        regions = level.join(region_mapping, "region_id", "left").selectExpr(
            "cell", "coalesce(merged_into, region_id) AS region_id"
        )
        regions = materialize(regions, "regions")
    return regions


def impute_from_neighbours(scores: DataFrame, edges: DataFrame) -> DataFrame:
    """Impute missing scores breadth-first, averaging each cell's neighbours in the previous ring.

    Returns ``cell``, ``score`` and ``ring`` (BFS depth, 0 for the input cells) for every reachable
    cell. Only edges into unscored cells are traversed, and edges into already imputed cells are
    pruned every RINGS_PER_PRUNING rings.
    """
    spark = scores.sparkSession
    gap_edges, edge_count = materialize_and_count(
        edges.join(scores, "cell", "left_anti"), "gaps"
    )
    folder = scratch_folder(spark, "rings")
    observed = scores.selectExpr("cell", "score", "0 AS ring")
    frontier, recent_rings, ring = observed, [], 0
    while edge_count:
        ring += 1
        joined = gap_edges.join(
            frontier.selectExpr("cell AS neighbour", "score"), "neighbour"
        )
        imputed = joined.groupBy("cell").agg(
            expr("avg(score) AS score"), expr(f"{ring} ring")
        )
        if recent_rings:
            imputed = imputed.join(union_by_name(recent_rings), "cell", "left_anti")
        frontier, imputed_count = write_and_count(imputed, f"{folder}/{ring}")
        if not imputed_count:
            break
        recent_rings.append(frontier)
        if len(recent_rings) == RINGS_PER_PRUNING:
            pruned = gap_edges.join(union_by_name(recent_rings), "cell", "left_anti")
            recent_rings = []
            gap_edges, edge_count = materialize_and_count(pruned, "gaps")
    if not ring:
        return observed
    return observed.unionByName(
        spark.read.schema(observed.schema).parquet(f"{folder}/*")
    )
