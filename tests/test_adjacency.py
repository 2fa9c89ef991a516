from __future__ import annotations

import random
from itertools import pairwise

import pytest

from areascore.frames import create_local_df
from areascore.operators import adjacency

EDGES_SCHEMA = "cell string, neighbour string"


def test_connected_components_merge_long_chains_and_hubs_across_tasks(
    spark, monkeypatch, large_layers
):
    monkeypatch.setattr(adjacency, "LINKS_PER_TASK", 120)
    sorted_cells = [f"a{n:04}" for n in range(500)]
    shuffled_cells = random.Random(2).sample([f"b{n}" for n in range(300)], 300)
    hub_edges = [("c9", f"c{n}") for n in range(10, 410)]
    edges = [
        *pairwise(sorted_cells),
        *pairwise(shuffled_cells),
        *hub_edges,
        ("é", "z"),
        ("z", "é"),
    ]

    components = adjacency.find_connected_components(
        create_local_df(spark, edges, EDGES_SCHEMA)
    ).collect()

    min_cell_by_prefix = {"a": "a0000", "b": "b0", "c": "c10", "é": "z", "z": "z"}
    cells = {cell for edge in edges for cell in edge}
    assert sorted(components) == sorted(
        (cell, min_cell_by_prefix[cell[0]]) for cell in cells
    )


def test_empty_graph_has_no_connected_components(spark):
    assert (
        adjacency.find_connected_components(
            create_local_df(spark, [], EDGES_SCHEMA)
        ).count()
        == 0
    )


def test_imputation_propagates_from_both_ends_and_skips_unreachable_cells(spark):
    edges = [*pairwise("abcdefg"), ("x", "y")]
    edges_df = create_local_df(
        spark, edges + [edge[::-1] for edge in edges], EDGES_SCHEMA
    )
    scores_df = create_local_df(
        spark, [("a", 2.0), ("g", 5.0)], "cell string, score double"
    )
    rows = adjacency.impute_from_neighbours(scores_df, edges_df).collect()
    imputed = {row.cell: (row.ring, row.score) for row in rows}
    assert imputed == {
        **{cell: (ring, 2.0) for ring, cell in enumerate("abc")},
        **{cell: (ring, 5.0) for ring, cell in enumerate("gfe")},
        "d": (3, pytest.approx(3.5)),
    }
