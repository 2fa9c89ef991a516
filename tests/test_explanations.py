"""Check Shapley values of boosted trees against an average over all feature permutations."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest

from areascore.frames import create_local_df
from areascore.models import boosted_trees
from areascore.models.boosted_trees import BoostedTrees, TreeTable
from areascore.models.explanations import explain

FEATURE_NAMES = ["roof", "age", "tax", "rooms", "unused"]
ROW_SCHEMA = "roof string, age double, tax double, rooms double, unused double"


def _random_tree(rng):
    nodes = []

    def build_subtree(depth):
        node_id = len(nodes)
        feature = rng.choice(FEATURE_NAMES[:-1])
        nodes.append({"leaf": [rng.gauss() for _ in range(6)]})
        if depth and rng.random() < 0.85:
            is_categorical = feature == "roof"
            split = (
                {"category": rng.choice("ab")}
                if is_categorical
                else {"border": rng.random()}
            )
            children = {
                "yes_node": build_subtree(depth - 1),
                "no_node": build_subtree(depth - 1),
            }
            nodes[node_id] = {"feature": feature, **split, **children}
        return node_id

    build_subtree(5)
    return nodes


def _next_node(node, row):
    value = row[node["feature"]]
    matches_split = (
        value == node["category"]
        if "category" in node
        else (value or 0) <= node["border"]
    )
    return node["yes_node" if matches_split else "no_node"]


def _conditional_expectation(tree, node_id, row, coalition, background):
    node = tree[node_id]
    if "leaf" in node:
        return node["leaf"][row.predicted]
    total = 0
    for child in (node["yes_node"], node["no_node"]):
        child_background = [
            sample for sample in background if _next_node(node, sample) == child
        ]
        weight = len(child_background) / len(background) if background else 0.5
        weight = (
            child == _next_node(node, row) if node["feature"] in coalition else weight
        )
        total += weight and weight * _conditional_expectation(
            tree, child, row, coalition, child_background
        )
    return total


@pytest.mark.parametrize("broadcast_nodes", [1000, 60])
def test_effects_are_shapley_values(spark, monkeypatch, broadcast_nodes):
    monkeypatch.setattr(boosted_trees, "BROADCAST_NODES", broadcast_nodes)
    rng = random.Random(1)
    trees = [*(_random_tree(rng) for _ in range(4)), [{"leaf": [1.0] * 6}]]
    rows = [(rng.choice("abc"), *(rng.random() for _ in range(4))) for _ in range(7)]
    df = create_local_df(spark, [*rows, ("a", None, None, 0.5, 0.5)], ROW_SCHEMA)
    model = TreeTable(BoostedTrees(trees).as_table(spark))
    background = [row.asDict() for row in df.collect()]
    for row in explain(model, df, df, FEATURE_NAMES).collect():
        feature_orders = list(permutations(FEATURE_NAMES))
        coalitions = {
            frozenset(order[:size])
            for order in feature_orders
            for size in range(len(FEATURE_NAMES) + 1)
        }
        coalition_values = {
            s: sum(
                _conditional_expectation(tree, 0, row, s, background) for tree in trees
            )
            for s in coalitions
        }
        assert row.base_margin == pytest.approx(coalition_values[frozenset()])
        assert row.margin == pytest.approx(coalition_values[frozenset(FEATURE_NAMES)])
        for name in FEATURE_NAMES:
            predecessors = [
                frozenset(order[: order.index(name)]) for order in feature_orders
            ]
            contributions = [
                coalition_values[s | {name}] - coalition_values[s] for s in predecessors
            ]
            assert row[f"{name}_effect"] == pytest.approx(
                np.mean(contributions), abs=1e-9
            )
