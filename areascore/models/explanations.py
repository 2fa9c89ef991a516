"""Exact SHAP values for boosted tree predictions.

When a feature is not in the coalition, a row follows both branches, weighted by their cover in a
background dataset (Lundberg et al., 2020). A leaf's weight in a prediction is then a product with
one factor per feature on its path. The Shapley values of such a product are polynomial integrals,
which Gauss-Legendre quadrature evaluates exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from areascore.models.boosted_trees import (
    BoostedTrees,
    Step,
    TreeTable,
    to_feature_matrix,
)
from areascore.session import register_module_by_value
from areascore.sources.storage import materialize

register_module_by_value(__name__)

# Maps each split feature on the path to a node to the fraction of background rows that satisfy its
# splits and a mask of the input rows that satisfy them.
_Path = dict[int, tuple[float, np.ndarray]]


def _split_node(split: Step, columns: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return a (child node, row mask) pair for each branch of a split."""
    feature_idx, lower, upper, yes_node, no_node = split
    yes_mask = (columns[feature_idx] >= lower) & (columns[feature_idx] <= upper)
    return [(yes_node, yes_mask), (no_node, ~yes_mask)]


def compute_node_covers(tree: Sequence[Step], columns: np.ndarray) -> np.ndarray:
    """Count the rows that reach each node."""
    covers = np.zeros(len(tree), np.int64)
    stack = [(0, np.ones(columns.shape[1], bool))]
    while stack:
        node, node_mask = stack.pop()
        covers[node] += np.count_nonzero(node_mask)
        if isinstance(tree[node], tuple):
            stack += [
                (child, node_mask & mask)
                for child, mask in _split_node(tree[node], columns)
            ]
    return covers


def _iter_leaf_paths(
    tree: Sequence[Step], covers: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, _Path]]:
    stack: list[tuple[int, _Path]] = [(0, {})]
    while stack:
        node, path = stack.pop()
        if not isinstance(tree[node], tuple):
            yield tree[node], path
            continue
        feature, children = tree[node][0], _split_node(tree[node], columns)
        fraction, mask = path.get(feature, (1.0, True))
        total_cover = sum(covers[child] for child, _ in children)
        for child, child_mask in children:
            child_fraction = covers[child] / total_cover if total_cover else 0.5
            stack.append(
                (
                    child,
                    path | {feature: (fraction * child_fraction, mask & child_mask)},
                )
            )


def _product_shapley(fractions: np.ndarray, indicators: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of products with one factor per feature.

    A factor comes from ``indicators`` if its feature is in the coalition, else from ``fractions``.
    """
    points, weights = np.polynomial.legendre.leggauss(len(fractions) // 2 + 1)
    deltas = indicators - fractions[:, None]
    factors = fractions[:, None, None] + deltas[:, :, None] * (points + 1) / 2
    leave_one_out_products = factors.prod(axis=0) / np.where(factors > 0, factors, 1)
    return deltas * (leave_one_out_products @ weights) / 2


def compute_tree_shap(
    tree: Sequence[Step], covers: np.ndarray, columns: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Compute one tree's SHAP values for each sample's class in ``classes``.

    The result has one row per feature, followed by a row of base margins.
    """
    shap_values = np.zeros((len(columns) + 1, len(classes)))
    for leaf, path in _iter_leaf_paths(tree, covers, columns):
        margins = leaf[classes]
        fractions = np.array([fraction for fraction, _ in path.values()])
        shap_values[-1] += margins * fractions.prod()
        if path:
            bitmasks = sum(mask << bit for bit, (_, mask) in enumerate(path.values()))
            patterns, pattern_indices = np.unique(bitmasks, return_inverse=True)
            values = _product_shapley(
                fractions, patterns >> np.arange(len(path))[:, None] & 1
            )
            shap_values[list(path)] += values.take(pattern_indices, axis=1) * margins
    return shap_values


def _count_covers(trees: BoostedTrees, background: DataFrame) -> list[np.ndarray]:
    inputs, bc_trees = trees.compile(background)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(sum(map(len, bc_trees.value)), np.int64)
        for columns in (to_feature_matrix(batch["inputs"]) for batch in batches):
            sums += np.concatenate(
                [compute_node_covers(tree, columns) for tree in bc_trees.value]
            )
        yield pa.record_batch({"node": np.arange(len(sums)), "rows": sums})

    counts = background.select(inputs.alias("inputs")).mapInArrow(
        count, "node long, rows long"
    )
    node_ids, row_counts = counts.groupBy("node").sum("rows").toArrow().columns
    end_offsets = np.cumsum([len(tree) for tree in trees.trees])
    return np.split(
        np.bincount(node_ids, row_counts, end_offsets[-1]), end_offsets[:-1]
    )


def _add_shap_values(
    trees: BoostedTrees,
    df: DataFrame,
    background: DataFrame,
    feature_names: Sequence[str],
) -> DataFrame:
    (inputs, bc_trees), used_names = trees.compile(df), trees.features.names
    bc_covers = df.sparkSession.sparkContext.broadcast(_count_covers(trees, background))
    output_indices = [
        *(feature_names.index(name) for name in used_names),
        len(feature_names),
    ]

    @arrow_udf("array<double>")
    def accumulate_shap(
        batch: pa.Array, predicted: pa.Array, acc: pa.Array
    ) -> pa.Array:
        columns = to_feature_matrix(batch)[: len(used_names)]
        total = to_feature_matrix(acc).copy()
        for tree, covers in zip(bc_trees.value, bc_covers.value, strict=True):
            total[output_indices] += compute_tree_shap(
                tree, covers, columns, predicted.to_numpy()
            )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(total), total.T.ravel()
        )

    return df.withColumn("_effects", accumulate_shap(inputs, "predicted", "_effects"))


def explain(
    model: TreeTable, df: DataFrame, background: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add ``predicted`` with its ``margin``, ``base_margin`` and ``<name>_effect`` SHAP values."""
    shap_df = model.predict(df).withColumn(
        "_effects", lit([0.0] * (len(feature_names) + 1))
    )
    for chunk_idx, chunk in enumerate(model.runs()):
        if chunk_idx:
            shap_df = materialize(shap_df, "effects")
        if chunk.trees:
            shap_df = _add_shap_values(chunk, shap_df, background, feature_names)
    return shap_df.selectExpr(
        *df.columns,
        "predicted",
        "aggregate(_effects, 0D, (total, effect) -> total + effect) AS margin",
        f"_effects[{len(feature_names)}] AS base_margin",
        *(
            f"_effects[{idx}] AS {name}_effect"
            for idx, name in enumerate(feature_names)
        ),
    )
