"""Six-class gradient-boosted model stored as a table of trees, independent of the trainer."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    concat,
    expr,
    from_json,
    lit,
    size,
    zeroifnull,
)

from areascore.frames import create_local_df
from areascore.functions.conditions import CLASSES, likeliest, normalize_probabilities
from areascore.operators.features import FeatureSet
from areascore.session import register_module_by_value
from areascore.sources.schemas import TABLES, SchemaError
from areascore.sources.storage import materialize

register_module_by_value(__name__)

# Maximum number of tree nodes per broadcast (about 100 MB).
BROADCAST_NODES = 500_000

Node = Mapping[str, object]
# A compiled node: a leaf's six margins, or a split (feature index, lower, upper, yes node, no node).
Step = np.ndarray | tuple[int, float, float, int, int]


def build_feature_array(
    categories: Mapping[str, Sequence[str]], numeric: Iterable[str]
) -> Column:
    """Build an array column of 1-based category indices followed by the numeric features.

    Unknown categories are encoded as 0 and null numeric values as negative infinity.
    """

    def encode_category(name: str) -> Column:
        vocabulary = from_json(lit(json.dumps(categories[name])), "array<string>")
        return zeroifnull(array_position(vocabulary, col(name)))

    numeric_cols = (
        expr(f"coalesce(double({name}), double('-inf'))") for name in numeric
    )
    return array(*map(encode_category, categories), *numeric_cols).cast("array<double>")


def _leaf_margins(tree: Sequence[Step], columns: np.ndarray) -> np.ndarray:
    """Return one tree's margins for each row; ``columns`` has shape (n_features, n_rows)."""
    leaf_indices = np.empty(columns.shape[1], np.intp)
    leaves = []
    stack = [(0, np.arange(len(leaf_indices)))]
    while stack:
        node, rows = stack.pop()
        if isinstance(tree[node], np.ndarray):
            leaf_indices[rows] = len(leaves)
            leaves.append(tree[node])
        elif len(rows):
            feature_idx, lower, upper, yes_node, no_node = tree[node]
            values = columns[feature_idx].take(rows)
            yes_mask = (values >= lower) & (values <= upper)
            stack += [
                (yes_node, rows.compress(yes_mask)),
                (no_node, rows.compress(~yes_mask)),
            ]
    return np.reshape(leaves, (-1, len(CLASSES))).take(leaf_indices, axis=0)


def to_feature_matrix(inputs: pa.Array) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix of shape (n_features, n_rows)."""
    return np.ascontiguousarray(inputs.flatten().to_numpy().reshape(len(inputs), -1).T)


def _base_margins(columns: np.ndarray) -> np.ndarray:
    return columns[-len(CLASSES) :].T.copy()


def log_loss(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the per-row log loss, shifting the margins to avoid overflow."""
    shifted = margins - margins.max(axis=1, keepdims=True)
    return np.log(np.exp(shifted).sum(axis=1)) - shifted[np.arange(len(labels)), labels]


def find_best_round(losses: Sequence[float], patience: int) -> int:
    """Return the best round (1-based), stopping after ``patience`` rounds without improvement."""
    best_idx = 0
    for round_idx, loss in enumerate(losses):
        if round_idx - best_idx > patience:
            break
        if loss < losses[best_idx]:
            best_idx = round_idx
    return best_idx + 1


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble in boosting order. A class's margin is the sum of its leaf values across trees.

    A row follows a node's ``yes_node`` if its numeric value is null or at most the ``border``
    threshold, or if its categorical value equals ``category``. If the input has ``_margins`` from
    earlier trees, they are used as the base margins.
    """

    trees: Sequence[Sequence[Node]]

    def __len__(self) -> int:
        return len(self.trees)

    def as_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, enumerate(self.trees), TABLES["model_trees"])

    @cached_property
    def features(self) -> FeatureSet:
        return FeatureSet(list(self._tested("category")), list(self._tested("border")))

    def with_margins(self, rows: DataFrame) -> DataFrame:
        """Set ``_margins`` to the six class margins after applying all trees."""
        inputs, broadcast_trees = self.compile(rows)

        @arrow_udf("array<double>")
        def compute_margins(batch: pa.Array) -> pa.Array:
            columns = to_feature_matrix(batch)
            total = _base_margins(columns)
            for tree in broadcast_trees.value:
                total += _leaf_margins(tree, columns)
            return pa.ListArray.from_arrays(
                np.arange(len(total) + 1) * len(CLASSES), total.ravel()
            )

        return rows.withColumn("_margins", compute_margins(inputs))

    def predict(self, rows: DataFrame) -> DataFrame:
        odds = [
            f"exp(_margins[{code}] - array_max(_margins)) AS _odds_{code}"
            for code in CLASSES
        ]
        return (
            self.with_margins(rows)
            .selectExpr("*", *odds)
            .select(
                *rows.drop("_margins").columns,
                normalize_probabilities([f"_odds_{code}" for code in CLASSES]).alias(
                    "probs"
                ),
                likeliest("_margins").alias("predicted"),
            )
        )

    def loss_curve(self, rows: DataFrame) -> list[float]:
        """Compute the class-balanced log loss after each tree in a single scan of labelled rows."""
        inputs, broadcast_trees = self.compile(rows)

        def sum_class_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            losses = np.zeros((len(broadcast_trees.value), len(CLASSES)))
            counts = np.zeros(len(CLASSES), np.int64)
            for batch in batches:
                columns = to_feature_matrix(batch["inputs"])
                labels = batch["label"].to_numpy()
                counts += np.bincount(labels, minlength=len(CLASSES))
                margins = _base_margins(columns)
                for tree_idx, tree in enumerate(broadcast_trees.value):
                    margins += _leaf_margins(tree, columns)
                    losses[tree_idx] += np.bincount(
                        labels, log_loss(margins, labels), len(CLASSES)
                    )
            tree_indices, labels = np.nonzero(np.broadcast_to(counts, losses.shape))
            partial_sums = [
                tree_indices,
                labels,
                losses[tree_indices, labels],
                counts[labels],
            ]
            yield pa.record_batch(partial_sums, ["tree", "label", "loss", "n"])

        class_loss_df = (
            rows.select(inputs.alias("inputs"), "label")
            .mapInArrow(sum_class_losses, "tree long, label long, loss double, n long")
            .groupBy("tree", "label")
            # Decimal sums are exact, so a no-op tree gets the same loss as the previous one.
            .agg(expr("double(sum(cast(loss AS decimal(38, 18)))) / sum(n) AS mean"))
        )
        means_by_tree = [[] for _ in self.trees]
        for tree_idx, _, mean in sorted(class_loss_df.collect()):
            means_by_tree[tree_idx].append(mean)
        return [
            sum(class_means) / len(class_means)
            for class_means in means_by_tree
            if class_means
        ]

    def _tested(self, kind: str) -> dict[str, list]:
        """Map each feature to the sorted thresholds or categories used in its splits."""
        split_values = {}
        for node in (
            node for tree in self.trees for node in tree if node.get(kind) is not None
        ):
            split_values.setdefault(node["feature"], set()).add(node[kind])
        return {name: sorted(split_values[name]) for name in sorted(split_values)}

    def compile(self, rows: DataFrame) -> tuple[Column, Broadcast]:
        """Return an array of ``features`` and base margins, and broadcast trees that index into it.

        Categories are encoded in Spark to avoid serializing strings to the Python workers.
        """
        if missing := sorted(set(self.features.names) - set(rows.columns)):
            raise SchemaError(
                f"the model needs features that are absent: {', '.join(missing)}"
            )
        base_sql = (
            "_margins"
            if "_margins" in rows.columns
            else f"array_repeat(0D, {len(CLASSES)})"
        )
        inputs, broadcast_trees = self._compiled
        return concat(inputs, expr(base_sql)), broadcast_trees

    @cached_property
    def _compiled(self) -> tuple[Column, Broadcast]:
        categories = self._tested("category")
        numeric = list(self._tested("border"))
        categorical = list(categories)

        def compile_node(node: Node) -> Step:
            if node.get("leaf") is not None:
                return np.array(node["leaf"], float)
            name = node["feature"]
            children = (node["yes_node"], node["no_node"])
            if node.get("border") is not None:
                return (
                    len(categorical) + numeric.index(name),
                    -np.inf,
                    node["border"],
                    *children,
                )
            category_idx = categories[name].index(node["category"]) + 1
            return (categorical.index(name), category_idx, category_idx, *children)

        compiled_trees = [[compile_node(node) for node in tree] for tree in self.trees]
        sc = SparkSession.active().sparkContext
        return build_feature_array(categories, numeric), sc.broadcast(compiled_trees)


class TreeTable:
    """A model of any size, backed by a (tree_id, nodes) DataFrame.

    Models too large to broadcast are applied in chunks, materializing the margins between chunks.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        self._runs = [[]]
        node_count = 0
        for tree_id, tree_size in sorted(
            table.select("tree_id", size("nodes")).collect()
        ):
            if node_count and node_count + tree_size > BROADCAST_NODES:
                self._runs.append([])
                node_count = 0
            self._runs[-1].append(tree_id)
            node_count += tree_size

        @lru_cache(maxsize=1)
        def load_chunk(chunk_idx: int) -> BoostedTrees:
            tree_ids = self._runs[chunk_idx]
            in_chunk = col("tree_id").between(
                min(tree_ids, default=0), max(tree_ids, default=0)
            )
            trees = (
                table.where(in_chunk)
                .select("tree_id", "nodes")
                .toArrow()
                .sort_by("tree_id")
            )
            return BoostedTrees(trees["nodes"].to_pylist())

        self._load = load_chunk

    def as_table(self, spark: SparkSession) -> DataFrame:
        return self._table

    def runs(self) -> Iterator[BoostedTrees]:
        """Lazily load the model in chunks of at most BROADCAST_NODES nodes."""
        return map(self._load, range(len(self._runs)))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probs`` and ``predicted``; raise ``SchemaError`` if a split feature is missing."""
        for trees, input_df in self._in_runs(rows):
            predictions = trees.predict(input_df)
        return predictions

    def loss_curve(self, rows: DataFrame) -> list[float]:
        """Compute the class-balanced log loss on labelled rows after each tree."""
        return [
            loss for trees, df in self._in_runs(rows) for loss in trees.loss_curve(df)
        ]

    def _in_runs(self, rows: DataFrame) -> Iterator[tuple[BoostedTrees, DataFrame]]:
        for chunk_idx in range(len(self._runs)):
            if chunk_idx:
                rows = materialize(
                    self._load(chunk_idx - 1).with_margins(rows), "margins"
                )
            yield self._load(chunk_idx), rows
