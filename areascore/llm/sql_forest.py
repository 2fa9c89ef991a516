"""A binary random forest classifier compiled to a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from areascore.sources.storage import scratch_folder


def fit_forest_sql(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    trees: int,
    depth: int,
) -> str:
    """Fit on numeric features and a 0/1 label; return SQL for the positive-class probability."""
    spark = train_df.sparkSession
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    classifier = RandomForestClassifier(
        labelCol=label_col, numTrees=trees, maxDepth=depth, seed=0
    )
    model_dir = scratch_folder(spark, "forest")
    classifier.fit(assembled).save(model_dir)
    node_rows = spark.read.parquet(f"{model_dir}/data").collect()
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}

    def compile_node(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)!r}D"
        threshold = node.split.leftCategoriesOrThreshold[0]
        branches = f"{compile_node(tree_id, node.leftChild)}, {compile_node(tree_id, node.rightChild)}"
        return f"if(`{feature_cols[node.split.featureIndex]}` <= {threshold!r}D, {branches})"

    return f"({' + '.join(compile_node(tree_id, 0) for tree_id in range(trees))}) / {trees}"
