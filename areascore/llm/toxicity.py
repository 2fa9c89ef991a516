"""A classifier chain (Read et al., 2011) for categories of harmful text.

Each category has a sparse logistic regression over text features and the predicted probabilities of
the preceding categories. Training uses out-of-fold probabilities, so later classifiers learn how
reliable the earlier ones are on unseen data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    struct,
    xxhash64,
)

from areascore.llm.corpus import checkpoint, select_keyed_texts, whole_text
from areascore.llm.sparse import IncidenceMatrix, solve_conjugate_gradient
from areascore.llm.tokens import (
    RaggedArray,
    map_slices,
    mix64,
    sizes_to_offsets,
    split_terms,
)
from areascore.session import register_module_by_value

register_module_by_value(__name__)

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Minimum G statistic for a feature to be selected, corresponding to p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_rows`` labelled rows are sampled by a hash of their ids.

    All significant features in the sample are used. ``penalty`` is the L1 regularisation strength.
    """

    max_rows: int = 20_000
    folds: int = 4
    penalty: float = 0.1


def extract_text_features(texts: pa.Array) -> RaggedArray:
    """Return hashes of each term, its stems (prefixes) and the character that follows it."""
    terms = split_terms(texts)
    term_hashes = terms.hashes.values
    columns = [term_hashes, mix64(terms.points[terms.ends].astype(np.uint64))]
    for length in STEM_LENGTHS:
        ends = terms.starts + length
        stem_hashes = terms.hashes_up_to(np.minimum(ends, terms.ends))
        columns.append(np.where(ends <= terms.ends, ~stem_hashes, term_hashes))
    return RaggedArray(
        np.column_stack(columns).ravel(), terms.hashes.offsets * len(columns)
    )


def build_feature_matrix(vocabulary: np.ndarray, texts: pa.Array) -> IncidenceMatrix:
    """Build a binary matrix marking which ``vocabulary`` features occur in each text."""
    hashes = extract_text_features(texts)
    indices = RaggedArray(
        pd.Index(vocabulary).get_indexer(hashes.values.view(np.int64)), hashes.offsets
    )
    return IncidenceMatrix(
        indices.where(indices.values >= 0).distinct(), len(vocabulary)
    )


def _g_statistic(pos_freq, doc_freq, n_pos, n_docs, log):
    """Compute the G statistic of feature-category association on NumPy arrays or Spark columns."""

    def sum_xlogx(*counts):
        return sum(count * log(count + 1e-12) for count in counts)

    cells = sum_xlogx(
        pos_freq,
        doc_freq - pos_freq,
        n_pos - pos_freq,
        n_docs - n_pos - doc_freq + pos_freq,
    )
    marginals = sum_xlogx(doc_freq, n_docs - doc_freq, n_pos, n_docs - n_pos)
    return 2 * (cells - marginals + sum_xlogx(n_docs))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _newton_step(
    dense: np.ndarray,
    sparse: IncidenceMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Return the Newton update to subtract from the weights, without materialising the Hessian."""

    def matvec(vector: np.ndarray) -> np.ndarray:
        return dense @ vector[: dense.shape[1]] + sparse @ vector[dense.shape[1] :]

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.concatenate([vector @ dense, vector @ sparse])

    probs = _sigmoid(matvec(weights))
    curvature = probs * (1 - probs)
    return solve_conjugate_gradient(
        lambda vector: rmatvec(curvature * matvec(vector)) + ridge * vector,
        np.concatenate([curvature @ dense**2, curvature @ sparse]) + ridge,
        rmatvec(probs - labels) + ridge * weights,
    )


def _fit_lasso(
    dense: np.ndarray, sparse: IncidenceMatrix, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L1-regularised logistic regression by Newton steps on a reweighted ridge penalty.

    Returns weights for the columns of ``dense`` (intercept first), then those of ``sparse``.
    """
    n_features = dense.shape[1] + sparse.shape[1]
    weights = np.zeros(n_features)
    active = np.arange(n_features)
    for step in range(_NEWTON_STEPS):
        ridge = penalty / (np.abs(weights[active]) + 0.5**step)
        ridge[0] = 0.01
        update = _newton_step(dense, sparse, labels, weights[active], ridge)
        weights[active] -= update / max(np.abs(update).max() / 4, 1)
        keep_mask = (ridge < 100 * penalty) | (active == 0)
        if not keep_mask.all():
            weights[active[~keep_mask]] = 0
            dense_mask, sparse_mask = np.split(keep_mask, [dense.shape[1]])
            active = active[keep_mask]
            dense = dense[:, dense_mask]
            sparse = sparse[:, sparse_mask]
    return weights


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression classifier for one category."""

    bias: float
    cue_weights: np.ndarray
    earlier_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: IncidenceMatrix,
        prev_probs: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> CategoryClassifier:
        weights = np.zeros(features.shape[1])
        if not labels.any():
            return cls(-np.inf, weights, np.zeros(prev_probs.shape[1]))
        ones = np.ones(len(labels))
        counts = (
            labels.astype(float) @ features,
            ones @ features,
            labels.sum(),
            len(labels),
        )
        is_significant = _g_statistic(*counts, np.log) >= SIGNIFICANCE_THRESHOLD
        is_significant &= counts[0] > counts[1] * labels.mean()
        coefs = _fit_lasso(
            np.column_stack([ones, prev_probs]),
            features[:, is_significant],
            labels,
            penalty,
        )
        bias, earlier_weights, weights[is_significant] = np.split(
            coefs, [1, 1 + prev_probs.shape[1]]
        )
        return cls(bias[0], weights, earlier_weights)

    def predict(self, features: IncidenceMatrix, prev_probs: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.bias + features @ self.cue_weights + prev_probs @ self.earlier_weights
        )


def fit_category_classifiers(
    features: IncidenceMatrix, labels: np.ndarray, folds: np.ndarray, penalty: float
) -> tuple[list[CategoryClassifier], np.ndarray]:
    """Return a classifier per ``labels`` column (NaN: unlabelled) and out-of-fold probabilities."""
    classifiers, prev_probs = [], np.empty((len(features), 0))

    def fit(target: np.ndarray, mask: np.ndarray) -> CategoryClassifier:
        return CategoryClassifier.fit(
            features[mask], prev_probs[mask], target[mask] > 0, penalty
        )

    for target in labels.T:
        is_labelled = ~np.isnan(target)
        out_of_fold = np.zeros(len(target))
        classifiers.append(fit(target, is_labelled))
        for fold in np.unique(folds):
            held_out = folds == fold
            out_of_fold[held_out] = fit(target, is_labelled & ~held_out).predict(
                features[held_out], prev_probs[held_out]
            )
        prev_probs = np.column_stack([prev_probs, out_of_fold])
    return classifiers, prev_probs


def _apply_text_udf(func, result_type: str) -> Column:
    return arrow_udf(lambda texts: map_slices(func, texts), result_type)(whole_text())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct texts, with a label_<n> column for each category."""
    label_cols = [f"label_{index}" for index in range(len(categories))]
    flags = [
        (col(category).cast("double") >= 0.5).cast("int") for category in categories
    ]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    binary_labels = labels.select(col("doc_id").cast("long"), *flags).toDF(
        "doc_id", *label_cols
    )
    sampled_labels = (
        binary_labels.dropna(how="all", subset=label_cols)
        .groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = select_keyed_texts(docs).join(broadcast(sampled_labels), "doc_id")
    deduped_by_id = labelled_docs.groupBy("doc_id", *label_cols).agg(
        F.min("text").alias("text")
    )
    return deduped_by_id.groupBy("text").agg(*label_aggs)


def _select_significant_features(sample: DataFrame) -> np.ndarray:
    """Return the sorted feature hashes with a significant positive association to any category."""
    label_cols = sample.columns[1:]
    count_aggs = [
        struct(F.sum(c).alias("hits"), F.count(c).alias("rows")).alias(c)
        for c in label_cols
    ]
    totals = sample.agg(*count_aggs).first()
    features = _apply_text_udf(
        lambda texts: extract_text_features(texts).distinct().to_arrow(), "array<long>"
    )
    counts = (
        sample.select(*label_cols, explode(features).alias("cue"))
        .groupBy("cue")
        .agg(*count_aggs)
    )
    counts = counts.where(" OR ".join(f"{name}.hits > 0" for name in label_cols))
    is_significant = lit(False)
    for name in label_cols:
        pos_freq = col(name)["hits"]
        doc_freq = col(name)["rows"]
        n_pos = lit(totals[name].hits or 0)
        n_docs = lit(totals[name].rows)
        g_stat = _g_statistic(pos_freq, doc_freq, n_pos, n_docs, F.log)
        is_significant |= (pos_freq * n_docs > doc_freq * n_pos) & (
            g_stat >= SIGNIFICANCE_THRESHOLD
        )
    return np.sort(
        checkpoint(counts.where(is_significant), "cues").toArrow()["cue"].to_numpy()
    )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    cues: np.ndarray
    links: list[CategoryClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        features = build_feature_matrix(self.cues, texts)
        probs = np.empty((len(texts), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.predict(features, probs)])
        return pa.StructArray.from_arrays(list(probs.T), self.categories)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain over ``categories``, in order, using the matching 0/1 columns of ``labels``.

    A null label excludes the row for that category only. Rows are deduplicated by id and by text,
    keeping the maximum label; null ids never match. A category with no positive examples is never
    predicted.
    """
    sample = checkpoint(
        _sample_training_data(docs, labels, categories, config.max_rows),
        "labelled-texts",
    )
    vocabulary = _select_significant_features(sample)
    label_cols = sample.columns[1:]
    feature_indices = _apply_text_udf(
        lambda texts: build_feature_matrix(vocabulary, texts).ones.to_arrow(),
        "array<long>",
    )
    train_df = sample.select(
        *label_cols, xxhash64("text").alias("draw"), feature_indices.alias("held")
    )
    train_df = train_df.toArrow().sort_by("draw").to_pandas()
    flat_indices = np.concatenate([np.empty(0, np.int64), *train_df["held"]])
    features = IncidenceMatrix(
        RaggedArray(flat_indices, sizes_to_offsets([*map(len, train_df["held"])])),
        len(vocabulary),
    )
    folds = train_df["draw"].to_numpy() % config.folds
    classifiers, _ = fit_category_classifiers(
        features, train_df[label_cols].to_numpy(float), folds, config.penalty
    )
    return ClassifierChain(tuple(categories), vocabulary, classifiers)


def predict_probabilities(chain: ClassifierChain) -> Column:
    """Return a struct column of per-category probabilities for each row's ``text``.

    Scores depend only on the full, untruncated text, so duplicate rows score identically and ids
    and other columns are ignored. A null or empty text has no features.
    """
    fields = ", ".join(f"`{category}` double" for category in chain.categories)
    return _apply_text_udf(chain.predict, f"struct<{fields}>")


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, category: str, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose probability for ``category`` is below the threshold.

    Rows exactly at the threshold are dropped. All columns are preserved, and empty input produces
    no rows.
    """
    return docs.where(predict_probabilities(chain)[category] < threshold)
