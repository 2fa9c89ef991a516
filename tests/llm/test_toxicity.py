import random

import numpy as np
import pytest

from areascore.frames import create_local_df
from areascore.llm.sparse import IncidenceMatrix
from areascore.llm.tokens import RaggedArray, sizes_to_offsets
from areascore.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_chain,
    fit_category_classifiers,
    predict_probabilities,
)
from tests.llm.support import (
    documents,
    collect_sorted,
    random_words,
    random_sentence,
    with_clashing_columns,
)

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
# Synthetic placeholders for insulting and threatening words.
INSULTS = ["grolf", "zwanker", "blixhead"]
THREATS = ["vorpal", "snicksnack"]


def make_synthetic_row(doc_id):
    rng = random.Random(doc_id)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.1
    words = random_words(-doc_id - 10**6, rng.randrange(5, 200))
    words += rng.choices(INSULTS, k=2 * is_insult) + rng.choices(THREATS, k=is_threat)
    rng.shuffle(words)
    return " ".join(words), (
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows = {doc_id: make_synthetic_row(doc_id) for doc_id in range(900)}
    docs_df = documents(
        spark, [*((n, text) for n, (text, _) in rows.items()), (901, None)]
    )
    labels = [(n, *flags) for n, (_, flags) in rows.items()]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (901, 0, None, 0),
        (902, 1, 1, 1),
        (5, None, None, None),
    ]
    labels_df = with_clashing_columns(create_local_df(spark, labels, LABELS_SCHEMA))
    return fit_chain(docs_df, labels_df, CATEGORIES, TrainingConfig(max_rows=700))


def test_predicts_categories_for_held_out_rows(spark, chain):
    rows = [make_synthetic_row(doc_id) for doc_id in range(1000, 1500)]
    docs_df = documents(spark, enumerate(text for text, _ in rows))
    scores = collect_sorted(
        docs_df.withColumn("scores", predict_probabilities(chain)), "doc_id", "scores"
    )
    predicted = np.array([row[1] for row in scores]) > 0.5
    assert (predicted == [flags for _, flags in rows]).mean(axis=0).min() >= 0.99


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # Use 600 random words as placeholders for toxic terms, each occurring in six documents.
    rng = random.Random(0)
    toxic_words = ["".join(rng.choices("cfghjqvwxyz", k=9)) for _ in range(600)]
    train_texts = [
        f"{word} {random_sentence(n, 5)}"
        for n, word in enumerate(toxic_words * 6 + [""] * 9000)
    ]
    labels = [(n, int(n < 6 * len(toxic_words))) for n in range(len(train_texts))]
    labels_df = create_local_df(spark, labels, "doc_id long, toxic int")
    chain = fit_chain(documents(spark, enumerate(train_texts)), labels_df, ["toxic"])
    held_out_texts = [
        f"{word} {random_sentence(20_000 + n, 5)}"
        for n, word in enumerate(toxic_words + [""] * 100)
    ]
    filtered_df = drop_toxic(
        documents(spark, enumerate(held_out_texts)), chain, "toxic"
    )
    assert collect_sorted(filtered_df, "doc_id") == [
        (n,) for n in range(len(toxic_words), len(held_out_texts))
    ]


def test_sparse_and_dense_features_give_same_predictions():
    rng = np.random.default_rng(0)
    dense = rng.random((600, 30)) < 0.05
    folds = np.arange(600) % 4
    labels = np.column_stack(
        [dense[:, :3].any(axis=1), dense[:, :6].any(axis=1)]
    ).astype(float)
    sparse = IncidenceMatrix(
        RaggedArray(np.nonzero(dense)[1], sizes_to_offsets(dense.sum(axis=1))), 30
    )
    (_, actual), (_, expected) = (
        fit_category_classifiers(features, labels, folds, 0.1)
        for features in (sparse, dense)
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_last_classifier_uses_upstream_predictions(chain):
    assert (chain.links[-1].earlier_weights > 1).all()


def test_downstream_classifiers_receive_only_out_of_fold_probabilities():
    rng = np.random.default_rng(0)
    folds = np.arange(400) % 4
    labels = rng.random((400, 1)) < 0.3
    # Each fold has its own feature that leaks the label but carries no signal in the other folds.
    features = labels & (folds[:, None] == np.arange(4))
    (classifier,), out_of_fold_probs = fit_category_classifiers(
        features, labels.astype(float), folds, 0.3
    )
    assert classifier.predict(features, np.empty((400, 0)))[labels[:, 0]].min() > 0.9
    assert out_of_fold_probs.max() < 0.1


def test_classifies_edge_case_rows_using_full_text(spark, chain):
    long_text = random_sentence(1, 100_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, random_sentence(2)),
        (3, random_sentence(3)),
        (3, random_sentence(3)),
        (4, long_text),
    ]
    docs_df = documents(
        spark, [*clean_rows, (5, f"{long_text} GROLF, Zwanker!"), (None, "vorpal")]
    )
    filtered_df = drop_toxic(docs_df, chain, "toxic")
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == collect_sorted(clean_rows)
    assert drop_toxic(documents(spark, []), chain, "toxic").isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0, 0, 0)]])
def test_drops_no_rows_when_trained_without_positive_examples(spark, labels):
    docs_df = documents(spark, [(1, "grolf")])
    chain = fit_chain(
        docs_df, create_local_df(spark, labels, LABELS_SCHEMA), CATEGORIES
    )
    assert drop_toxic(docs_df, chain, "toxic").count() == 1
