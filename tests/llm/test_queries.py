"""Tests for the production queries and pipeline, using sample tables and synthetic data."""

import pytest

import corpus_pipeline
from areascore.frames import create_local_df
from areascore.llm import queries, queries_sql, toxicity
from areascore.llm.corpus import checkpoint, read_table
from tests.llm.support import documents, collect_sorted, random_sentence
from tests.support import assert_same_rows, run_sql, sample_dir


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.near_duplicate_components]
)
def test_queries_match_reference_sql(spark, query):
    data_dir = sample_dir("sf0.01")
    sql = getattr(queries_sql, query.__name__.upper())
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


def test_toxicity_classifier_detects_held_out_toxic_samples(spark):
    data_dir = sample_dir("sf0.1")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = toxicity.fit_chain(docs_df, labels_df.where("doc_id % 3 != 0"), ["toxic"])
    held_out_df = docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    predicted_toxic = toxicity.predict_probabilities(chain)["toxic"] >= 0.5
    confusion_matrix = {
        (label, pred): n
        for label, pred, n in held_out_df.groupBy("toxic", predicted_toxic)
        .count()
        .collect()
    }
    assert confusion_matrix[1, True] > 6 * confusion_matrix.get((1, False), 0)
    assert confusion_matrix[1, True] > 30 * confusion_matrix.get((0, True), 0)


def test_language_model_outperforms_unigram_baseline_on_held_out_samples(spark):
    scores_pdf = queries.language_model_scores(spark, sample_dir("sf0.01")).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    train_pdf = scores_pdf[~scores_pdf.held_out]
    assert (
        set(scores_pdf.train_tokens)
        == {train_pdf.n_tokens.sum()}
        == {train_pdf.n_known.sum()}
    )
    assert held_out_pdf.base_score.sum() < held_out_pdf.score.sum() < 0


def test_samples_are_packed_with_high_fill_ratio(spark):
    chunks_pdf = queries.packed_pieces(spark, sample_dir("sf0.01")).toPandas()
    fill_ratio = (
        chunks_pdf.groupby("sequence_id")["length"].sum() / queries.SEQUENCE_TOKENS
    )
    assert fill_ratio.max() == 1 and fill_ratio.mean() > 0.995


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write one benchmark item and labelled documents in which the placeholder "grolf" is toxic."""
    data_dir = tmp_path_factory.mktemp("planted")
    toxic_flags = [int(n % 4 == 0) for n in range(80)]
    tables = {
        "documents": [
            (n, random_sentence(100 + n) + " grolf" * flag)
            for n, flag in enumerate(toxic_flags)
        ],
        "labels": [(n, 1, flag) for n, flag in enumerate(toxic_flags)],
        "benchmark": [(1, random_sentence(1))],
    }
    schemas = ["doc_id long, text string", "doc_id long, quality int, toxic int"]
    for name, schema in zip(
        tables, [*schemas, "item_id long, text string"], strict=True
    ):
        create_local_df(spark, tables[name], schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_expected_documents_and_lines(spark, planted_dir):
    passage = random_sentence(2, 60)
    original = random_sentence(3, 200)
    rows = [
        (1, f"{passage}\ngrolf"),
        (2, passage),
        (3, f"{random_sentence(4)}\n{passage}"),
    ]
    rows += [
        (4, original),
        (5, f"{original} more"),
        (6, f"{random_sentence(5)} {random_sentence(1)}"),
    ]
    rows += [
        (7, None),
        (8, ""),
        (9, random_sentence(6, 50_000)),
        (None, random_sentence(7)),
        rows[1],
    ]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_columns = docs_df.columns
    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, [[1], [], [2, 5], [6]]):
        docs_df = checkpoint(stage(spark, docs_df, planted_dir), "stage")
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.columns == expected_columns and collect_sorted(
            docs_df, "doc_id"
        ) == collect_sorted(zip(expected_ids))
    deduplicated_rows = collect_sorted(
        docs_df.where("doc_id IN (2, 3)"), "doc_id", "text", "n_chars"
    )
    assert deduplicated_rows == [
        (2, passage, len(passage)),
        (3, random_sentence(4), len(random_sentence(4))),
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, planted_dir)
    assert collect_sorted(packed_df.where("piece = 0"), "doc_id") == collect_sorted(
        zip(expected_ids)
    )


def test_end_to_end_run_packs_only_clean_documents(spark, planted_dir):
    packed_df = corpus_pipeline.run(spark, planted_dir)
    assert collect_sorted(packed_df, "doc_id") == [(n,) for n in range(80) if n % 4]
