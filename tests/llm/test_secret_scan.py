"""Tests for secret scanning. All credentials are fake test values made of random characters."""

import random
import string
import uuid

import pytest

from areascore.frames import create_local_df
from areascore.llm.secret_scan import (
    features,
    find_candidates,
    fit_secret_filter,
    scan_secrets,
)
from areascore.llm.sql_forest import fit_forest_sql
from tests.llm.support import (
    documents,
    collect_sorted,
    random_sentence,
    uses_python_udf,
)

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
FAKE_SECRET = "q7Zt0LmX4vB9sKd2Wn8R"


def made_up_finding(seed):
    rng = random.Random(seed)
    key = "7" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
    )
    digest = f"1{rng.getrandbits(156):039x}"
    prefix = rng.choice(["token", "api_key", "password"]) + ' = "'
    placeholder = "_".join(
        rng.sample(["your", "secret", "key", "here", "example", "change"], 3)
    )
    return rng.choice(
        [
            (key, prefix, '"', "app/settings.py", True),
            (digest, prefix, '"', "app/main.py", True),
            (key, prefix, '"', "tests/fixtures.py", False),
            (placeholder, prefix, '"', "app/settings.py", False),
            (digest, "see commit ", " for more", "app/main.py", False),
            (
                str(uuid.UUID(int=rng.getrandbits(128))),
                'request_id = "',
                '"',
                None,
                False,
            ),
        ]
    )


@pytest.fixture(scope="module")
def secret_filter(spark):
    findings = [
        *map(made_up_finding, range(900)),
        (None,) * 4 + (False,),
        (FAKE_SECRET, "", "", "", None),
    ]
    return fit_secret_filter(
        create_local_df(spark, findings, FINDINGS_SCHEMA), max_rows=600
    )


def test_classifies_held_out_findings_without_python_udf(spark, secret_filter):
    findings = [made_up_finding(seed) for seed in range(1000, 1400)]
    rows = [
        (
            n,
            f"{random_sentence(n)}\n{before}{candidate}{after}\n{random_sentence(-n)}",
            path,
        )
        for n, (candidate, before, after, path, _) in enumerate(findings)
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, file string")
    predictions_df = scan_secrets(docs_df, secret_filter, path="file")
    predictions = sorted(predictions_df.collect())
    assert [rows[row.doc_id][1][row.start : row.end] for row in predictions] == [
        f[0] for f in findings
    ]
    assert sum(
        row.is_secret == findings[row.doc_id][4] for row in predictions
    ) >= 0.98 * len(findings)
    assert not uses_python_udf(predictions_df)


def test_candidates_include_offset_and_line_context(spark):
    text = f"é😀 {FAKE_SECRET} plain\nPASS=hunter2x; db://app:s3cr3t!@host\n-----BEGIN EC PRIVATE KEY-----"
    text += " a_long_identifier_without_digits short1"
    assert collect_sorted(find_candidates(documents(spark, [(1, text)])), "*") == [
        (1, None, 3, FAKE_SECRET, "é😀 ", " plain"),
        (1, None, 35, "hunter2x", "PASS=", "; db://app:"),
        (1, None, 54, "s3cr3t!", "; db://app:", "@host"),
        (1, None, 67, "-----BEGIN EC PRIVATE KEY-----", "", text[97:]),
    ]


def test_features_measure_class_transitions_and_dictionary_coverage(spark):
    finding_df = create_local_df(
        spark, [("yourKey_42", "api_key: ", "", "docs/a.md", False)], FINDINGS_SCHEMA
    )
    row = finding_df.withColumns(features()).first()
    assert (row.length, row.named_secret, row.sample_path, row.settings_path) == (
        10,
        1,
        1,
        0,
    )
    assert (row.class_transitions, row.dictionary_coverage) == pytest.approx((0.4, 0.7))


def test_sql_forest_learns_two_feature_rule(spark):
    grid_df = spark.range(400).selectExpr(
        "double(id % 20) AS x", "double(id DIV 20) AS y"
    )
    train_df = grid_df.selectExpr("*", "double(x > 12 AND y < 7) AS label")
    sql = fit_forest_sql(train_df, ["x", "y"], "label", trees=5, depth=4)
    assert train_df.where(f"round({sql}) != label").isEmpty()


def test_handles_edge_case_rows(spark, secret_filter):
    line = f'token = "{FAKE_SECRET}"'
    rows = [
        (1, None),
        (2, ""),
        (None, line),
        (3, line),
        (3, line),
        (4, f"{'x' * 500_000} {line}"),
    ]
    predictions_df = scan_secrets(
        documents(spark, [*rows, (5, f"{line} " * 5000)]), secret_filter
    )
    assert collect_sorted(predictions_df.where("is_secret"), "doc_id", "start") == [
        *[(None, 9), (3, 9), (4, 500_010)],
        *((5, 9 + n * (len(line) + 1)) for n in range(5000)),
    ]
    assert scan_secrets(documents(spark, []), secret_filter).isEmpty()


@pytest.mark.parametrize(
    "verdicts, expected", [([], True), ([False], False), ([True], True)]
)
def test_empty_or_single_class_labels_give_constant_prediction(
    spark, verdicts, expected
):
    findings_df = create_local_df(
        spark, [(FAKE_SECRET, "", "", "", label) for label in verdicts], FINDINGS_SCHEMA
    )
    predictions_df = scan_secrets(
        documents(spark, [(1, FAKE_SECRET)]), fit_secret_filter(findings_df)
    )
    assert predictions_df.first().is_secret is expected
