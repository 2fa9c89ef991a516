import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from areascore.frames import create_local_df
from areascore.llm.imatch import (
    fingerprint_to_hex,
    fit_lexicon,
    estimate_jaccard,
    with_fingerprint,
)
from areascore.llm.tokens import split_terms
from tests.llm.support import VOCABULARY, documents, random_sentence

TEXTS = [f"the {random_sentence(seed, 100)} typo{seed}" for seed in range(200)]
IDF_RANGE = {"min_idf": 1.0, "max_idf": math.log(200 / 1.5)}


def test_lexicon_contains_only_terms_in_idf_range(spark):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    terms_in_range = [
        term for term, freq in doc_freqs.items() if 2.9 <= math.log(200 / freq) <= 4
    ]
    expected = split_terms(pa.array(terms_in_range)).hashes.values.view(np.int64)
    lexicon = fit_lexicon(documents(spark, enumerate(TEXTS)), 2.9, 4)
    assert 0 < len(terms_in_range) < len(doc_freqs)
    assert sorted(term for (term,) in lexicon.terms.collect()) == sorted(expected)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, either_plan):
    lexicon = fit_lexicon(documents(spark, enumerate(TEXTS)), **IDF_RANGE)
    reworded = (
        "THE, "
        + "; ".join(reversed(random_sentence(0, 100).split()))
        + " typo7 unheard"
    )
    expected_groups = [
        [(1, TEXTS[0]), (1, TEXTS[0]), (None, reworded), (2, f"{TEXTS[0]} " * 1000)],
        [(3, TEXTS[1])],
        [(4, None), (5, ""), (6, "?!")],
        [(7, "the typo1")],
        [(8, "the typo2")],
    ]
    docs_df = documents(spark, [row for group in expected_groups for row in group])
    fingerprinted_df = with_fingerprint(docs_df, lexicon)
    assert fingerprinted_df.columns == [*docs_df.columns, "signatures"]
    actual = fingerprinted_df.select(
        "doc_id", fingerprint_to_hex("signatures")
    ).collect()
    assert len(actual) == 10 and len({digest for _, digest in actual}) == len(
        expected_groups
    )
    assert all(
        len({dict(actual)[doc_id] for doc_id, _ in group}) == 1
        for group in expected_groups
    )


def test_jaccard_estimate_approximates_exact_similarity(spark):
    lexicon = fit_lexicon(documents(spark, enumerate(TEXTS)), **IDF_RANGE)
    rows = [
        (
            shift,
            *(
                " ".join(VOCABULARY[offset : offset + 120])
                for offset in (start, start + shift)
            ),
        )
        for shift in (0, 13, 40, 80, 120)
        for start in range(0, 2200, 55)
    ]
    pairs_df = create_local_df(spark, rows, "shift int, one string, other string")
    for column in ("one", "other"):
        pairs_df = with_fingerprint(pairs_df, lexicon, column, column)
    means_df = (
        pairs_df.withColumn("near", estimate_jaccard("one", "other"))
        .groupBy("shift")
        .avg("near")
    )
    for shift, mean in means_df.collect():
        exact = (120 - shift) / (120 + shift)
        assert mean == pytest.approx(exact, abs=0.08 if 0 < exact < 1 else 0)


def test_empty_table_produces_empty_lexicon(spark, either_plan):
    docs_df = documents(spark, [])
    lexicon = fit_lexicon(docs_df)
    assert lexicon.terms.isEmpty() and with_fingerprint(docs_df, lexicon).isEmpty()
    assert with_fingerprint(documents(spark, [(1, "a")]), lexicon).first().signatures
