import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from areascore.llm.tokens import split_terms, split_words, iter_text_slices
from tests.llm.support import plain_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\0\u00a0😀.", max_size=30), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, shingle_size):
    shingles = split_words(pa.array(texts, pa.string())).shingles(shingle_size)
    ngram_hash_pairs = set()
    for row_index, words in enumerate(map(plain_words, texts)):
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        ngrams = [tuple(words[start : start + shingle_size]) for start in starts]
        ngram_hash_pairs.update(zip(ngrams, shingles.row(row_index), strict=True))
        assert list(shingles.distinct().row(row_index)) == sorted(
            set(shingles.row(row_index))
        )
    assert (
        len(ngram_hash_pairs)
        == len(dict(ngram_hash_pairs))
        == len({value for _, value in ngram_hash_pairs})
    )


def test_terms_ignore_case_and_punctuation_and_track_spans():
    terms = split_terms(pa.array(["😀 “Émile’s” 2nd!", None, "émile s 2ND"]))
    assert np.array_equal(terms.hashes.row(0), terms.hashes.row(2))
    assert (terms.span(0, 0, 2), terms.span(2, 2, 3)) == ((3, 10), (8, 11))


def test_split_words_handles_invalid_utf8():
    # The input is deliberately malformed UTF-8.
    malformed_texts = pa.array([b"one \xff\xfe two"]).view(pa.string())
    assert list(split_words(malformed_texts).hashes.sizes()) == [3]


@given(TEXTS, st.integers(1, 40))
def test_slices_cover_every_text_once(texts, slice_bytes):
    slices = iter_text_slices(pa.array(texts, pa.string()), slice_bytes)
    assert [text for text_slice in slices for text in texts[text_slice]] == texts
