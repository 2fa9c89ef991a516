import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from areascore.llm import ngram_model
from areascore.llm.elias_fano import EliasFano, encode_sorted
from areascore.llm.ngram_blocks import pack_block, unpack_block
from areascore.llm.ngram_model import NgramModel
from tests.llm.support import VOCABULARY, documents, collect_sorted, plain_words

NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, (1 << 63) - 2), max_size=60)


def make_markov_text(seed, num_words, vocab=VOCABULARY[:40]):
    """Generate synthetic text from a second-order Markov chain."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(num_words):
        word_ids.append(
            (word_ids[-1] + word_ids[-2] % 3 + int(rng.paretovariate(1.5))) % len(vocab)
        )
    return " ".join(vocab[word_id] for word_id in word_ids[2:])


def trigrams(text):
    words = ["", "", *plain_words(text), ""]
    return list(zip(words, words[1:], words[2:]))


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.unigrams = Counter()
        self.after = defaultdict(Counter)
        for u, v, w in (trigram for text in texts for trigram in trigrams(text)):
            self.unigrams[w] += 1
            self.after[v][w] += w not in self.after[u, v]
            self.after[u, v][w] += 1
        self.total = self.unigrams.total() + len(self.unigrams) + 1

    def log10(self, word, *contexts):
        probability = (self.unigrams[word] + 1) / self.total
        for counts in filter(None, map(self.after.get, contexts)):
            probability = (
                max(counts[word] - 0.9, 0) + 0.9 * len(counts) * probability
            ) / counts.total()
        return math.log10(probability)


TRAIN = [make_markov_text(seed, seed % 60) + f" once{seed}" for seed in range(150)] + [
    None,
    "A a",
    "",
]
HELD_OUT = [
    make_markov_text(500 + seed, 40) + f" once{seed} never" for seed in range(20)
]


def assert_unigram_stats(scores, texts):
    reference = ReferenceKneserNey(TRAIN)
    for row, text in zip(sorted(scores), texts, strict=True):
        words = [word for _, _, word in trigrams(text)]
        assert (row.n_tokens, row.n_known) == (
            len(words),
            sum(w in reference.unigrams for w in words),
        )
        assert row.base_score == pytest.approx(
            sum(map(reference.log10, words)), rel=1e-9
        )


@pytest.mark.parametrize("broadcast_words", [1 << 20, 45])
def test_scores_match_kneser_ney_within_quantisation_error(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(ngram_model, "BROADCAST_WORDS", broadcast_words)
    texts = [*TRAIN, *HELD_OUT, make_markov_text(0, 50_000)]
    reference = ReferenceKneserNey(TRAIN)
    model = NgramModel.fit(documents(spark, enumerate(TRAIN)))
    scores = model.score(documents(spark, enumerate(texts))).collect()
    assert_unigram_stats(scores, texts)
    for row, text in zip(sorted(scores), texts, strict=True):
        expected = sum(reference.log10(w, v, (u, v)) for u, v, w in trigrams(text))
        assert row.score == pytest.approx(
            expected, abs=0.01 * math.sqrt(row.n_tokens), rel=1e-3
        )


def assert_scores_match_reference(spark, model, train_texts, texts):
    reference = ReferenceKneserNey(train_texts)
    scores = model.score(documents(spark, enumerate(texts))).collect()
    for row, text in zip(sorted(scores), texts, strict=True):
        expected = sum(reference.log10(w, v, (u, v)) for u, v, w in trigrams(text))
        assert row.score == pytest.approx(expected, abs=0.01 * math.sqrt(row.n_tokens))


@pytest.mark.parametrize("shard_tokens", [8, 60, 400])
def test_scores_match_reference_for_words_split_across_shards(
    spark, tmp_path, shard_tokens
):
    NgramModel.fit(
        documents(spark, enumerate(TRAIN)), str(tmp_path), shard_tokens=shard_tokens
    )
    reversed_texts = [" ".join(reversed(text.split())) for text in HELD_OUT]
    model = NgramModel.load(spark, str(tmp_path))
    assert_scores_match_reference(
        spark, model, TRAIN, [*HELD_OUT, *reversed_texts, *TRAIN]
    )


@pytest.mark.parametrize("broadcast_words, shard_tokens", [(0, 1 << 20), (20, 60)])
def test_preserves_counts_for_words_outside_broadcast_vocabulary(
    spark, monkeypatch, broadcast_words, shard_tokens
):
    monkeypatch.setattr(ngram_model, "BROADCAST_WORDS", broadcast_words)
    model = NgramModel.fit(
        documents(spark, enumerate(TRAIN)), shard_tokens=shard_tokens
    )
    assert_scores_match_reference(spark, model, TRAIN, [*HELD_OUT, *TRAIN])


def test_probabilities_sum_to_one_with_many_shards_and_split_roots(spark, tmp_path):
    vocab = ["a", "b", "c"]
    train_texts = [make_markov_text(seed, seed % 3, vocab) for seed in range(600)]
    NgramModel.fit(
        documents(spark, enumerate(train_texts), 8), str(tmp_path), shard_tokens=20
    )
    texts = prefixes = [""]
    for _ in range(5):
        prefixes = [
            f"{text} {word}" for text in prefixes for word in [*vocab, "unknown"]
        ]
        texts = texts + prefixes
    scores_df = NgramModel.load(spark, str(tmp_path)).score(
        documents(spark, enumerate(texts))
    )
    assert sum(10**row.score for row in scores_df.collect()) == pytest.approx(
        1, abs=0.02
    )


def test_sharded_model_outperforms_unigram_baseline_on_held_out_text(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_model, "BROADCAST_WORDS", 20)
    model = NgramModel.fit(documents(spark, enumerate(TRAIN)), shard_tokens=300)
    scores = model.score(documents(spark, enumerate(HELD_OUT))).collect()
    assert model.summary.shards > 10
    assert_unigram_stats(scores, HELD_OUT)
    assert all(row.score > 0.8 * row.base_score for row in scores)


def test_aggregates_scores_for_duplicate_and_null_ids(spark):
    docs_df = documents(spark, [(-1, "a b"), (2, "a b"), (2, "a b"), (None, "a b")])
    model = NgramModel.fit(docs_df)
    null_id_row, unique_id_row, duplicate_id_row = collect_sorted(
        model.score(docs_df), "doc_id", "n_tokens", "score"
    )
    assert (null_id_row, duplicate_id_row) == (
        (None, 3, unique_id_row[2]),
        (2, 6, 2 * unique_id_row[2]),
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_model_fit_on_empty_corpus_returns_zero_log_probability(spark):
    scores_df = NgramModel.fit(documents(spark, [])).score(
        documents(spark, [(1, "a b")])
    )
    assert collect_sorted(scores_df, "*") == [(1, 3, 0, 0.0, 0.0)]


@given(NUMBERS, NUMBERS, st.integers(0, 3))
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets, margin):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano(encode_sorted(values))
    assert np.array_equal(encoded.decode(), values)
    start = min(margin, len(values) // 2)
    stop = len(values) - start
    indices, is_match = encoded.successor(targets, start, stop)
    assert np.array_equal(indices, start + np.searchsorted(values[start:stop], targets))
    assert np.array_equal(is_match, np.isin(targets, values[start:stop]))


def test_elias_fano_overhead_is_about_two_bits_per_value():
    assert 64 * len(encode_sorted(np.arange(10_000) * 256)) < 10_000 * 10.1


@given(
    st.lists(st.tuples(st.integers(0, 1 << 25), st.integers(-(1 << 63), (1 << 63) - 1)))
)
def test_block_packing_round_trips(columns):
    rows = np.array(columns, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack_block(pack_block(rows)), rows)
