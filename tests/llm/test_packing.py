import os
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from areascore.frames import create_local_df
from areascore.llm.grouping_ga import UNPLACED, Island
from areascore.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from areascore.llm.pieces import split_into_pieces
from areascore.session import overriding
from tests.llm.support import documents, collect_sorted, random_sentence

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ e\u0301 \u0301x\u00a0😀 12\x1c3",
    "a<|endoftext|>b\r\n",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_triplet_lengths(num_bins):
    """Return lengths that exactly fill ``num_bins`` bins of size 100, an optimum best-fit decreasing misses."""
    rng = np.random.default_rng(0)
    first = rng.integers(38, 50, num_bins)
    second = rng.integers(25, 31, num_bins)
    return np.concatenate([first, second, 100 - first - second])


def make_chunks_df(spark, lengths):
    rows = [(n, 0, 0, int(length)) for n, length in enumerate(lengths)]
    return create_local_df(
        spark, rows, "doc_id long, text_hash long, piece int, length long"
    )


@pytest.mark.parametrize(
    "name, wordwise", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, wordwise):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_sentence(0, 20_000)]
    rows = list(enumerate(texts + [random_sentence(n, n % 40) for n in range(200)]))
    rows += [(None, "no id")]
    docs_df = documents(spark, [*rows, rows[20]])
    chunks_df = split_into_pieces(docs_df, tokenizer_path(name), 64, 0, wordwise)
    packed_df = pack_pieces(
        chunks_df.drop("ids"), 64, EvolutionConfig(pool_size=300)
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df, chunks_df).collect()
    }
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assignments = collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    chunks_by_doc = groupby(assignments, lambda row: row[0])
    for (_, text), (_, doc_chunks) in zip(
        collect_sorted(rows), chunks_by_doc, strict=True
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        actual = [
            (start, sequences[seq_id][offset : offset + length])
            for _, _, start, length, seq_id, offset in doc_chunks
        ]
        assert actual == [
            (start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(row[3] for row in assignments)


@pytest.mark.parametrize("remembered", [30, 10_000])
def test_caching_words_across_batches_preserves_token_ids(
    spark, monkeypatch, remembered
):
    monkeypatch.setattr("areascore.llm.pieces.REMEMBERED_WORDS", remembered)
    docs_df = documents(
        spark, [(n, random_sentence(n % 9, n % 25)) for n in range(100)], partitions=1
    )
    path = tokenizer_path("word_bpe_49k.json")
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        cached, uncached = (
            collect_sorted(split_into_pieces(docs_df, path, 64, 0, wordwise), "*")
            for wordwise in (True, False)
        )
    assert cached == uncached


def test_island_ga_outperforms_best_fit_decreasing_regardless_of_partitioning(spark):
    lengths = make_triplet_lengths(40)
    (greedy_packing,) = Island(lengths, 100, np.random.default_rng(0)).first_population(
        1
    )
    packings = [
        collect_sorted(
            pack_pieces(chunks_df, 100, EvolutionConfig(children=200)),
            "doc_id",
            "sequence_id",
        )
        for chunks_df in map(make_chunks_df(spark, lengths).repartition, (1, 5))
    ]
    assert packings[0] == packings[1]
    assert len({seq_id for _, seq_id in packings[0]}) <= 42 < greedy_packing.max() + 1


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 100))
def test_evolution_keeps_packings_valid_and_never_increases_best_cost(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    initial_population = island.first_population(4)
    final_population = island.evolve(initial_population, 4, 20)
    assert island.cost(final_population[0]) <= min(map(island.cost, initial_population))
    for packing in final_population:
        loads = np.bincount(packing, lengths)
        assert 0 < loads.min() and loads.max() <= 20


def test_crossover_inherits_only_intact_parent_bins():
    def get_bins(packing):
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing) - {UNPLACED}
        }

    island = Island(make_triplet_lengths(40), 100, np.random.default_rng(1))
    parent_a, parent_b = island.first_population(2)
    child = get_bins(island.crossover(parent_a, parent_b))
    assert (
        child <= get_bins(parent_a) | get_bins(parent_b)
        and child - get_bins(parent_a)
        and child - get_bins(parent_b)
    )


def test_handles_empty_input_and_full_chunks_and_rejects_oversized_chunks(spark):
    empty_df = split_into_pieces(
        documents(spark, []), tokenizer_path("word_bpe_49k.json"), 8, 0, True
    )
    assert pack_pieces(empty_df, 8).isEmpty()
    packed_df = pack_pieces(make_chunks_df(spark, [8, 8]), 8)
    assert collect_sorted(packed_df, "sequence_id", "offset") == [(0, 0), (1, 0)]
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(make_chunks_df(spark, [9]), 8)
