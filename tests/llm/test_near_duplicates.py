import random
from itertools import combinations

import numpy as np
import pytest

from areascore.frames import create_local_df
from areascore.llm.lsh_forest import LABELS_TYPE, LshForest, neighbourhoods
from areascore.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from areascore.llm.tokens import RaggedArray
from tests.llm.support import (
    documents,
    collect_sorted,
    plain_words,
    random_words,
    random_sentence,
)


def brute_force(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(plain_words, texts)
    ]
    components = list(range(len(texts)))
    for left, right in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and 100 * intersection_size >= 80 * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            min_id, max_id = sorted([components[left], components[right]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), component, component == n)
        for n, component in enumerate(components)
    ]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return words


def make_adversarial_corpus():
    """Build clusters straddling the similarity threshold, a long edit chain, exact duplicates and a shared prefix."""
    rng = random.Random(3)
    texts = [
        apply_random_edits(random_words(1, 120), rng.randrange(6), rng)
        for _ in range(250)
    ]
    texts += [
        random_words(2, 80) + random_words(1000 + n, 3 + n % 25) for n in range(100)
    ]
    edit_chain = [random_words(3, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts += [
        *edit_chain,
        *[random_words(4, 50)] * 60,
        *(random_words(2000 + n, n) for n in range(30)),
    ]
    texts += [
        random_words(5, 43),
        random_words(5, 53),
        random_words(6, 42),
        random_words(6, 53),
        ["a", "B"],
        ["A", "b"],
        [],
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_connected_components_match_brute_force(spark, either_plan):
    texts = make_adversarial_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), shingle_words=4
    )
    assert collect_sorted(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(texts, 4)


def test_finds_pairs_missed_by_lsh_in_oversized_buckets(spark):
    rng = random.Random(4)
    vocabulary = random_words(7, 24)
    texts = [
        " ".join([*random_words(8, 12), *rng.sample(vocabulary, 12)])
        for _ in range(300)
    ]
    low_recall_forest = LshForest(trees=3, root_depth=0, region_size=2)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), 1, forest=low_recall_forest
    )
    assert collect_sorted(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(texts, 1)


def test_root_collision_rate_matches_minhash_probability():
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(500, 100), dtype=np.uint64
    )
    pairs = np.stack([hashes[:, :90], hashes[:, 10:]], axis=1)
    labels = LshForest().labels(RaggedArray(pairs.ravel(), np.arange(1001) * 90))
    roots = labels.flatten().field("root").to_numpy().reshape(500, 2, -1)
    assert (roots[:, 0] == roots[:, 1]).mean() == pytest.approx(0.8**5, abs=0.015)
    assert LshForest().miss_probability(0.8) < 2e-5


def test_oversized_root_bucket_is_split_into_deeper_regions(spark):
    small_bucket = [(n, [{"root": 1, "path": n << 24}]) for n in range(3)]
    oversized_bucket = [
        (10 + n, [{"root": 2, "path": (n // 3 << 24) + n}]) for n in range(6)
    ]
    labels_df = create_local_df(
        spark, small_bucket + oversized_bucket, f"doc_id long, labels {LABELS_TYPE}"
    )
    result_rows = neighbourhoods(labels_df, LshForest(region_size=3)).collect()
    assert {row.doc_id for row in result_rows if row.crowded} == set(range(10, 16))
    assert {
        (row.doc_id, neighbour.doc_id)
        for row in result_rows
        for neighbour in row.neighbours
    } == {
        *(
            pair
            for start in (0, 10, 13)
            for pair in combinations(range(start, start + 3), 2)
        ),
        (12, 13),
    }


def test_keeps_one_row_per_group_with_edge_case_rows(spark, either_plan):
    long_text = random_sentence(9, 100_000)
    expected_rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "a b"),
        (None, "a b"),
        (6, long_text),
        (8, long_text[:9000]),
    ]
    docs_df = documents(
        spark,
        [
            *expected_rows,
            (4, "a b"),
            (5, "A\tb"),
            (7, f"x {long_text}"),
            (9, "y"),
            (9, "z"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    *other_rows, last_row = collect_sorted(deduplicated_df, "doc_id", "text")
    assert other_rows == collect_sorted(expected_rows) and last_row in [
        (9, "y"),
        (9, "z"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
