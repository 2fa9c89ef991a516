import random
from itertools import combinations

import pytest

from areascore.frames import create_local_df
from areascore.llm import decontamination
from areascore.llm.decontamination import (
    SpacedSeeds,
    compute_contamination,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import (
    documents,
    collect_sorted,
    random_words,
    random_sentence,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def brute_force(doc, item):
    """Yield matching (doc, item) positions from all 13-token windows with at most 2 mismatches."""
    window_size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
    for i in range(len(doc) - window_size + 1):
        for j in range(len(item) - window_size + 1):
            matches = [
                (i + k, j + k) for k in range(window_size) if doc[i + k] == item[j + k]
            ]
            if len(matches) >= max(window_size - max_mismatches, 7):
                yield from matches


@pytest.mark.parametrize(
    ("filter_words", "crowd"), [(1 << 20, 256), (1, 256), (1, 1), (1, 0)]
)
def test_overlaps_match_brute_force(
    spark, monkeypatch, large_layers, filter_words, crowd
):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(decontamination, "CROWDED_SEED", crowd)
    rng = random.Random(2)
    items = [
        random_words(seed, size) for seed, size in enumerate([13, 40, 25, 12, 7, 6])
    ]
    items += [
        items[1][:9] + random_words(7, 9),
        random_words(8, 5) + items[1][20:],
        items[2][3:14],
    ]
    texts = [
        [
            "other" if pos in edited_positions else word
            for pos, word in enumerate(items[0])
        ]
        for edited_positions in [*combinations(range(13), 2), (0, 1, 2), (3, 7, 12)]
    ]
    for n in range(90):
        passage = [w if rng.random() > n % 5 / 16 else "other" for w in items[n % 6]]
        texts.append(
            random_words(100 + n, n % 4) + passage + random_words(200 + n, n % 7)
        )
    expected = [
        (
            doc_id,
            item_id,
            len({item_pos for _, item_pos in pairs}),
            min(pairs)[0],
            max(pairs)[0],
        )
        for doc_id, doc in enumerate(texts)
        for item_id, item in enumerate(items)
        if (pairs := set(brute_force(doc, item)))
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    columns = ("doc_id", "item_id", "matched_tokens", "first_token", "last_token")
    assert len(expected) > 100
    assert collect_sorted(overlaps_df, *columns) == expected


def test_coverage_is_exact_at_any_offset_in_long_item(spark):
    item = random_words(1, 200)
    excerpts = [
        (n, " ".join(["a", "b", *item[n : n + 13 + n % 70]])) for n in range(115)
    ]
    overlaps_df = find_overlaps(
        documents(spark, excerpts), benchmark(spark, [(1, " ".join(item))])
    )
    assert collect_sorted(
        overlaps_df, "doc_id", "coverage", "first_token", "last_token"
    ) == [(n, (13 + n % 70) / 200, 2, 14 + n % 70) for n in range(115)]


@pytest.mark.parametrize("shared_words", [10, 11, 20])
def test_common_phrase_avoids_pairwise_comparison(spark, monkeypatch, shared_words):
    candidate_counts = []
    confirm_hits = decontamination._confirmed_hits

    def confirm_hits_spy(hits, seeds):
        candidate_counts.append(hits.count())
        return confirm_hits(hits, seeds)

    def make_text(prefix):
        return " ".join(
            [*random_words(1, shared_words), *(f"{prefix}word{k}" for k in range(5))]
        )

    monkeypatch.setattr(decontamination, "_confirmed_hits", confirm_hits_spy)
    items_df = benchmark(spark, [(n, make_text(f"item{n}")) for n in range(500)])
    rows = [
        *((n, make_text(f"doc{n}")) for n in range(500)),
        (500, random_sentence(2)),
        (501, make_text("item7")),
    ]
    clean_df = drop_contaminated(documents(spark, rows), items_df)
    assert collect_sorted(clean_df, "doc_id") == [
        (n,) for n in range(0 if shared_words < 11 else 500, 501)
    ]
    assert sum(candidate_counts) < 5 * len(rows)


def test_edge_case_rows_are_classified_by_text(spark, either_plan):
    item = random_sentence(1)
    items_df = benchmark(spark, [(None, item), (None, item), (2, None), (3, "")])
    clean = [
        (1, None),
        (2, ""),
        (None, random_sentence(2)),
        (4, random_sentence(3)),
        (4, random_sentence(3)),
    ]
    reformatted = item.upper().replace(" ", "!!\n")
    contaminated = [
        (4, item),
        (None, item),
        (5, reformatted),
        (6, f"{random_sentence(4, 100_000)} {item}"),
    ]
    docs_df = documents(spark, clean + contaminated)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text") == collect_sorted(clean)
    assert collect_sorted(
        compute_contamination(docs_df, items_df), "*"
    ) == collect_sorted(
        [
            *((n, False, 0, 0.0) for n, _ in clean),
            *((n, True, 1, 1.0) for n, _ in contaminated),
        ]
    )


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, random_sentence(1))]
    assert find_overlaps(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert find_overlaps(documents(spark, rows), benchmark(spark, [])).isEmpty()


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="no mask avoids"):
        SpacedSeeds(masks=("######",))
