import random

from areascore.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from areascore.session import overriding
from tests.llm.support import ascii_lower, documents, collect_sorted, random_sentence


def brute_force(rows):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    first_doc_ids = {}
    for doc_id, text in collect_sorted(row for row in rows if row[0] is not None):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        if doc_id is None or kept_lines == lines:
            yield doc_id, text
        elif any(map(normalize, kept_lines)):
            yield doc_id, "\n".join(kept_lines)


def test_keeps_duplicate_lines_only_in_first_document(
    spark, either_plan, many_partitions
):
    rng = random.Random(1)
    lines = [random_sentence(seed, 3) for seed in range(60)] + [
        "",
        "short",
        "é" * 9,
        "é" * 10,
        "É" * 10,
    ]
    lines += [f" {line.title()}\r" for line in lines[:20]]
    rows = [
        (n - 5, "\n".join([*rng.choices(lines, k=n % 7), "the footer"]))
        for n in range(120)
    ]
    long_text = "\n".join(rng.choices(lines, k=50_000))
    rows += [
        (500, None),
        (501, ""),
        (None, rows[6][1]),
        rows[6],
        rows[40],
        (3, lines[0]),
    ]
    rows += [(502, long_text)]
    docs_df = documents(spark, rows)
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduplicated_df = drop_duplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == collect_sorted(
        brute_force(rows)
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    line_a = random_sentence(1)
    line_b = random_sentence(2)
    rows = [
        (1, f"{line_a}\n{line_b}\n{line_a}"),
        (2, f"{line_a}\n{line_b}\na\nb\nc\n{line_a}"),
        (3, f"a\n{line_b}\n"),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows))
    assert collect_sorted(
        bitmaps_df, "doc_id", "n_lines", "n_dropped", "keep_runs"
    ) == [
        (2, 6, 3, [0, 2, 3, 1, 0]),
        (3, 3, 1, [1, 1, 1]),
    ]


def test_empty_input_and_short_lines_are_unchanged(spark):
    for rows in ([], [(1, "a"), (2, "a")]):
        assert (
            collect_sorted(
                drop_duplicate_lines(documents(spark, rows)), "doc_id", "text"
            )
            == rows
        )
