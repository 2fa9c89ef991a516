"""Detect benchmark contamination in a corpus using spaced seeds, which tolerate word substitutions.

Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    getbit,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from areascore.frames import with_columns_no_inline, union_by_name
from areascore.llm.corpus import (
    KEY,
    checkpoint,
    join_findings,
    select_keyed_texts,
    whole_text,
)
from areascore.operators.joins import SLICE, find_hot_keys, lookup_join, salted_join

# Maximum size of the benchmark seed Bloom filter, in 64-bit words. It rejects over 95% of the
# corpus for up to 8 million seeds; beyond that, more false positives reach the exact join.
FILTER_WORDS = 1 << 20
# Seeds with more benchmark occurrences than this are hot: matched per window, not per occurrence.
CROWDED_SEED = 256


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as ``window`` consecutive tokens with at most ``substitutions`` changed.

    A mask hashes the tokens at "#" and ignores those at "-". The masks must be lossless: for any
    placement of the substitutions, at least one mask fits in the window and avoids all of them.
    """

    masks: tuple[str, ...] = ("###-###", "##--#-###")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + step for step in self.steps(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask avoids substitutions at {substituted}")
        if len(self.surroundings) > 63:
            raise ValueError("the window is too long for its masks")

    @staticmethod
    def steps(mask: str) -> list[int]:
        return [step for step, char in enumerate(mask) if char == "#"]

    @property
    def surroundings(self) -> range:
        """Token offsets, relative to a seed's start, covered by any window that can contain it."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def _hash_tokens(text: Column) -> Column:
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(tokens, lambda token: xxhash64(token))


def _token_at(step: int) -> Column:
    return get("tokens", col("position") + step)


def _explode_seeds(rows: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode ``tokens`` into a ``position`` and ``seed`` row for each valid mask placement."""
    size = F.size("tokens")
    hashes = (
        when(
            col("position") + len(mask) <= size,
            xxhash64(lit(mask_idx), *map(_token_at, seeds.steps(mask))),
        )
        for mask_idx, mask in enumerate(seeds.masks)
    )
    exploded = rows.withColumn("position", explode(sequence(lit(0), size)))
    return exploded.withColumn("seed", explode(array(*hashes))).where(
        "seed IS NOT NULL"
    )


def _context_tokens(seeds: SpacedSeeds) -> Column:
    return array(*map(_token_at, seeds.surroundings))


def _apply_bloom_filter(rows: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Keep rows whose seed passes a Bloom filter of ``item_seeds`` (three bits set per seed)."""
    word = pmod(shiftright("seed", 18), lit(FILTER_WORDS)).alias("word")
    bits = expr(
        " | ".join(f"(1L << int((seed >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    bloom = item_seeds.groupBy(word).agg(bit_or(bits).alias("bits"))
    candidates = rows.select("*", word).join(broadcast(bloom), "word")
    return candidates.where(col("bits").bitwiseAND(bits) == bits)


def _to_bitmap(flags: list[Column]) -> Column:
    return sum(
        when(flag, 1 << i).otherwise(0).cast("long") for i, flag in enumerate(flags)
    )


def _confirmed_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits that are part of an overlap and add ``confirmed``, a bitmap of matching tokens."""
    offsets = range(len(seeds.surroundings))
    is_equal = [get("doc_tokens", i) == get("item_tokens", i) for i in offsets]
    compared = with_columns_no_inline(
        hits,
        equal=_to_bitmap(is_equal),
        present=_to_bitmap([eq.isNotNull() for eq in is_equal]),
    )
    exact_match = when(bit_count("equal") == col("item_size"), col("equal")).otherwise(
        0
    )
    overlaps = [exact_match]
    for shift in range(len(offsets) - seeds.window + 1):
        window_mask = ((1 << seeds.window) - 1) << shift
        in_bounds = col("present").bitwiseAND(window_mask) == window_mask
        matches = col("equal").bitwiseAND(window_mask)
        within_tolerance = bit_count(matches) >= seeds.window - seeds.substitutions
        overlaps.append(when(in_bounds & within_tolerance, matches).otherwise(0))
    confirmed = with_columns_no_inline(
        compared, confirmed=reduce(lambda a, b: a.bitwiseOR(b), overlaps)
    )
    return confirmed.where("confirmed != 0")


def _join_with_salting(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    return salted_join(rows, lookup, key, find_hot_keys(rows, key)).drop(SLICE)


def _extract_windows(
    rows: DataFrame, seeds: SpacedSeeds, position: str, tokens: str
) -> DataFrame:
    """Slice seed contexts into distinct windows. Windows at the end of a text are null-padded."""
    shifts = list(range(len(seeds.surroundings) - seeds.window + 1))
    shift = col("shift")
    shifted = {
        position: col(position) + shift,
        tokens: F.slice(tokens, shift + 1, seeds.window),
    }
    return (
        rows.withColumn("shift", explode(lit(shifts)))
        .where(get(tokens, shift).isNotNull())
        .withColumns(shifted)
        .drop("seed", "shift")
        .distinct()
    )


def _with_window_keys(windows: DataFrame, tokens: str, masks: Column) -> DataFrame:
    """Return a row with a join ``key`` per distinct window and mask (bitmap of ignored offsets)."""
    unmasked_tokens = F.filter(tokens, lambda _, i: getbit("ignored", i) == 0)
    masked = windows.distinct().withColumn(
        "ignored", explode(masks.cast("array<long>"))
    )
    return masked.withColumn("key", xxhash64("ignored", unmasked_tokens)).drop(
        "ignored"
    )


def _find_hot_seed_hits(
    doc_seeds: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds, every_item: bool
) -> DataFrame:
    """Find confirmed hits for seeds shared by many items, without comparing against each item.

    The windows around each seed are hashed for every placement of the substitutions, so only those
    with enough matching tokens join. Items shorter than the window mask all offsets past their end.
    """
    offsets = range(seeds.window)
    substitution_masks = list(
        map(sum, combinations([1 << i for i in offsets], seeds.substitutions))
    )
    suffix_masks = [-1 << size for size in offsets[min(map(len, seeds.masks)) :]]
    size = F.size(array_compact("item_tokens"))
    doc_windows = checkpoint(
        _extract_windows(doc_seeds, seeds, "position", "doc_tokens"), "corpus-windows"
    )
    item_windows = _extract_windows(item_seeds, seeds, "item_position", "item_tokens")
    item_windows = item_windows.where(size == least("item_size", lit(seeds.window)))

    doc_keys = _with_window_keys(
        doc_windows.select("doc_tokens"),
        "doc_tokens",
        lit(substitution_masks + suffix_masks),
    )
    item_masks = when(col("item_size") == seeds.window, lit(substitution_masks))
    item_keys = _with_window_keys(
        item_windows.select("item_tokens", size.alias("item_size")),
        "item_tokens",
        item_masks.otherwise(expr("array(shiftleft(-1L, item_size))")),
    )
    if not every_item:
        first_item = F.min(struct("item_tokens", "item_size")).alias("first")
        item_keys = item_keys.groupBy("key").agg(first_item).select("key", "first.*")
    pairs = _join_with_salting(doc_keys, item_keys, "key").drop("key").distinct()
    confirmed_pairs = _confirmed_hits(pairs, seeds).select(
        "doc_tokens", "item_tokens", "confirmed"
    )
    hits = _join_with_salting(doc_windows, confirmed_pairs, "doc_tokens")
    if not every_item:
        return hits
    return _join_with_salting(
        checkpoint(hits, "window-hits"), item_windows, "item_tokens"
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, *, every_item: bool
) -> DataFrame:
    """Return all confirmed hits if ``every_item``, else at least one per contaminated document."""
    items = benchmark.select(
        "item_id", _hash_tokens(whole_text()).alias("tokens")
    ).distinct()
    items = with_columns_no_inline(items, item_hash=xxhash64("tokens"))
    item_seeds = _explode_seeds(items, seeds).select(
        "seed",
        "item_id",
        "item_hash",
        F.size("tokens").alias("item_size"),
        col("position").alias("item_position"),
        _context_tokens(seeds).alias("item_tokens"),
    )
    item_seeds = checkpoint(item_seeds, "benchmark-seeds")
    tokenised = select_keyed_texts(docs).select(
        *KEY, _hash_tokens(col("text")).alias("tokens")
    )
    doc_seeds = _apply_bloom_filter(
        _explode_seeds(tokenised, seeds), item_seeds
    ).select("seed", *KEY, "position", _context_tokens(seeds).alias("doc_tokens"))
    doc_seeds = checkpoint(doc_seeds, "corpus-seeds")
    hot_seeds = (
        item_seeds.groupBy("seed")
        .count()
        .where(col("count") > CROWDED_SEED)
        .select("seed")
    )
    if not (n_hot_seeds := hot_seeds.count()):
        return _confirmed_hits(_join_with_salting(doc_seeds, item_seeds, "seed"), seeds)
    cold_hits = _join_with_salting(
        doc_seeds, item_seeds.join(hot_seeds, "seed", "left_anti"), "seed"
    )
    hot_dfs = (
        lookup_join(df, hot_seeds, "seed", n_hot_seeds)
        for df in (doc_seeds, item_seeds)
    )
    return union_by_name(
        [
            _confirmed_hits(cold_hits, seeds),
            _find_hot_seed_hits(*hot_dfs, seeds, every_item),
        ]
    )


def _merge_hit_bitmaps(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Merge hit bitmaps per (document, item) pair with bitwise OR, in blocks of 64 item tokens.

    A hit spans at most two blocks, and only the merged blocks are shuffled.
    """
    group_cols = (*KEY, "item_id", "item_hash", "item_size")
    context_start = f"position + {seeds.surroundings.start}"
    shift = "item_position % 64"
    block_bits = f"array(shiftleft(confirmed, {shift}), shiftright(confirmed DIV 2, 63 - {shift}))"
    blocks = hits.selectExpr(
        "*", f"posexplode({block_bits}) AS (half, bits)"
    ).selectExpr(
        *group_cols,
        "item_position DIV 64 + half AS block",
        "bits",
        f"{context_start} + bit_count(~confirmed & (confirmed - 1)) AS first_token",
        f"{context_start} + length(bin(confirmed)) - 1 AS last_token",
    )
    span_aggs = F.min("first_token").alias("first_token"), F.max("last_token").alias(
        "last_token"
    )
    return (
        blocks.where("bits != 0")
        .groupBy(*group_cols, "block")
        .agg(bit_or("bits").alias("bits"), *span_aggs)
        .groupBy(*group_cols)
        .agg(F.sum(bit_count("bits")).alias("matched_tokens"), *span_aggs)
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping pair of document and ``benchmark`` item (item_id, text).

    Tokens are lowercased runs of letters and digits. An item shorter than the window must match
    exactly and in full; an item that is shorter than every mask, or has no text, never matches.
    The output has doc_id, text_hash, item_id, ``matched_tokens`` and ``coverage`` (the count and
    fraction of item tokens matched), and ``first_token`` and ``last_token`` (zero-based document
    positions across all overlaps).

    The corpus is scanned once, regardless of benchmark size. Only seeds that pass a Bloom filter
    are shuffled, each with a few context tokens, and the join is salted for frequent seeds.
    A phrase shared by many items, such as an instruction, is not compared with each of them.

    Duplicate rows in either input count once. Null ids are reported as null. Texts are never
    truncated, other columns are ignored, and null or empty texts and empty inputs produce no
    overlaps. All overlapping items are reported, so no tie-breaking is needed.
    """
    return (
        _merge_hit_bitmaps(_find_hits(docs, benchmark, seeds, every_item=True), seeds)
        .withColumn("coverage", col("matched_tokens") / col("item_size"))
        .drop("item_hash", "item_size")
    )


def compute_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Summarise ``find_overlaps`` per input row: doc_id, contaminated, n_items and max_coverage."""
    summary = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy(struct(*KEY).alias("key"))
        .agg(count("*").alias("n_items"), F.max("coverage").alias("max_coverage"))
    )
    doc_keys = select_keyed_texts(docs).select(struct(*KEY).alias("key"))
    return doc_keys.join(summary, "key", "left").selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "zeroifnull(max_coverage) AS max_coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_overlaps`` match, including rows with a null id.

    One matching item is enough, so the work per document does not grow with the items it overlaps.
    """
    contaminated_keys = (
        _find_hits(docs, benchmark, seeds, every_item=False).select(*KEY).distinct()
    )
    return join_findings(docs, contaminated_keys, "left_anti")
