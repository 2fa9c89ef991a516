"""Exact-size random samples, splits and folds, without sorting or shuffling the rows.

Each row is assigned a 64-bit hash of its key. A few small histograms locate the hash thresholds
that give the target sizes, after which a row's split is a simple comparison. The result depends
only on the keys and the seed, never on order or partitioning. The input is scanned several times,
so pass a materialized or cached DataFrame.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, shiftright, struct

from areascore.operators.ordering import with_running_totals

SEED = 133
BITS_PER_PASS = 10

# Maps row counts per stratum to the sizes of all but the last split of each stratum.
SplitSizesFn = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


@dataclass
class _SplitBoundary:
    """The ``rank``-th smallest hash in a stratum among those with the leading bits ``prefix``."""

    stratum: int
    rank: int
    prefix: int = 0
    candidates: int = 0

    def narrow(self, histogram: Sequence[tuple[int, int]]) -> None:
        for prefix, count in histogram:
            if self.rank <= count:
                self.prefix, self.candidates = prefix, count
                return
            self.rank -= count


def _sampling_hash(key: str, namespace: str, seed: int) -> str:
    """Return SQL for a seeded hash of the key, which is collision-free for integer keys."""
    return f"xxhash64('{namespace}:{seed}', {key})"


def _histograms(hashes: DataFrame, shift: int) -> dict[int, list[tuple[int, int]]]:
    """Count by stratum and hash prefix; callers keep to ~1,000 bins per stratum or boundary."""
    counts = hashes.groupBy("stratum", shiftright("draw", shift)).count().collect()
    histograms = defaultdict(list)
    for stratum, prefix, count in sorted(counts):
        histograms[stratum].append((prefix, count))
    return histograms


def _assign_splits(
    rows: DataFrame, hash_expr: str, stratum: str | None, split_sizes: SplitSizesFn
) -> Column:
    """Return each row's zero-based split index."""
    stratum = stratum or "0"
    hashes = rows.selectExpr(f"{stratum} AS stratum", f"{hash_expr} AS draw")
    shift = 64 - BITS_PER_PASS
    histograms = _histograms(hashes, shift)
    totals = {
        stratum_id: sum(count for _, count in bins)
        for stratum_id, bins in histograms.items()
    }
    # A boundary is the first row after a split. A split that takes all remaining rows has none.
    bounds = [
        _SplitBoundary(stratum_id, end + 1)
        for stratum_id, sizes in split_sizes(totals).items()
        for end in accumulate(sizes)
        if end < totals[stratum_id]
    ]
    for bound in bounds:
        bound.narrow(histograms[bound.stratum])
    while bounds and shift:
        fits_one_pass = max(bound.candidates for bound in bounds) <= 1 << BITS_PER_PASS
        step = shift if fits_one_pass else min(shift, BITS_PER_PASS)
        candidate_filter = " OR ".join(
            f"stratum = {bound.stratum} AND shiftright(draw, {shift}) = {bound.prefix}L"
            for bound in bounds
        )
        shift -= step
        histograms = _histograms(hashes.where(candidate_filter), shift)
        for bound in bounds:
            bound.narrow(
                [
                    bucket
                    for bucket in histograms[bound.stratum]
                    if bucket[0] >> step == bound.prefix
                ]
            )
    indicators = [
        f"int({stratum} = {bound.stratum} AND {hash_expr} >= {bound.prefix}L)"
        for bound in bounds
    ]
    return expr(" + ".join(["0", *indicators]))


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return Fraction(fraction).limit_denominator(10**9)


def in_sample(rows: DataFrame, key: str, fraction: float, seed: int = SEED) -> Column:
    """Flag a uniform random sample of exactly ``round(fraction * n)`` of the n rows."""
    exact_fraction = _to_fraction(fraction)

    def get_split_sizes(totals: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            stratum_id: [round(exact_fraction * total)]
            for stratum_id, total in totals.items()
        }

    return (
        _assign_splits(rows, _sampling_hash(key, "sample", seed), None, get_split_sizes)
        == 0
    )


def in_holdout(
    rows: DataFrame, key: str, stratum: str, fraction: float, seed: int = SEED
) -> Column:
    """Flag ``ceil(fraction * n)`` rows, allocated across integer strata by largest remainder."""
    exact_fraction = _to_fraction(fraction)

    def get_split_sizes(totals: Mapping[int, int]) -> dict[int, list[int]]:
        n = sum(totals.values())
        holdout_size = math.ceil(exact_fraction * n)
        quotas = Counter({s: holdout_size * total // n for s, total in totals.items()})
        by_remainder = sorted(
            totals, key=lambda s: (-(holdout_size * totals[s] % n), s)
        )
        quotas.update(by_remainder[: holdout_size - quotas.total()])
        return {s: [quotas[s]] for s in totals}

    return (
        _assign_splits(
            rows, _sampling_hash(key, "holdout", seed), stratum, get_split_sizes
        )
        == 0
    )


def fold_number(
    rows: DataFrame, key: str, stratum: str | None, num_folds: int, seed: int = SEED
) -> Column:
    """Return a zero-based fold index; fold sizes differ by at most 1 overall and per stratum."""

    def get_split_sizes(totals: Mapping[int, int]) -> dict[int, list[int]]:
        offset, sizes = 0, {}
        for stratum_id, total in sorted(totals.items()):
            # Assign remainder rows round-robin, continuing where the previous stratum stopped.
            sizes[stratum_id] = [
                total // num_folds + ((fold - offset) % num_folds < total % num_folds)
                for fold in range(num_folds - 1)
            ]
            offset += total
        return sizes

    return _assign_splits(
        rows, _sampling_hash(key, "fold", seed), stratum, get_split_sizes
    )


def with_random_partner(rows: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add a ``partner`` struct containing another row; every row is a partner exactly once.

    Rows are ordered randomly and each is paired with the next, wrapping around at the end.
    """
    ranked = with_running_totals(
        rows.selectExpr("*", "0 AS _ring", "1 AS place"),
        ["_ring"],
        expr(_sampling_hash(key, "partner", seed)),
        ["place"],
    )
    partner = struct(*rows.columns).alias("partner")
    partners = ranked.select(expr("running_place - 1 AS _link"), partner)
    keyed = ranked.selectExpr(*rows.columns, "running_place % total_place AS _link")
    return keyed.join(partners, "_link").drop("_link")


def class_counts(rows: DataFrame) -> dict[int, int]:
    """Count rows per class code in the ``label`` column."""
    return dict(rows.groupBy("label").count().collect())


def with_balanced_weights(rows: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add ``class_rows`` and a ``weight`` that gives every class present the same total weight."""
    count_map = create_map(*(lit(value) for pair in counts.items() for value in pair))
    class_rows = count_map.cast("map<int, bigint>")[col("label")]
    weight = sum(counts.values()) / (len(counts) * class_rows)
    return rows.withColumns({"class_rows": class_rows, "weight": weight})
