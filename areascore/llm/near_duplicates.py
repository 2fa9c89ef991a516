"""Near-duplicate detection using LSH forest candidates verified by exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    inline,
    min_by,
    row_number,
    size,
    struct,
    xxhash64,
)

from areascore.frames import union_by_name
from areascore.llm.corpus import KEY, checkpoint, join_findings, select_keyed_texts
from areascore.llm.lsh_forest import LABELS_TYPE, LshForest, neighbourhoods
from areascore.llm.tokens import split_batches, split_words
from areascore.operators.adjacency import find_connected_components
from areascore.operators.joins import SLICE, find_hot_keys, lookup_join, salted_join
from areascore.session import register_module_by_value

register_module_by_value(__name__)

# Neighbours verified per document in the first pass; enough to connect almost every group.
INITIAL_ATTEMPTS = 3


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], shingle_words: int, forest: LshForest
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        shingle_sets = split_words(docs["text"]).shingles(shingle_words).distinct()
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.row(i))
            for i in range(len(shingle_sets))
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text_hash": docs["text_hash"],
                "n_shingles": shingle_sets.sizes(),
                "set_hash": pa.array(digests, pa.binary()),
                "labels": forest.labels(shingle_sets),
            }
        )


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        shingle_sets = split_words(docs["text"]).shingles(shingle_words).distinct()
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "shingles": shingle_sets.to_arrow()}
        )


class _ComponentLinker:
    """Verifies (doc_id, other_id) pairs on full shingle sets and tracks connected components."""

    def __init__(self, shingle_sets: DataFrame, threshold_pct: int):
        self.sets = shingle_sets
        self.percent = threshold_pct
        self.links: list[DataFrame] = []
        self.components = shingle_sets.selectExpr(
            "doc_id AS cell", "doc_id AS region_id"
        ).where("false")

    def with_component(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        joined = df.join(self.components.toDF(id_col, output_col), id_col, "left")
        return joined.withColumn(output_col, coalesce(output_col, id_col))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that span two components, since only those can cause a merge."""
        labelled = self.with_component(
            self.with_component(pairs, "doc_id", "one"), "other_id", "other"
        )
        return labelled.where("one != other").select(*pairs.columns)

    def confirm(self, pairs: DataFrame) -> None:
        canonical_pairs = pairs.selectExpr(
            "least(doc_id, other_id) AS doc_id",
            "greatest(doc_id, other_id) AS other_id",
        )
        candidates = checkpoint(self.apart(canonical_pairs.distinct()), "pairs")
        if candidates.isEmpty():
            return
        other_sets = self.sets.toDF("other_id", "other_shingles")
        intersection_size = size(array_intersect("shingles", "other_shingles")).cast(
            "long"
        )
        total_size = size("shingles").cast("long") + size("other_shingles")
        edges = (
            candidates.join(self.sets, "doc_id")
            .join(other_sets.join(candidates, "other_id", "left_semi"), "other_id")
            .where(
                (100 + self.percent) * intersection_size >= self.percent * total_size
            )
            .selectExpr("doc_id AS cell", "other_id AS neighbour")
        )
        edges = checkpoint(edges, "links")
        if not edges.isEmpty():
            self.links.append(edges)
            self.components = find_connected_components(union_by_name(self.links))


def _select_prefix_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Select each set's prefix: shingles that could be the rarest it shares with a similar set.

    The overlap of two sets is bounded by the number of shingles from their rarest shared one
    onward, in ascending frequency order. This gives ``reach``, the other set's maximum size.
    """
    exploded = shingle_sets.selectExpr(
        "doc_id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_counts = checkpoint(
        exploded.groupBy("shingle").count().where("count > 1"), "shingle-counts"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    return (
        lookup_join(exploded, shared_counts, "shingle", shared_counts.count())
        .withColumn("rest", row_number().over(frequency_window))
        .where(f"100L * rest >= {threshold_pct}L * size")
        .withColumn(
            "reach", expr(f"{100 + threshold_pct}L * rest DIV {threshold_pct} - size")
        )
        .select("shingle", "doc_id", "size", "reach")
    )


def _link_hot_buckets(linker: _ComponentLinker, hot_bucket_docs: DataFrame) -> None:
    """Use exact prefix filtering to add cross-component edges that LSH may miss in hot buckets.

    Each set is joined to every other component once per prefix shingle, rather than to each of its
    members. The best candidate member is verified first, and the others only if that fails.
    """
    prefixes = _select_prefix_shingles(
        linker.sets.join(hot_bucket_docs, "doc_id", "left_semi"), linker.percent
    )
    prefixes = checkpoint(
        linker.with_component(prefixes, "doc_id", "component"), "rare-shingles"
    )
    prefix_index = prefixes.where("reach >= size").select(
        "shingle",
        col("doc_id").alias("other_id"),
        *(col(name).alias(f"other_{name}") for name in ("component", "size", "reach")),
    )
    component_bounds = prefix_index.groupBy("shingle", "other_component").agg(
        expr("max(struct(other_reach, other_id)).other_id AS other_id"),
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    component_bounds = checkpoint(component_bounds, "component-bounds")
    size_filter = "other_size <= least(size, reach) AND size <= other_reach"
    candidates = (
        lookup_join(prefixes, component_bounds, "shingle", component_bounds.count())
        .where(f"component != other_component AND {size_filter}")
        .selectExpr(
            "shingle",
            "doc_id",
            "size",
            "reach",
            "other_id",
            "other_component AS wanted",
        )
    )
    candidates = checkpoint(candidates, "leads")
    if candidates.isEmpty():
        return
    linker.confirm(candidates)
    candidates = checkpoint(linker.apart(candidates).drop("other_id"), "leads")
    member_pairs = lookup_join(prefix_index, candidates, "shingle", candidates.count())
    linker.confirm(member_pairs.where(f"other_component = wanted AND {size_filter}"))


def _find_connected_components(
    texts: DataFrame,
    distinct_sets: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    forest: LshForest,
) -> DataFrame:
    """Return the component_id of each distinct shingle set, represented by its smallest doc_id."""
    neighbours = checkpoint(neighbourhoods(distinct_sets, forest), "neighbourhoods")
    candidate_keys = distinct_sets.join(
        neighbours.select("doc_id").distinct(), "doc_id"
    ).select(*KEY)
    candidate_texts = join_findings(texts, candidate_keys, "left_semi").dropDuplicates(
        ["doc_id"]
    )
    shingle_fn = partial(_compute_shingles, shingle_words=shingle_words)
    shingle_sets = candidate_texts.mapInArrow(
        shingle_fn, "doc_id long, shingles array<long>"
    )
    linker = _ComponentLinker(checkpoint(shingle_sets, "shingles"), threshold_pct)
    pairs = neighbours.select("doc_id", inline("neighbours").alias("other_id", "depth"))
    tiebreaker = xxhash64("doc_id", "other_id")
    depth_window = Window.partitionBy("doc_id").orderBy(desc("depth"), tiebreaker)
    linker.confirm(
        pairs.withColumn("n", dense_rank().over(depth_window)).where(
            f"n <= {INITIAL_ATTEMPTS}"
        )
    )
    linker.confirm(pairs)
    hot_bucket_docs = neighbours.where("crowded").select("doc_id").distinct()
    if not hot_bucket_docs.isEmpty():
        _link_hot_buckets(linker, hot_bucket_docs)
    representatives = distinct_sets.select("doc_id", "set_hash")
    return linker.with_component(representatives, "doc_id", "component_id").drop(
        "doc_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return one row per doc_id with text_hash, n_rows, n_shingles, component_id and kept.

    Two documents match if their word shingle sets have a Jaccard similarity of at least
    ``threshold_pct`` percent. Text shorter than ``shingle_words`` forms a single shingle, and text
    with no words matches nothing. component_id is the smallest doc_id in the connected component
    of matches, and that document is flagged ``kept``.

    Identical sets are deduplicated first. LSH candidates are then verified, the nearest first and
    the rest only if still unconnected. An exact search covers buckets too large to compare all
    pairs. There are no false positives. The false negative rate is ``forest.miss_probability``:
    1.5e-5 at a similarity of 0.8 and 1e-11 at 0.9 with the default forest.

    When ``n_rows`` rows share a doc_id, the text with the smallest hash represents the document.
    Rows with a null doc_id are skipped. Null text has no words, long text is not truncated, other
    columns are ignored, and empty input produces no rows.
    """
    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    sketches = texts.mapInArrow(
        partial(_compute_sketches, shingle_words=shingle_words, forest=forest),
        f"doc_id long, text_hash long, n_shingles long, set_hash binary, labels {LABELS_TYPE}",
    )
    representative = min_by(struct(*sketches.columns[1:]), "text_hash").alias("first")
    sketches = sketches.groupBy("doc_id").agg(
        count("*").alias("n_rows"), representative
    )
    sketches = checkpoint(sketches.select("doc_id", "n_rows", "first.*"), "sketches")
    representative = min_by(struct(*KEY, "labels"), "doc_id").alias("first")
    distinct_sets = (
        sketches.where("n_shingles > 0").groupBy("set_hash").agg(representative)
    )
    distinct_sets = checkpoint(
        distinct_sets.select("set_hash", "first.*"), "distinct-sets"
    )

    components = _find_connected_components(
        texts, distinct_sets, shingle_words, threshold_pct, forest
    )
    members = sketches.drop("labels")
    groups = (
        salted_join(
            members, components, "set_hash", find_hot_keys(members, "set_hash"), "left"
        )
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", col("component_id") == col("doc_id"))
        .drop("set_hash", SLICE)
    )
    return checkpoint(groups, "groups")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, plus rows with a null doc_id."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold_pct, forest)
    duplicate_ids = groups.where("NOT kept OR n_rows > 1").select("doc_id")
    unique_docs = join_findings(docs, duplicate_ids, "left_anti", on=["doc_id"])
    multi_row_keys = groups.where("kept AND n_rows > 1").select(*KEY)
    if multi_row_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_findings(docs, multi_row_keys, "left_semi").dropDuplicates(["doc_id"])
    )
