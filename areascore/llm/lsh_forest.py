"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), as sorted tables."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from areascore.llm.tokens import RaggedArray, mix64
from areascore.operators.joins import SLICE, find_hot_keys, with_salt
from areascore.session import register_module_by_value

register_module_by_value(__name__)

LABELS_TYPE = "array<struct<root: long, path: int>>"
# Number of one-byte MinHash values in a label's path, below its root.
PATH_DEPTH = 4


@dataclass(frozen=True)
class LshForest:
    """An LSH forest in which each tree sorts sets by its own label, a sequence of MinHash values.

    Neighbours share at least the first ``root_depth`` values, which are hashed into the bucket key
    ``root``. A region (subtree) is split on the next value while it exceeds ``region_size`` sets.
    """

    trees: int = 28
    root_depth: int = 5
    region_size: int = 8

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.root_depth) ** self.trees

    def labels(self, sets: RaggedArray) -> pa.ListArray:
        """Compute one label per tree for each set of 64-bit hashes, as ``LABELS_TYPE``."""
        depth = self.root_depth + PATH_DEPTH
        salts = mix64(np.arange(1, self.trees * depth + 1, dtype=np.uint64))
        elements = (sets.values >> 32).astype(np.uint32) | 1
        non_empty = sets.sizes() > 0
        starts = sets.offsets[:-1][non_empty]
        signatures = np.zeros((len(sets), len(salts)), np.uint64)
        signatures[non_empty] = np.transpose(
            [
                np.minimum.reduceat(elements * factor, starts)
                for factor in salts.astype("u4") | 1
            ]
        )
        hashes = mix64(signatures + salts).reshape(-1, depth)
        roots = hashes[:, : self.root_depth].sum(axis=1).view(np.int64)
        paths = (
            hashes[:, self.root_depth :]
            .astype(np.uint8)
            .view(">i4")
            .astype(np.int32)
            .ravel()
        )
        labels = pa.StructArray.from_arrays([roots, paths], ["root", "path"])
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype="i4") * self.trees, labels
        )


def _common_prefix_length(other_path: Column) -> Column:
    """Return the common prefix length of ``path`` and ``other_path``, or null if either is null."""
    path_xor = col("path").bitwiseXOR(other_path)
    matches = (
        shiftrightunsigned(path_xor, 8 * level) == 0 for level in range(PATH_DEPTH)
    )
    return sum(is_match.cast("int") for is_match in matches)


def neighbourhoods(labelled: DataFrame, forest: LshForest) -> DataFrame:
    """Find candidate neighbours from (doc_id, labels), with one row per set and shared bucket.

    A set's region is the shallowest subtree that excludes the sets ``region_size`` positions away
    in the tree's sort order. Its ``neighbours`` (doc_id, common prefix depth) are the sets that
    follow it in that region. The next set is always included, which connects a bucket's regions.

    Buckets of at most ``region_size`` sets yield all pairs. Larger ones are flagged ``crowded``.
    A bucket that would overload a task is split by salting, differently in each tree.
    """
    entries = labelled.select("doc_id", inline("labels"))
    entries = with_salt(entries, "root", find_hot_keys(entries, "root"))
    window = Window.partitionBy("root", SLICE).orderBy(
        "path", xxhash64("root", "doc_id")
    )
    bucket_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collisions = entries.withColumn("members", count("*").over(bucket_window)).where(
        "members > 1"
    )
    region_size = forest.region_size
    entry = struct("doc_id", "path")
    windowed = collisions.select(
        "doc_id",
        "path",
        (col("members") > region_size).alias("crowded"),
        lag("path", region_size).over(window).alias("far_before"),
        lead("path", region_size).over(window).alias("far_after"),
        array(*(lead(entry, i).over(window) for i in range(1, region_size))).alias(
            "following"
        ),
    )
    split_depths = (
        _common_prefix_length(col(name)) + 1 for name in ("far_before", "far_after")
    )
    region_depth = greatest(lit(0), *split_depths)
    following = transform(
        array_compact("following"),
        lambda other: other.withField(
            "depth", _common_prefix_length(other["path"])
        ).dropFields("path"),
    )
    neighbours = F.filter(
        following, lambda other, i: (i == 0) | (other["depth"] >= region_depth)
    )
    return windowed.select("doc_id", "crowded", neighbours.alias("neighbours"))
