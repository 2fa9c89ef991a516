"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF). It excludes common
terms, which appear in every text, and the rarest, which are mostly typos. A text's signature is the
hash of its sorted, distinct lexicon terms. Changing one term changes the signature, so the
fingerprint adds signatures over random lexicon subsets, each unaffected by edits outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    expm1,
    get,
    log,
    lower,
    size,
    transform,
    when,
    xxhash64,
)

from areascore.llm.corpus import checkpoint, get_unused_column_name, whole_text
from areascore.llm.tokens import (
    RaggedArray,
    map_slices,
    mix64,
    sizes_to_offsets,
    split_batches,
    split_terms,
)
from areascore.operators.joins import find_hot_keys, salted_join
from areascore.session import register_module_by_value

register_module_by_value(__name__)

BROADCAST_TERMS = 3_000_000
# The subsets form LADDERS independent nested chains, where each subset is a random half of the
# previous one. This gives texts of any length some subsets that contain only a few of their terms.
LADDERS = 8
HALVINGS = 12
# Texts with fewer lexicon terms use all their terms, to avoid false matches between short texts.
FEWEST_TERMS = 8


@dataclass(frozen=True)
class Lexicon:
    """A checkpointed table of ``term`` hashes, also broadcast if it has at most BROADCAST_TERMS."""

    terms: DataFrame
    broadcast: Broadcast[pd.Index] | None


def _distinct_terms(texts: pa.Array) -> RaggedArray:
    return split_terms(texts).hashes.distinct()


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, 16 << 20):
        term_arrays = [
            _distinct_terms(chunk["text"]).values for chunk in split_batches([docs])
        ]
        terms, counts = np.unique(
            np.concatenate(term_arrays).view(np.int64), return_counts=True
        )
        yield pa.record_batch({"term": terms, "documents": counts})


def fit_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 11.5
) -> Lexicon:
    """Build a lexicon of the terms with an IDF between ``min_idf`` and ``max_idf``, inclusive.

    IDF is ln(total rows / rows containing the term), counting duplicate and empty rows. The default
    range covers document frequencies from about 1 in 20 to 1 in 100,000.
    """
    texts = docs.select(whole_text().alias("text"))
    counts = texts.mapInArrow(
        _count_document_frequencies, "term long, documents long"
    ).groupBy("term")
    idf = counts.agg(log(docs.count() / F.sum("documents")).alias("idf"))
    terms = checkpoint(
        idf.where(col("idf").between(min_idf, max_idf)).select("term"), "lexicon"
    )
    if terms.count() > BROADCAST_TERMS:
        return Lexicon(terms, None)
    index = pd.Index(terms.toArrow()["term"].to_numpy())
    return Lexicon(terms, docs.sparkSession.sparkContext.broadcast(index))


def subset_depths(terms: np.ndarray, chain_idx: int) -> np.ndarray:
    """Return the number of nested subsets in the given chain that contain each term."""
    hashes = mix64(terms + chain_idx + 1) | 1 << HALVINGS
    return np.bitwise_count(~hashes & (hashes - 1))


def _compute_signatures(lexicon: pd.Index, texts: pa.Array) -> pa.ListArray:
    terms = _distinct_terms(texts)
    in_lexicon = lexicon.get_indexer(terms.values.view(np.int64)) >= 0
    terms = terms.where(
        in_lexicon | terms.spread(terms.where(in_lexicon).sizes() < FEWEST_TERMS)
    )
    # A set's hash is mix64 of the sum of its terms, so nested subsets can share a cumulative sum.
    sums = np.zeros((LADDERS, len(terms), HALVINGS + 1), np.uint64)
    row_ends = terms.row_numbers() * (HALVINGS + 1) + HALVINGS
    for chain_idx, chain_sums in enumerate(sums):
        np.add.at(
            chain_sums.ravel(),
            row_ends - subset_depths(terms.values, chain_idx),
            terms.values,
        )
    nested_sums = np.cumsum(sums, axis=2)[:, :, ::-1]
    subset_sums = np.hstack([nested_sums[0, :, :1], *nested_sums[:, :, 1:]])
    signatures = mix64(
        subset_sums + np.arange(1, subset_sums.shape[1] + 1, dtype=np.uint64)
    )
    keep_mask = subset_sums != 0
    keep_mask[:, 0] = True
    return RaggedArray(
        signatures[keep_mask], sizes_to_offsets(keep_mask.sum(axis=1))
    ).to_arrow()


def _compute_signatures_from_terms(texts: pa.Array, listed: pa.Array) -> pa.Array:
    lexicon = pd.Index(listed.flatten().unique().to_numpy())
    return map_slices(partial(_compute_signatures, lexicon), texts)


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    return map_slices(lambda chunk: _distinct_terms(chunk).to_arrow(), texts)


def with_fingerprint(
    docs: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "signatures"
) -> DataFrame:
    """Set the column ``name`` to the fingerprint of ``text``, an array of 64-bit signatures.

    The first signature covers the full lexicon, followed by one per subset that contains a term of
    the text. Signatures differ across subsets, so an equi-join on them finds similar texts. The
    fingerprint depends only on the text, and all texts without terms share the same fingerprint.

    Null texts are treated as empty and long texts are not truncated. All rows and other columns are
    preserved, including duplicates and rows with a null id. Empty input produces empty output.

    A lexicon too large to broadcast is joined to the terms of the distinct texts instead.
    """
    text_col = whole_text(text)
    if lexicon_bc := lexicon.broadcast:
        signature_udf = arrow_udf(
            lambda texts: map_slices(
                partial(_compute_signatures, lexicon_bc.value), texts
            ),
            "array<long>",
        )
        return docs.withColumn(name, signature_udf(text_col))
    join_key = get_unused_column_name(docs, "text_hash")
    terms_col = get_unused_column_name(docs, "listed")
    terms = explode(arrow_udf(_extract_term_lists, "array<long>")(text_col)).alias(
        "term"
    )
    doc_terms = checkpoint(
        docs.select(xxhash64(text_col).alias(join_key), terms).distinct(), "terms"
    )
    matched = salted_join(
        doc_terms, lexicon.terms, "term", find_hot_keys(doc_terms, "term")
    )
    term_lists = matched.groupBy(join_key).agg(collect_list("term").alias(terms_col))
    signature_udf = arrow_udf(_compute_signatures_from_terms, "array<long>")
    joined = docs.join(
        checkpoint(term_lists, "term-lists"),
        xxhash64(text_col) == col(join_key),
        "left",
    )
    return joined.withColumn(name, signature_udf(text_col, terms_col)).drop(
        join_key, terms_col
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    At similarity J, each chain has -log2(1 - J) matching subsets on average. Identical
    fingerprints score 1, and fingerprints with no signature in common score 0.
    """
    n_matching = size(array_intersect(left, right))
    estimate = -expm1(-math.log(2) * n_matching / LADDERS)
    return when(get(left, 0) == get(right, 0), 1.0).otherwise(estimate)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format the signatures as a colon-separated hexadecimal string."""
    return lower(array_join(transform(fingerprint, lambda value: F.hex(value)), ":"))
