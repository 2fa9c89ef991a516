"""A Kneser-Ney trigram model of arbitrary size, stored as a sharded Elias-Fano trie.

No word or n-gram is pruned, and no machine holds more than one shard at a time: both fitting and
scoring partition trigrams by their middle word. Very frequent words are split across shards by next
word and their counts are aggregated globally, so the model does not depend on the sharding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    nullif,
)

from areascore.frames import get_shuffle_partitions, union_by_name
from areascore.llm.corpus import checkpoint, select_keyed_texts, store, whole_text
from areascore.llm.ngram_blocks import (
    BOUNDARY,
    WordIds,
    count_trigrams,
    pack_block,
    positions_by_key,
    unpack_block,
    hash_words,
)
from areascore.llm.ngram_tallies import (
    WORD_COUNT_FIELDS,
    ContextCounts,
    ShardCounts,
    WordCounts,
    count_continuations,
    sum_by_context,
)
from areascore.llm.ngram_trie import (
    Trie,
    compute_backoff_weights,
    build_trie,
    read_file,
    write_file,
)
from areascore.llm.tokens import mix64, sizes_to_offsets, split_batches
from areascore.session import register_module_by_value
from areascore.sources import storage

register_module_by_value(__name__)

# Maximum number of top-frequency words to broadcast with their counts. The remaining words are
# still part of the model, but are looked up in storage.
BROADCAST_WORDS = 1 << 20
BLOCK_TEXT_BYTES = 4 << 20
LOOKUPS_AT_ONCE = 1 << 18
ANSWERS_AT_ONCE = 1 << 19
ROOTS_PER_SHARD = 4
_NO_ID = -(1 << 63)
_SUMS = ("n_tokens", "n_known", "base_score", "score")
# Scores are shuffled as fixed-point integers, which compress well and sum identically in any order.
_BASE_UNIT, _SCORE_UNIT = -(2.0**-32), -(2.0**-12)
_BLOCKS = "shard long, block binary"
_DRAFTS = (
    f"shard long, contexts array<struct<{_BLOCKS}>>, "
    "words array<struct<word long, followers long, total long>>, rare array<long>"
)


@dataclass(frozen=True)
class ModelSummary:
    """Summary statistics and parameters of a stored model."""

    train_tokens: int
    distinct_tokens: int
    frequent_from: int
    shard_tokens: int
    discount: float

    @property
    def shards(self) -> int:
        return self.train_tokens // self.shard_tokens + 1

    @property
    def unigram_total(self) -> int:
        """The add-one smoothing denominator, including one count for unknown words."""
        return self.train_tokens + self.distinct_tokens + 1


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, BLOCK_TEXT_BYTES):
        words, counts = np.unique(hash_words(docs["text"]).values, return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _pack_blocks_by_key(
    rows: np.ndarray, keys: np.ndarray, **routing_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the columns of ``rows`` into one ``block`` per key, with that key's routing values."""
    groups = list(positions_by_key(keys))
    first_indices = [indices[0] for indices in groups]
    columns = {name: values[first_indices] for name, values in routing_columns.items()}
    blocks = pa.array(
        [pack_block(rows.take(indices, axis=1)) for indices in groups], pa.binary()
    )
    return pa.record_batch({**columns, "block": blocks})


def _route_counts(
    batches: Iterable[pa.RecordBatch], summary: ModelSummary, ids: WordIds
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches, BLOCK_TEXT_BYTES):
        trigrams = count_trigrams(*ids.trigrams(hash_words(docs["text"]).values))
        trigrams[0], shards = np.divmod(trigrams[0], summary.shards)
        yield _pack_blocks_by_key(trigrams, shards, shard=shards)


def _repartition_by_shard(blocks: DataFrame, summary: ModelSummary) -> DataFrame:
    num_partitions = min(get_shuffle_partitions(blocks), summary.shards)
    return blocks.repartitionById(
        num_partitions, col("shard").cast("int")
    ).sortWithinPartitions("shard")


def _group_blocks_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each shard with its unpacked blocks. The partition must be sorted by shard."""
    rows = (
        row
        for b in batches
        for row in zip(b["shard"].to_pylist(), b["block"], strict=True)
    )
    for shard, group in groupby(rows, itemgetter(0)):
        yield shard, (unpack_block(block.as_py()) for _, block in group)


def _concat_blocks(
    blocks: Iterable[np.ndarray], min_columns: int
) -> Iterator[np.ndarray]:
    """Concatenate blocks into chunks of at least ``min_columns`` columns; the last may be smaller."""
    buffer, num_columns = [], 0
    for block in blocks:
        buffer.append(block)
        num_columns += block.shape[1]
        if num_columns >= min_columns:
            chunk = np.hstack(buffer)
            buffer = []
            num_columns = 0
            yield chunk
    if buffer:
        chunk, buffer = np.hstack(buffer), []
        yield chunk


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard}.trie"


def _stage_shards(
    batches: Iterable[pa.RecordBatch], summary: ModelSummary, ids: WordIds, scratch: str
) -> Iterator[pa.RecordBatch]:
    """Stage each shard's trigram counts in ``scratch`` and emit its partial counts for split words.

    Partial context counts are routed to the shard that stores the context's two words as a bigram.
    Next words whose counts are not broadcast are listed in ``rare``.
    """
    for shard, blocks in _group_blocks_by_shard(batches):
        trigrams = np.empty((4, 0), np.int64)
        for chunk in _concat_blocks(blocks, 2 * summary.shard_tokens):
            trigrams = count_trigrams(*np.hstack([trigrams, chunk]))
        write_file(pack_block(trigrams), f"{scratch}/{shard}")
        words = ids.word_of_root(trigrams[0] * summary.shards + shard)
        is_split = ids.is_split(words)
        words, prev_words, next_words, counts = words[is_split], *trigrams[1:, is_split]
        partial_counts, _ = sum_by_context(
            np.stack([words, prev_words, np.ones_like(counts), counts])
        )
        target_shards = ids.roots(partial_counts[1], partial_counts[0]) % summary.shards
        partial_counts = np.vstack([partial_counts, np.full_like(target_shards, shard)])
        arrays = {
            "contexts": _pack_blocks_by_key(
                partial_counts, target_shards, shard=target_shards
            ).to_struct_array(),
            "words": pa.StructArray.from_arrays(
                count_continuations(words, next_words), WORD_COUNT_FIELDS
            ),
            "rare": pa.array(pd.unique(trigrams[2, ~ids.is_frequent(trigrams[2])])),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in arrays.items()
        }
        yield pa.record_batch({"shard": [shard], **row})


def _aggregate_context_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each context's partial counts and send the total to its source and bigram shards."""
    for shard, blocks in _group_blocks_by_shard(batches):
        partial_counts = np.hstack(list(blocks))
        totals, context_idx = sum_by_context(partial_counts[:-1])
        bigram_idx = np.flatnonzero(totals[0] != BOUNDARY)
        target_shards = np.append(partial_counts[-1], np.full(len(bigram_idx), shard))
        yield _pack_blocks_by_key(
            totals[:, np.append(context_idx, bigram_idx)],
            target_shards,
            shard=target_shards,
        )


def _route_rare_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards, *rows = (batch[name].to_numpy() for name in ("shard", "word", "count"))
        yield _pack_blocks_by_key(np.stack(rows), shards, shard=shards)


def _concat_blocks_with_height(blocks: list[np.ndarray], height: int) -> np.ndarray:
    return np.hstack(
        [np.empty((height, 0), np.int64), *(b for b in blocks if len(b) == height)]
    )


def _compute_unigram_probs(
    words: np.ndarray, rare: np.ndarray, summary: ModelSummary, ids: WordIds
) -> np.ndarray:
    """Return unigram probabilities. ``rare`` has rows (word, count) for non-broadcast words."""
    rare_counts = np.append(rare[1], 0)[pd.Index(rare[0]).get_indexer(words)]
    return (ids.frequent_count(words) + rare_counts + 1) / summary.unigram_total


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    summary: ModelSummary,
    ids: WordIds,
    split_words: WordCounts,
    scratch: str,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    """Write each shard's trie. Input blocks hold rare word counts (2 rows) or context counts (4)."""
    for shard, block_iter in _group_blocks_by_shard(batches):
        blocks = list(block_iter)
        unigram_fn = partial(
            _compute_unigram_probs,
            rare=_concat_blocks_with_height(blocks, 2),
            summary=summary,
            ids=ids,
        )
        context_counts = ContextCounts(_concat_blocks_with_height(blocks, 4))
        global_counts = ShardCounts(
            shard, summary.shards, ids, split_words, context_counts
        )
        trigrams = unpack_block(read_file(f"{scratch}/{shard}"))
        trie = build_trie(trigrams, unigram_fn, global_counts, summary.discount)
        write_file(trie.view(np.uint8), _shard_uri(folder, shard))
        yield pa.record_batch({"shard": [shard], "tokens": [trigrams[3].sum()]})


def _write_shards(
    texts: DataFrame,
    vocabulary: DataFrame,
    summary: ModelSummary,
    ids: WordIds,
    folder: str,
) -> tuple[DataFrame, WordCounts]:
    """Count trigrams per shard, aggregate the counts that span shards, then write the tries."""
    spark = texts.sparkSession
    with storage.scratch_scope(spark):
        scratch = storage.qualify_path(spark, storage.scratch_folder(spark, "trigrams"))
        model_kwargs = {"summary": summary, "ids": ids, "scratch": scratch}
        routed = texts.mapInArrow(
            partial(_route_counts, summary=summary, ids=ids), _BLOCKS
        )
        staged = _repartition_by_shard(routed, summary).mapInArrow(
            partial(_stage_shards, **model_kwargs), _DRAFTS
        )
        staged = checkpoint(staged, "shard-drafts")
        sum_exprs = (F.sum(name).alias(name) for name in WORD_COUNT_FIELDS[1:])
        word_counts = staged.select(inline("words")).groupBy("word").agg(*sum_exprs)
        split_words = WordCounts(store(word_counts, f"{folder}/split_words"))
        partial_counts = _repartition_by_shard(
            staged.select(inline("contexts")), summary
        )
        rare_words = staged.select("shard", explode("rare").alias("word"))
        rare_words = rare_words.join(
            vocabulary.hint("merge"), "word"
        ).sortWithinPartitions("shard")
        # An empty block ensures a shard is built even if it needs no data from other shards.
        empty_block = lit(pack_block(np.empty((4, 0), np.int64))).alias("block")
        blocks = [
            staged.select("shard", empty_block),
            partial_counts.mapInArrow(_aggregate_context_counts, _BLOCKS),
            rare_words.mapInArrow(_route_rare_counts, _BLOCKS),
        ]
        build_fn = partial(
            _build_shards, **model_kwargs, split_words=split_words, folder=folder
        )
        shard_sizes = _repartition_by_shard(union_by_name(blocks), summary).mapInArrow(
            build_fn, "shard long, tokens long"
        )
        return store(shard_sizes, f"{folder}/shard_sizes"), split_words


def _route_lookups(
    batches: Iterable[pa.RecordBatch], ids: WordIds, loads: Broadcast, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Route lookups to tasks. To limit skew, shards span tasks in proportion to their token counts."""
    task_bounds = sizes_to_offsets(loads.value + 1) * (tasks / (loads.value + 1).sum())
    for docs in split_batches(batches, BLOCK_TEXT_BYTES):
        hashes = hash_words(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        lookups = np.stack([*ids.trigrams(hashes.values), hashes.spread(doc_ids)])
        lookups[0], shards = np.divmod(lookups[0], len(loads.value))
        salts = hashes.spread(mix64(doc_ids.view(np.uint64)) / 2.0**64)
        target_tasks = (
            task_bounds[shards] + salts * np.diff(task_bounds)[shards]
        ).astype(np.int64)
        yield _pack_blocks_by_key(
            lookups, target_tasks + shards, task=target_tasks, shard=shards
        )


def _sum_lookup_results(answers: np.ndarray) -> np.ndarray:
    """Sum lookup results by (doc_id, word)."""
    table = pa.table(list(answers), names=["doc_id", "word", *_SUMS])
    groups = table.group_by(["doc_id", "word"], use_threads=False)
    return np.stack(groups.aggregate([(name, "sum") for name in _SUMS]).columns)


def _score_lookups(
    trie: Trie | None,
    shard: int,
    lookups: np.ndarray,
    summary: ModelSummary,
    ids: WordIds,
    split_words: WordCounts,
) -> np.ndarray:
    """Return rows (doc_id, word, *_SUMS). A nonzero word marks a rare word scored as unseen.

    Each token of a text is the middle word of exactly one trigram, so the shards also supply the
    unigram metrics.

    A root of a split word only stores the contexts seen with its own next words. The back-off
    weight of such a context is therefore applied one token earlier, where that context is the
    bigram, and left out of the root's score. The total for a text is unchanged.
    """
    roots, prev_words, next_words, doc_ids = lookups
    if trie:
        scores, has_bigram, counts, weights, next_weights = trie.look_up(
            roots, prev_words, next_words
        )
    else:
        scores = 0.0
        has_bigram = np.zeros(len(roots), bool)
        counts = 0
        weights = 0.0
        next_weights = 0.0
    root_idx, unique_roots = pd.factorize(roots * summary.shards + shard)
    words = ids.word_of_root(unique_roots)
    continuation_counts = split_words.of(words)
    word_counts = ids.frequent_count(words)
    root_weights = np.log10(
        compute_backoff_weights(*continuation_counts, summary.discount)
    )
    # The start-of-text context has no preceding token. It has the same next words as BOUNDARY.
    start_counts = np.where(ids.is_split(words) & (words == BOUNDARY), word_counts, 0)
    start_weights = np.log10(
        compute_backoff_weights(continuation_counts[0], start_counts, summary.discount)
    )
    scores = (
        scores
        + np.where(counts == 0, root_weights[root_idx], 0)
        + np.where(ids.is_split(words)[root_idx], start_weights[root_idx] - weights, 0)
        + np.where(ids.is_split(next_words) & (next_words != BOUNDARY), next_weights, 0)
    )
    counts = np.maximum(counts, word_counts[root_idx])
    unigram_scores = np.log10(
        (ids.frequent_count(next_words) + 1) / summary.unigram_total
    )
    rows = [
        doc_ids,
        np.where(has_bigram | ids.is_frequent(next_words), 0, next_words),
        np.ones_like(roots),
        counts > 0,
        np.rint(np.log10((counts + 1) / summary.unigram_total) / _BASE_UNIT),
        np.rint((scores + np.where(has_bigram, 0, unigram_scores)) / _SCORE_UNIT),
    ]
    return _sum_lookup_results(np.stack(rows, dtype=np.int64, casting="unsafe"))


def _process_lookups(
    batches: Iterable[pa.RecordBatch],
    summary: ModelSummary,
    ids: WordIds,
    split_words: WordCounts,
    loads: Broadcast,
    folder: str,
    tasks: int,
) -> Iterator[pa.RecordBatch]:
    """Score and pre-aggregate lookups across the task's shards, emitting blocks routed by doc_id."""

    def iter_results() -> Iterator[np.ndarray]:
        for shard, blocks in _group_blocks_by_shard(batches):
            trie = Trie(_shard_uri(folder, shard)) if loads.value[shard] else None
            for lookups in _concat_blocks(blocks, LOOKUPS_AT_ONCE):
                yield _score_lookups(trie, shard, lookups, summary, ids, split_words)

    for sums in map(
        _sum_lookup_results, _concat_blocks(iter_results(), ANSWERS_AT_ONCE)
    ):
        target_tasks = (mix64(sums[0].view(np.uint64)) % tasks).view(np.int64)
        yield _pack_blocks_by_key(sums, target_tasks, task=target_tasks)


def _aggregate_lookup_results(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        unpack_block(block.as_py()) for batch in batches for block in batch["block"]
    )
    for *keys_and_counts, base_scores, scores in map(
        _sum_lookup_results, _concat_blocks(blocks, ANSWERS_AT_ONCE)
    ):
        columns = [*keys_and_counts, base_scores * _BASE_UNIT, scores * _SCORE_UNIT]
        yield pa.record_batch(columns, names=["doc_id", "word", *_SUMS])


def _summarise_vocabulary(
    vocabulary: DataFrame, shard_tokens: int, discount: float
) -> ModelSummary:
    """Summarise the vocabulary using power-of-two count buckets, collecting at most 64 rows."""
    buckets = vocabulary.groupBy(length(F.bin("count")).alias("bits")).agg(
        count("*").alias("words"), F.sum("count").alias("tokens")
    )
    train_tokens = 0
    distinct_tokens = 0
    min_frequent_count = 1
    for bucket in sorted(buckets.collect(), reverse=True):
        train_tokens += bucket.tokens
        distinct_tokens += bucket.words
        if distinct_tokens > BROADCAST_WORDS:
            min_frequent_count = max(min_frequent_count, 1 << bucket.bits)
    return ModelSummary(
        train_tokens, distinct_tokens, min_frequent_count, shard_tokens, discount
    )


def _build_word_ids(vocabulary: DataFrame, summary: ModelSummary) -> WordIds:
    frequent_words = vocabulary.where(
        f"count >= {summary.frequent_from} OR word = {BOUNDARY}"
    ).toArrow()
    hashes = frequent_words["word"].to_numpy()
    counts = frequent_words["count"].to_numpy()
    if not summary.train_tokens:
        hashes = np.array([BOUNDARY])
        counts = np.array([0])
    order = np.lexsort([hashes, -counts, hashes != BOUNDARY])
    tokens_per_root = summary.shard_tokens // ROOTS_PER_SHARD + 1
    return WordIds(
        vocabulary.sparkSession.sparkContext,
        hashes[order],
        counts[order],
        tokens_per_root,
    )


@dataclass(frozen=True)
class NgramModel:
    """A trigram model in a directory shared by all executors: mounted, or on HDFS, S3 or GCS.

    Text is tokenised by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
    """

    folder: str
    summary: ModelSummary
    vocabulary: DataFrame
    shard_sizes: DataFrame
    ids: WordIds
    split_words: WordCounts

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        discount: float = 0.9,
        shard_tokens: int = 1 << 20,
    ) -> NgramModel:
        """Train on the text of every row, including duplicates, and save the model.

        Trigrams are interpolated with continuation-count bigrams, and those with add-one smoothed
        unigrams. Scores are exact apart from 8-bit quantisation error.

        Building a shard takes about 200 bytes of memory per token. A model trained on empty input
        assigns probability 1 to every token.
        """
        spark = docs.sparkSession
        folder = storage.qualify_path(
            spark, folder or storage.scratch_folder(spark, "ngram-model")
        )
        texts = docs.select(whole_text().alias("text"))
        counts = texts.mapInArrow(_count_words, "word long, count long").groupBy("word")
        vocabulary = store(
            counts.agg(F.sum("count").alias("count")), f"{folder}/vocabulary"
        )
        summary = _summarise_vocabulary(vocabulary, shard_tokens, discount)
        ids = _build_word_ids(vocabulary, summary)
        shard_sizes, split_words = _write_shards(
            texts, vocabulary, summary, ids, folder
        )
        storage.write_json(spark, f"{folder}/summary.json", asdict(summary))
        return cls(folder, summary, vocabulary, shard_sizes, ids, split_words)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        folder = storage.qualify_path(spark, folder)
        summary = ModelSummary(**storage.read_json(spark, f"{folder}/summary.json"))
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        shard_sizes = spark.read.parquet(f"{folder}/shard_sizes")
        split_words = WordCounts(spark.read.parquet(f"{folder}/split_words"))
        ids = _build_word_ids(vocabulary, summary)
        return cls(folder, summary, vocabulary, shard_sizes, ids, split_words)

    def _loads(self) -> Broadcast:
        """Broadcast the number of training tokens in each shard."""
        sizes = self.shard_sizes.toArrow()
        loads = np.zeros(self.summary.shards, np.int64)
        loads[sizes["shard"].to_numpy()] = sizes["tokens"].to_numpy()
        return self.shard_sizes.sparkSession.sparkContext.broadcast(loads)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per doc_id: n_tokens, n_known (seen in training), base_score and score.

        ``score`` is the text's log10 probability; ``base_score`` is its unigram-only equivalent.
        Null or empty text is scored as a single end token. Rows with the same doc_id, including
        null, are summed as one document. Long texts are not truncated, other columns are ignored,
        and empty input returns no rows.
        """
        tasks = get_shuffle_partitions(docs)
        loads = self._loads()
        route_fn = partial(_route_lookups, ids=self.ids, loads=loads, tasks=tasks)
        model_kwargs = {
            "summary": self.summary,
            "ids": self.ids,
            "loads": loads,
            "folder": self.folder,
        }
        lookup_fn = partial(
            _process_lookups, **model_kwargs, split_words=self.split_words, tasks=tasks
        )
        metrics_schema = "n_tokens long, n_known long, base_score double, score double"
        partial_scores = (
            select_keyed_texts(docs)
            .select(coalesce("doc_id", lit(_NO_ID)).alias("doc_id"), "text")
            .mapInArrow(route_fn, "task long, shard long, block binary")
            .repartitionById(tasks, col("task").cast("int"))
            .sortWithinPartitions("shard")
            .mapInArrow(lookup_fn, "task long, block binary")
            .repartitionById(tasks, col("task").cast("int"))
            .mapInArrow(
                _aggregate_lookup_results, f"doc_id long, word long, {metrics_schema}"
            )
        )
        partial_scores = checkpoint(partial_scores, "partial-scores")
        rare_words = partial_scores.where("word != 0").join(
            self.vocabulary.hint("merge"), "word"
        )
        rare_unigrams = rare_words.selectExpr(
            "doc_id", "n_tokens * log10(count + 1) AS score"
        )
        return (
            partial_scores.unionByName(rare_unigrams, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(*(F.sum(name).alias(name) for name in _SUMS))
            .withColumn("doc_id", nullif("doc_id", lit(_NO_ID)))
        )
