"""Bin-pack document pieces into training sequences with an island-model genetic algorithm."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from areascore.frames import get_shuffle_partitions
from areascore.llm.corpus import KEY, checkpoint
from areascore.llm.grouping_ga import Island
from areascore.session import register_module_by_value

register_module_by_value(__name__)

PIECE_KEY = (*KEY, "piece")
_PACKING_SCHEMA = (
    "pool long, island int, lengths array<int>, bins int, packing array<int>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Settings for the genetic algorithm.

    Pieces are partitioned into pools of about ``pool_size``, each with a ring of ``islands``.
    In each of the ``epochs``, an island generates ``children`` offspring and keeps the best
    ``population`` packings; its best packing then migrates to the next island.
    """

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


def _run_epoch(
    packings: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve_island(pdf: pd.DataFrame) -> pd.DataFrame:
        pool_id = pdf["pool"].iloc[0]
        island_id = pdf["island"].iloc[0]
        lengths = pdf["lengths"].dropna().iloc[0]
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        input_packings = sorted(pdf["packing"].dropna(), key=np.ndarray.tobytes)
        population = input_packings or island.first_population(config.population)
        elite, *others = island.evolve(population, config.population, config.children)
        outputs = [
            (island_id, lengths, elite),
            ((island_id + 1) % config.islands, None, elite),
        ]
        outputs += [(island_id, None, packing) for packing in others]
        return pd.DataFrame(
            [
                (pool_id, target, item_lengths, packing.max() + 1, packing)
                for target, item_lengths, packing in outputs
            ]
        )

    return packings.groupBy("pool", "island").applyInPandas(
        evolve_island, _PACKING_SCHEMA
    )


def _find_best_bins(
    pooled: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the bin for each (pool, slot), where slot is the piece's rank by length in its pool."""
    packings = (
        pooled.where(col("length") < capacity)
        .groupBy("pool")
        .agg(sort_array(collect_list(col("length").cast("int"))).alias("lengths"))
        .selectExpr(
            "*",
            f"explode(sequence(0, {config.islands - 1})) AS island",
            "CAST(NULL AS array<int>) AS packing",
        )
    )
    num_partitions = min(num_pools * config.islands, get_shuffle_partitions(pooled))
    for epoch in range(config.epochs):
        packings = _run_epoch(
            packings.repartition(num_partitions, "pool", "island"),
            capacity,
            config,
            epoch,
        )
    best_packings = packings.groupBy("pool").agg(
        F.min(struct("bins", "packing")).alias("best")
    )
    return best_packings.select("pool", posexplode("best.packing").alias("slot", "bin"))


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to the output of ``split_into_pieces``.

    Only PIECE_KEY and ``length`` are used. Other columns are shuffled too, so drop ``ids`` first and
    join them back with ``assemble_sequences``. Rows are deduplicated by PIECE_KEY, a null doc_id is
    a valid key, existing columns with the two new names are replaced, and empty input returns no rows.

    Pools are hash-partitioned, so each samples the corpus's length distribution and no source or
    group of duplicates can cause skew. A pool's result is never worse than best-fit decreasing. Ties
    are broken by PIECE_KEY, and the result does not depend on partitioning or retries.
    """
    unique_pieces = pieces.dropDuplicates(list(PIECE_KEY)).drop("sequence_id", "offset")
    unique_pieces = checkpoint(
        unique_pieces.select(*PIECE_KEY, "length", struct("*").alias("row")), "pieces"
    )
    num_pieces, max_length = unique_pieces.agg(
        count("*"), zeroifnull(F.max("length"))
    ).first()
    if max_length > capacity:
        raise ValueError(f"a piece of {max_length} tokens does not fit into {capacity}")
    num_pools = num_pieces // config.pool_size + 1
    pooled = unique_pieces.withColumn(
        "pool", pmod(xxhash64(*PIECE_KEY), lit(num_pools))
    )
    pool_window = Window.partitionBy("pool").orderBy("length", *PIECE_KEY)
    ranked = pooled.withColumn("slot", row_number().over(pool_window) - 1)
    # Full-length pieces have no bin. They sort last, so their slots cannot collide with a bin id.
    sequence_id = coalesce("bin", "slot").cast("long") * num_pools + col("pool")
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("slot"))
    offset = F.sum("length").over(sequence_window) - col("length")
    return (
        ranked.join(
            _find_best_bins(pooled, num_pools, capacity, config),
            ["pool", "slot"],
            "left",
        )
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", offset)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(assignments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return one row per sequence_id with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    join_key = struct(*PIECE_KEY).alias("key")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    sorted_parts = sort_array(
        collect_list(struct("offset", "key.doc_id", "ids"))
    ).alias("parts")
    return (
        assignments.select(join_key, "sequence_id", "offset")
        .join(piece_tokens, "key")
        .groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
