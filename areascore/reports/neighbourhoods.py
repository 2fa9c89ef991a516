"""Reports that analyse each grid cell together with its adjacent cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from areascore import datasets
from areascore.operators import adjacency, scoring
from areascore.operators.joins import lookup_join
from areascore.session import run_concurrently
from areascore.sources.storage import materialize
from areascore.sources.tables import Tables


def _materialize_scores_and_edges(tables: Tables) -> list[DataFrame]:
    """Materialize the scores of non-empty cells and the adjacency edges of the whole grid."""
    cells = tables.read("hex_cells").selectExpr("h3id AS cell", "geom")

    def materialize_scores() -> DataFrame:
        counts = datasets.count_conditions_by_area(tables, cells)
        score = scoring.mean_condition_score().alias("score")
        return materialize(counts.select("cell", "n", score), "cells")

    return run_concurrently(
        tables.spark,
        materialize_scores,
        lambda: materialize(adjacency.build_adjacency_edges(cells), "links"),
    )


def neighbour_smoothed_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each cell's own score and a less noisy score pooled over it and its neighbours."""
    tables = Tables(spark, input_dir)
    cells = tables.read("hex_cells")
    self_edges = cells.selectExpr("h3id AS cell", "h3id AS neighbour")
    counts = datasets.count_conditions_by_area(tables, cells).withColumnRenamed(
        "h3id", "neighbour"
    )
    return (
        adjacency.build_adjacency_edges(cells)
        .unionByName(self_edges)
        .join(
            counts.withColumn("score", scoring.mean_condition_score()),
            "neighbour",
            "left",
        )
        .groupBy(col("cell").alias("h3id"))
        .agg(
            expr("int(count(*) - 1) AS neighbours"),
            expr("coalesce(max(if(cell = neighbour, n, NULL)), 0) AS n"),
            expr("max(if(cell = neighbour, score, NULL)) AS score"),
            expr("coalesce(sum(n), 0) AS pooled_n"),
            expr("try_divide(sum(total_worth), sum(rated)) AS pooled_score"),
        )
    )


def poor_condition_regions(
    spark: SparkSession, input_dir: str, below: float = 4.0
) -> DataFrame:
    """Group cells scoring less than ``below`` (default: Average) into contiguous regions."""
    scores, edges = _materialize_scores_and_edges(Tables(spark, input_dir))
    poor_cells = scores.where(col("score") < below)
    poor_cell_edges = (
        edges.where("cell < neighbour")
        .join(poor_cells, "cell", "left_semi")
        .join(
            poor_cells.withColumnRenamed("cell", "neighbour"), "neighbour", "left_semi"
        )
    )
    members = poor_cells.join(
        adjacency.find_connected_components(poor_cell_edges), "cell", "left"
    ).selectExpr("cell AS h3id", "n", "score", "coalesce(region_id, cell) AS region_id")
    region_sizes = members.groupBy("region_id").agg(
        count("*").alias("region_cells"), F.sum("n").alias("region_homes")
    )
    enriched = lookup_join(members, region_sizes, "region_id", scores.count())
    return enriched.select("h3id", "score", "region_id", "region_cells", "region_homes")


def fill_empty_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing cell scores from neighbours, expanding by one ring per iteration."""
    tables = Tables(spark, input_dir)
    scores, edges = _materialize_scores_and_edges(tables)
    imputed = adjacency.impute_from_neighbours(scores.where("score IS NOT NULL"), edges)
    renamed = imputed.selectExpr(
        "cell AS h3id", "ring AS round_no", "score AS filled_score"
    )
    return tables.read("hex_cells").select("h3id").join(renamed, "h3id", "left")
