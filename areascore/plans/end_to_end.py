"""Resumable end-to-end pipeline from raw properties to scored grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from areascore.datasets import WIDE_TABLE_INPUTS
from areascore.functions import hexagons
from areascore.functions.conditions import label_to_score
from areascore.operators.scoring import (
    CATEGORY_COUNT_COLUMNS,
    build_score_table,
    aggregate_by_area,
    aggregate_by_h3_cell,
)
from areascore.plans.completion import SLIM, complete
from areascore.plans.grids import h3_grid, hex_grid
from areascore.plans.preparation import assemble, split
from areascore.plans.publishing import expand_by_model, publish
from areascore.plans.run import Run, Settings, stage
from areascore.plans.training import calibrate, fit, search


@stage(needs=lambda settings: [complete, h3_grid if settings.use_h3 else hex_grid])
def score(run: Run) -> None:
    """Publish grid scores. Cell IDs are computed from coordinates, so no spatial join is needed."""
    properties = run.read(SLIM).withColumns(
        {
            "worth": label_to_score("condition_complete"),
            "unlabelled": isnull("condition_cat"),
        }
    )
    if run.settings.use_h3:
        cells = run.read("h3_grid").withColumnRenamed("h3id", "cell_id")
        counts = aggregate_by_h3_cell(properties, run.settings.h3_resolution, "model")
        counts = counts.withColumnRenamed("h3id", "cell_id")
    else:
        cells = run.read("hex_grid")
        located = hexagons.with_cell(properties, run.settings.cell_edge_km)
        counts = aggregate_by_area(located, "model", hexagons.cell_id())
    scores = build_score_table(expand_by_model(cells), counts, "model", "cell_id")
    publish(run, "grid", scores, by=["model"])


STAGES = {
    step.name: step
    for step in (assemble, split, search, fit, calibrate, complete, score)
}


def run_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(store_steps=True),
    stop_after: str = "score",
) -> Run:
    """Run through ``stop_after``, skipping finished stages and rerunning an interrupted one."""
    if stop_after not in STAGES:
        raise ValueError(
            f"unknown stage {stop_after!r}; choose one of {', '.join(STAGES)}"
        )
    run = Run(spark, input_dir, output_dir, settings)
    run.inputs.require(*WIDE_TABLE_INPUTS, "state_outlines")
    run.finish(STAGES[stop_after])
    return run


def run_end_to_end(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(store_steps=True),
) -> DataFrame:
    """Run the full pipeline and return both models' scores for each non-empty grid cell.

    An interrupted run resumes from its persisted outputs when restarted.
    """
    run = run_stages(spark, input_dir, output_dir, settings)
    *class_count_cols, missing_count_col = CATEGORY_COUNT_COLUMNS
    scores = run.read("scores/grid/table").where("n IS NOT NULL")
    return scores.select(
        "model", "cell_id", "n", missing_count_col, *class_count_cols, "score"
    )
