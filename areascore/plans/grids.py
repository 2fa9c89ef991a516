"""Jobs that build hexagonal grids covering the 50 states and DC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areascore.functions.hexagons import HexGrid
from areascore.operators.grids import (
    cover_with_h3,
    cover_with_hexagons,
    filter_to_states,
)
from areascore.plans.run import Run, Settings, stage


@stage(reads=["state_outlines"], settings=["cell_edge_km"])
def hex_grid(run: Run) -> None:
    """Build and write the equal-area grid."""
    outlines = filter_to_states(run.inputs.read("state_outlines"))
    run.write(
        "hex_grid", cover_with_hexagons(outlines, HexGrid(run.settings.cell_edge_km))
    )


@stage(reads=["state_outlines"], settings=["h3_resolution"])
def h3_grid(run: Run) -> None:
    """Build and write the H3 grid."""
    outlines = filter_to_states(run.inputs.read("state_outlines"))
    run.write("h3_grid", cover_with_h3(outlines, run.settings.h3_resolution))


def build_hex_grid(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the equal-area hexagons whose centres lie in the 50 states or DC."""
    run = Run(spark, input_dir, output_dir, settings)
    run.finish(hex_grid, again=True)
    return run.read("hex_grid").drop("geom")


def build_h3_grid(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the IDs and boundaries of the H3 cells whose centres lie in the 50 states or DC."""
    run = Run(spark, input_dir, output_dir, settings)
    run.finish(h3_grid, again=True)
    return run.read("h3_grid").drop("geom")
