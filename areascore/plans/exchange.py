"""Jobs that import and export tables in the file formats used by external tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from areascore.functions.geometry import swap_axes
from areascore.plans.layers import read_declared_layer
from areascore.plans.run import Run
from areascore.sources import schemas
from areascore.sources.csv_files import NULL_MARKERS, read_csv
from areascore.sources.tables import Tables

FORMATS = ("csv", "csv-lines", "geojson", "geojson-lines")


def import_table(
    spark: SparkSession,
    input_dir: str,
    table: str,
    source: str,
    file_format: str,
    source_names: Mapping[str, str] | None = None,
    latitude_first: bool = False,
    crs: str | None = None,
) -> DataFrame:
    """Import a source table or polygon layer as a Parquet table in the input directory.

    ``source_names`` maps declared column names to source column names where they differ. A layer
    is written with the CRS its files declare, falling back to ``crs`` and then to lon/lat. An
    existing table is never overwritten. Formats ending in "-lines" have one record per line and
    are splittable; in the other formats, each file is read by a single task.
    """
    tables = Tables(spark, input_dir)
    target_schema = schemas.declared(table)
    name_map = {
        name: (source_names or {}).get(name, name) for name in target_schema.names
    }
    col_defs = {
        f.name: f"`{name_map[f.name]}` {f.dataType.simpleString()}"
        for f in target_schema
    }
    source_schema = ", ".join(col_defs.values())
    line_delimited = file_format.endswith("-lines")
    match file_format:
        case "csv" | "csv-lines":
            raw = read_csv(spark, source, source_schema, lines=line_delimited)
        case "geojson" | "geojson-lines":
            properties_ddl = ", ".join(
                ddl for name, ddl in col_defs.items() if name != "geom"
            )
            raw = read_declared_layer(
                tables, source, properties_ddl, crs, lines=line_delimited
            )
        case _:
            raise ValueError(
                f"unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
            )
    renamed = raw.select(*name_map.values()).toDF(*name_map)
    if latitude_first:
        crs_metadata = renamed.schema["geom"].metadata
        renamed = renamed.withColumn("geom", swap_axes("geom")).withMetadata(
            "geom", crs_metadata
        )
    renamed.write.parquet(tables.path(table))
    return tables.read(table)


def labelled_csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled records to CSV and read them back as a downstream tool would.

    Null markers such as "NA" or "None" are read as null; all other values round-trip exactly.
    """
    run = Run(spark, input_dir, output_dir)
    feature_cols = [
        name for name in schemas.CATEGORY_COLUMNS if name != "condition_cat"
    ]
    labelled = (
        run.inputs.read("property_records")
        .where("condition_cat IS NOT NULL")
        .select(
            "propid", "taxamt", "yearbuilt", "bathrooms", "condition_cat", *feature_cols
        )
    )
    run.write_csv("labelled_records_csv", labelled)
    return read_csv(
        spark, run.path("labelled_records_csv"), labelled.schema, NULL_MARKERS
    )
