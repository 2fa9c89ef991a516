"""Import polygon layers along with their coordinate reference system (CRS)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, zeroifnull

from areascore.frames import union_by_name
from areascore.functions.geometry import bounding_box
from areascore.functions.projections import LON_LAT, get_crs_code
from areascore.operators.spatial import ShapeIndex
from areascore.sources import geojson
from areascore.sources.storage import write_table
from areascore.sources.tables import Tables


def read_declared_layer(
    tables: Tables,
    source: str,
    properties_ddl: str,
    crs: str | None = None,
    *,
    lines: bool = False,
) -> DataFrame:
    """Read GeoJSON in its declared CRS, falling back to ``crs`` and then to lon/lat."""
    declared_crs = None if lines else geojson.read_declared_crs(tables.spark, source)
    layer = geojson.read_layer(tables.spark, source, properties_ddl, lines=lines)
    return tables.in_system(layer.drop("geometry_type"), declared_crs or crs or LON_LAT)


def import_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    source: str,
    name: str,
    id_property: str = "area_id",
    crs: str = LON_LAT,
) -> DataFrame:
    """Import GeoJSON feature collections to ``layers/<name>``, overwriting any previous import.

    ``crs`` applies to files that declare no CRS. A CRS that is neither built in nor defined in the
    ``coordinate_systems`` input table is rejected before anything is written. The CRS is stored in
    the layer's own files, so the geometries and their CRS are always replaced together.
    """
    layer = read_declared_layer(
        Tables(spark, input_dir), source, f"`{id_property}` string", crs
    )
    path = f"{output_dir}/layers/{name}"
    write_table(layer.withColumnRenamed(id_property, "area_id"), path)
    return spark.read.parquet(path)


def shape_coverage(tables: Tables, layers: Sequence[DataFrame]) -> DataFrame:
    """Return each shape's attributes, CRS, extent and count of covered properties (``n``)."""
    properties = tables.properties("lon", "lat")
    matches = ShapeIndex.build(*layers).matches(
        properties, borders=True, density=tables.points()
    )
    extent = dict(
        zip(
            ("min_x", "min_y", "max_x", "max_y"), bounding_box("flatten(geom)").values()
        )
    )
    shapes = union_by_name(
        layer.withColumns(
            {"layer_no": lit(i), "crs": lit(get_crs_code(layer)), **extent}
        )
        for i, layer in enumerate(layers)
    )
    counts = matches.groupBy("layer_no", "area_id").agg(count("*").alias("n"))
    return shapes.join(counts, ["layer_no", "area_id"], "left").select(
        *shapes.drop("layer_no", "geom").columns, zeroifnull("n").alias("n")
    )
