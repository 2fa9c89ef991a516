"""Read and write polygon layers as GeoJSON: newline-delimited or one FeatureCollection per file."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    replace,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from areascore.functions.geometry import orient_rings
from areascore.functions.projections import LON_LAT
from areascore.sources.schemas import BLOCK_GROUP_ATTRIBUTES, BLOCK_GROUP_METRICS
from areascore.sources.storage import overwrite_writer

VERTICES_PER_COLLECTION = 20_000

_RINGS = "array<array<array<double>>>"


def _feature_json(properties: Sequence[str]) -> Column:
    """Serialize a row as a GeoJSON Feature: a Polygon if single-part, otherwise a MultiPolygon."""
    is_single_part = size("geom") == 1
    # Casting to string gives [[{x, y}, ...]] at full precision; only the braces are invalid JSON.
    geom_str = when(is_single_part, col("geom")[0].cast("string")).otherwise(
        col("geom").cast("string")
    )
    return concat(
        lit('{"type":"Feature","properties":'),
        to_json(struct(*properties), {"ignoreNullFields": "false"}),
        lit(',"geometry":{"type":'),
        when(is_single_part, '"Polygon"').otherwise('"MultiPolygon"'),
        lit(',"coordinates":'),
        replace(replace(geom_str, lit("{"), lit("[")), lit("}"), lit("]")),
        lit("}}"),
    ).alias("feature")


def write_feature_lines(
    layer: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write newline-delimited GeoJSON with RFC 7946 winding order, overwriting existing output."""
    properties = layer.drop("geom", *partition_by).columns
    lines = layer.withColumn("geom", orient_rings("geom")).select(
        *partition_by, _feature_json(properties)
    )
    overwrite_writer(lines, partition_by).text(path)


def write_feature_collections(
    layer: DataFrame, path: str, crs: str | None = None
) -> None:
    """Write the layer unchanged as small FeatureCollections, one per file."""
    num_vertices = layer.selectExpr("sum(size(flatten(flatten(geom))))").first()[0] or 1
    num_files = math.ceil(num_vertices / VERTICES_PER_COLLECTION)
    features = array_join(collect_list("feature"), ",")
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    empty_collection = json.dumps(
        {"type": "FeatureCollection", **crs_member, "features": []}
    )
    collection = concat(
        lit(empty_collection[:-2]), features, lit(empty_collection[-2:])
    )
    (
        layer.select(_feature_json(layer.drop("geom").columns))
        .groupBy(pmod(xxhash64("feature"), lit(num_files)))
        .agg(collection.alias("collection"))
        .select("collection")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1)
        .text(path)
    )


def _normalize_crs_name(name: str | None) -> str | None:
    """Shorten OGC names such as urn:ogc:def:crs:EPSG::3857."""
    if name and name.endswith("CRS84"):
        return LON_LAT
    return name and re.sub(r"^urn:ogc:def:crs:EPSG:[\d.]*:", "EPSG:", name)


def read_declared_crs(spark: SparkSession, path: str) -> str | None:
    """Return the CRS declared by the FeatureCollections at ``path``, raising if they differ."""
    reader = spark.read.schema(
        "crs struct<type string, properties struct<name string>>"
    )
    collections = reader.json(path, multiLine=True, mode="FAILFAST")
    crs_names = collections.select(
        coalesce("crs.properties.name", "crs.type")
    ).distinct()
    crs_codes = {_normalize_crs_name(name) for (name,) in crs_names.collect()}
    if len(crs_codes) > 1:
        raise ValueError(
            f"the files in {path} declare different coordinate systems: {crs_codes}"
        )
    return crs_codes.pop() if crs_codes else None


def read_layer(
    spark: SparkSession, path: str, properties: str, *, lines: bool = False
) -> DataFrame:
    """Read the declared ``properties``, ``geometry_type`` and ``geom`` of every feature.

    Files contain FeatureCollections, or one feature per line if ``lines`` is set. Each collection
    is parsed by a single task, so large layers should be split into many files or be
    newline-delimited. Geometry types other than Polygon and MultiPolygon yield a null ``geom``.
    """
    # The two types nest to different depths, so parse coordinates only once the type is known.
    feature_schema = f"properties struct<{properties}>, geometry struct<type string, coordinates string>"
    reader = spark.read.option("mode", "FAILFAST")
    if lines:
        features = reader.schema(feature_schema).json(path)
    else:
        collections = reader.schema(f"features array<struct<{feature_schema}>>").json(
            path, multiLine=True
        )
        features = collections.select(inline("features"))
    polygons_expr = f"""CASE geometry.type
        WHEN 'Polygon' THEN array(from_json(geometry.coordinates, '{_RINGS}'))
        WHEN 'MultiPolygon' THEN from_json(geometry.coordinates, 'array<{_RINGS}>') END"""
    return features.selectExpr(
        "properties.*",
        "geometry.type AS geometry_type",
        f"""transform({polygons_expr}, polygon -> transform(polygon, ring ->
            transform(ring, pair -> named_struct('x', pair[0], 'y', pair[1])))) AS geom""",
    )


def load_block_groups(spark: SparkSession, path: str) -> DataFrame:
    """Load the block-group layer, renaming its ID to ``geoid12`` and dropping redundant codes."""
    return read_layer(spark, path, BLOCK_GROUP_ATTRIBUTES).selectExpr(
        "geoid AS geoid12", "geometry_type", *BLOCK_GROUP_METRICS, "geom"
    )
