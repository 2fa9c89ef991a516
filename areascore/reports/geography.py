"""Reports on property locations and the quality of spatial joins to polygon layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode

from areascore.frames import union_by_name
from areascore.functions import geometry, hexagons
from areascore.functions.projections import get_crs_code, get_crs, to_web_mercator
from areascore.operators.joins import merge_join
from areascore.operators.spatial import ShapeIndex, join_nearest
from areascore.sources.storage import materialize
from areascore.sources.tables import Tables

CENSUS_LAYERS = ("tracts_2010", "acs_block_groups", "acs_tracts")


def _read_shapes(tables: Tables, layer: str, id_col: str) -> DataFrame:
    shapes_df = tables.read(layer)
    return shapes_df.select(col(shapes_df.columns[0]).alias(id_col), "geom")


def web_mercator_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each property to Web Mercator metres, or null if outside the projection's domain."""
    x, y = to_web_mercator(col("lon"), col("lat"))
    points_df = Tables(spark, input_dir).properties("lon", "lat")
    return points_df.select("propid", x.alias("x"), y.alias("y"))


def reproject_to_layer_system(
    spark: SparkSession, input_dir: str, layer: str = "zip_areas"
) -> DataFrame:
    """Reproject each property to the layer's CRS and attach the ID of its containing area."""
    tables = Tables(spark, input_dir)
    shapes_df = _read_shapes(tables, layer, "area_id")
    crs_code = get_crs_code(shapes_df)
    points_df = tables.properties("lon", "lat")
    enriched_df = ShapeIndex.build(shapes_df).attach_first(
        points_df, "propid", tables.points()
    )
    projected_df = get_crs(shapes_df).with_xy(enriched_df)
    return projected_df.select(
        "propid", lit(crs_code).alias("crs"), "x", "y", "area_id"
    )


def hex_within_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each property to the cell in ``hex_cells`` that contains it, excluding boundaries."""
    tables = Tables(spark, input_dir)
    cells_df = tables.read("hex_cells")
    index = ShapeIndex.build(cells_df)
    properties_df = tables.properties("lon", "lat", "condition_cat")
    matched_df = index.matches(properties_df, borders=False, density=tables.points())
    enriched_df = index.with_attributes(
        matched_df.withColumnRenamed("area_id", "h3id"), cells_df
    )
    return enriched_df.select("propid", "h3id", "resolution", "condition_cat")


def hex_cell_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each property to a standard equal-area hex grid cell using only its coordinates."""
    cells_df = hexagons.with_cell(Tables(spark, input_dir).properties("lon", "lat"))
    return cells_df.select("propid", "q", "r", hexagons.cell_id())


def hex_cell_boundaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the vertices, in degrees, of each standard hex grid cell that contains a property."""
    cells_df = hexagons.with_cell(
        Tables(spark, input_dir).points().where(hexagons.has_valid_coordinates())
    )
    return (
        cells_df.select("q", "r")
        .distinct()
        .select(
            hexagons.cell_id(),
            posexplode(hexagons.HexGrid().ring()).alias("vertex_no", "v"),
        )
        .selectExpr("cell_id", "vertex_no", "v.x AS lon", "v.y AS lat")
    )


def polygon_layer_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report polygon, hole and vertex counts, bounding box and area per census and hex geometry."""
    tables = Tables(spark, input_dir)
    shapes_df = union_by_name(
        _read_shapes(tables, layer, "area_id").withColumn("layer", lit(layer))
        for layer in (*CENSUS_LAYERS, "hex_cells")
    )
    bbox = geometry.bounding_box("flatten(geom)")
    return shapes_df.select(
        "layer",
        "area_id",
        expr("size(geom) AS polygons"),
        expr("size(flatten(geom)) - size(geom) AS holes"),
        expr("size(flatten(flatten(geom))) - size(flatten(geom)) AS vertices"),
        bbox["west"].alias("min_lon"),
        bbox["south"].alias("min_lat"),
        bbox["east"].alias("max_lon"),
        bbox["north"].alias("max_lat"),
        geometry.area_km2("geom").alias("area_km2"),
    )


def spatial_match_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count unmatched, multi-matched and county-mismatched properties per census layer and county."""
    tables = Tables(spark, input_dir)
    index = ShapeIndex.build(
        *(_read_shapes(tables, layer, layer) for layer in CENSUS_LAYERS)
    )
    properties_df = index.attach_all(
        tables.properties("fips", "lon", "lat"), "propid", tables.points()
    )
    county_mismatch_sql = "size(ids) > 0 AND NOT exists(ids, id -> left(id, 5) = fips)"
    return (
        properties_df.selectExpr("*", "lon IS NOT NULL AND lat IS NOT NULL AS placed")
        .unpivot(["fips", "placed"], list(CENSUS_LAYERS), "layer", "ids")
        .selectExpr(
            "layer",
            "fips",
            "placed",
            "size(ids) AS shapes",
            f"{county_mismatch_sql} AS elsewhere",
        )
        .groupBy("layer", "fips")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(NOT placed) AS no_coordinates"),
            expr("count_if(placed AND shapes = 0) AS unmatched"),
            expr("count_if(shapes = 1) AS matched_once"),
            expr("count_if(shapes > 1) AS matched_several"),
            expr("count_if(elsewhere) AS other_county"),
        )
    )


def nearest_tract_fallback(
    spark: SparkSession, input_dir: str, reach: float = 0.02
) -> DataFrame:
    """Find the nearest tract within ``reach`` degrees for each property not covered by a tract."""
    tables = Tables(spark, input_dir)
    tracts_df = tables.read("acs_tracts")
    index = ShapeIndex.build(tracts_df)
    points_df = tables.properties(
        "lon", "lat", where=expr("lon IS NOT NULL AND lat IS NOT NULL")
    )
    matched_df = index.matches(points_df, borders=True, density=tables.points())
    unmatched_df = materialize(
        merge_join(points_df, matched_df, "propid", "left_anti"), "missed"
    )
    nearest_df = join_nearest(unmatched_df, tracts_df, reach).drop("lon", "lat")
    return unmatched_df.join(
        index.with_attributes(nearest_df, tracts_df), "propid", "left"
    ).selectExpr("propid", "geoid", "distance AS distance_degrees", "poverty_pct")


def tract_vintage_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a crosswalk between 2010 and current tracts, with property shares in both directions."""
    tables = Tables(spark, input_dir)
    index = ShapeIndex.build(
        _read_shapes(tables, "tracts_2010", "geoid10"),
        _read_shapes(tables, "acs_tracts", "geoid11"),
    )
    tract_ids_df = index.smallest_ids(
        tables.properties("lon", "lat"), "propid", tables.points()
    )
    pair_counts_df = (
        tract_ids_df.dropna().groupBy("geoid10", "geoid11").agg(count("*").alias("n"))
    )
    return pair_counts_df.withColumns(
        {
            "share_of_2010": col("n") / F.sum("n").over(Window.partitionBy("geoid10")),
            "share_of_current": col("n")
            / F.sum("n").over(Window.partitionBy("geoid11")),
        }
    )
