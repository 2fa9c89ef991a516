"""Jobs that publish condition counts, percentages and scores per area, never per property."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from areascore import datasets
from areascore.frames import union_by_name
from areascore.functions.conditions import LABELS, likeliest, label_to_score
from areascore.functions.geometry import map_vertices
from areascore.functions.projections import get_crs_code, get_crs
from areascore.operators.joins import (
    repartition_by_keys,
    merge_join,
    get_partition_count,
)
from areascore.operators.scoring import build_score_table, aggregate_by_area
from areascore.operators.spatial import ShapeIndex
from areascore.plans import completion, preparation
from areascore.plans.run import Run, Settings
from areascore.plans.training import MODELS
from areascore.session import run_concurrently
from areascore.sources.geojson import write_feature_lines
from areascore.sources.schemas import SchemaError
from areascore.sources.storage import materialize

# A rating is encoded as 2 * the condition score (``worth``), plus 1 if the property is unlabelled.
# This sentinel replaces a null score.
_UNSCORED_RATING = len(LABELS) + 1


def _require_mappable(layer: DataFrame) -> DataFrame:
    """Fail fast if the layer cannot be reprojected to lon/lat for mapping."""
    if not get_crs(layer).is_lon_lat and get_crs(layer).inverse is None:
        code = get_crs_code(layer)
        raise ValueError(
            f"maps are published in degrees, and {code} cannot be turned into those"
        )
    return layer


def _to_lon_lat(layer: DataFrame) -> DataFrame:
    if (crs := get_crs(layer)).is_lon_lat:
        return layer
    return layer.withColumn("geom", map_vertices("geom", crs.inverse))


def publish(
    run: Run, name: str, scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Write area scores as a table and as GeoJSON, and return the table without geometry."""
    written = run.write(f"scores/{name}/table", scores, by)
    write_feature_lines(_to_lon_lat(written), run.path(f"scores/{name}/geojson"), by)
    return written.drop("geom")


def _model_names_array(models: Iterable[str]) -> Column:
    return lit(list(models)).cast("array<string>")


def expand_by_model(areas: DataFrame, models: Iterable[str] = MODELS) -> DataFrame:
    """Return one row per area and model, so that empty areas appear for every model."""
    return areas.select(explode(_model_names_array(models)).alias("model"), "*")


def score_hex_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every cell in ``hex_cells`` from the input model scores, both raw and calibrated.

    Only unlabelled properties are calibrated, and both predictions share a single spatial join.
    """
    run = Run(spark, input_dir, output_dir)
    cells = _require_mappable(run.inputs.read("hex_cells"))
    calibrator, index = run_concurrently(
        spark,
        lambda: datasets.fit_score_calibration(run.inputs),
        lambda: ShapeIndex.build(cells),
    )
    properties = datasets.load_observed_properties(run.inputs)
    model_scores = run.inputs.read("model_scores").drop("in_training")
    unlabelled = merge_join(
        properties.where("observed IS NULL"), model_scores, "propid", "left"
    )
    unlabelled = unlabelled.withColumn("raw", likeliest("probs"))
    properties = union_by_name(
        [
            calibrator.calibrate(unlabelled).drop("probs"),
            properties.where("observed IS NOT NULL"),
        ]
    )
    rated = index.matches(
        properties, borders=False, density=run.inputs.points()
    ).selectExpr(
        "area_id AS h3id",
        "observed IS NULL AS unlabelled",
        """stack(2, 'raw', coalesce(observed, raw + 1),
            'calibrated', coalesce(observed, predicted + 1)) AS (model, worth)""",
    )
    scores = build_score_table(
        expand_by_model(cells),
        aggregate_by_area(rated, "model", "h3id"),
        "model",
        "h3id",
    )
    return publish(run, "hex_cells", scores, by=["model"])


def score_census_tracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every census tract from the properties strictly inside it."""
    run = Run(spark, input_dir, output_dir)
    tracts = _require_mappable(run.inputs.read("acs_tracts")).select("geoid", "geom")
    scores = build_score_table(
        tracts, datasets.count_conditions_by_area(run.inputs, tracts), "geoid"
    )
    return publish(run, "census_tracts", scores)


def score_zip_areas(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every ZIP area. Points are projected to Web Mercator to match the layer's CRS."""
    run = Run(spark, input_dir, output_dir)
    areas = _require_mappable(run.inputs.read("zip_areas"))
    scores = build_score_table(
        areas, datasets.count_conditions_by_area(run.inputs, areas), "zcta"
    )
    return publish(run, "zip_areas", scores)


def _read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read an imputed table as propid, lon, lat, rating and model ("saved" if it has none)."""
    df = spark.read.parquet(path)
    base_cols = ("propid", "lon", "lat")
    if missing_cols := sorted(
        {*base_cols, "condition_cat", "condition_complete"} - set(df.columns)
    ):
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_cols)}")
    model = col("model") if "model" in df.columns else lit("saved")
    condition_score = coalesce(
        label_to_score("condition_complete"), lit(_UNSCORED_RATING)
    )
    rating = 2 * condition_score + isnull("condition_cat").cast("int")
    return df.select(*base_cols, rating.alias("rating"), model.alias("model"))


def _encode_rating_bitmasks(ratings: DataFrame, models: Sequence[str]) -> DataFrame:
    """Aggregate each property's ratings into a ``ratings`` array with one bitmask per model.

    Bitmasks let Spark use hash aggregation, whereas collecting sets of rows forces a sort.
    """
    rating_bit = expr("shiftleft(1, rating)")
    bitmasks = (bit_or(when(col("model") == model, rating_bit)) for model in models)
    grouped = repartition_by_keys(
        ratings, get_partition_count(ratings), "propid"
    ).groupBy("propid", "lon", "lat")
    return grouped.agg(array(*bitmasks).cast("array<int>").alias("ratings"))


def _explode_rating_bitmasks(properties: DataFrame) -> DataFrame:
    """Explode the ``ratings`` bitmasks into rows of ``model_no``, ``worth`` and ``unlabelled``."""
    return (
        properties.select("*", posexplode("ratings").alias("model_no", "bits"))
        .selectExpr("*", f"explode(sequence(0, {2 * _UNSCORED_RATING + 1})) AS rating")
        .where("getbit(bits, rating) = 1")
        .withColumn("worth", expr(f"nullif(shiftright(rating, 1), {_UNSCORED_RATING})"))
        .withColumn("unlabelled", expr("rating % 2 = 1"))
    )


def score_completed_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    completed: str,
) -> DataFrame:
    """Publish scores for tracts, ZIP areas and the input grid from existing imputed tables.

    ``completed`` is a comma-separated list of slim table paths. No training or inference is run,
    and each property is spatially joined once, regardless of the number of models.
    """
    run = Run(spark, input_dir, output_dir)
    layers = datasets.load_published_layers(run.inputs)
    ratings = union_by_name(_read_ratings(spark, path) for path in completed.split(","))
    index, models = run_concurrently(
        spark,
        lambda: ShapeIndex.build(*map(_require_mappable, layers.values())),
        lambda: [model for (model,) in ratings.select("model").distinct().collect()],
    )
    properties = materialize(_encode_rating_bitmasks(ratings, models), "homes")
    rated = _explode_rating_bitmasks(index.matches(properties, borders=False))
    counts = materialize(
        aggregate_by_area(rated, "layer_no", "model_no", "area_id"), "tallies"
    )
    counts = counts.withColumn("model", get(_model_names_array(models), "model_no"))

    def publish_layer(layer_no: int, name: str) -> DataFrame:
        areas = expand_by_model(
            layers[name].select(lit(name).alias("layer"), "*"), models
        )
        scores = build_score_table(
            areas, counts.where(col("layer_no") == layer_no), "model", "area_id"
        )
        return publish(run, f"completed/{name}", scores, by=["model"])

    return union_by_name(
        run_concurrently(
            spark, *(partial(publish_layer, *args) for args in enumerate(layers))
        )
    )


def score_completed_areas(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score all layers from the run's imputed tables, for its two models and the saved model."""
    run = Run(spark, input_dir, output_dir, settings)
    for layer in datasets.load_published_layers(run.inputs).values():
        _require_mappable(layer)
    run.finish(preparation.assemble)
    stages = (completion.complete, completion.complete_by_saved_model)
    run_concurrently(spark, *(partial(run.finish, stage) for stage in stages))
    paths = map(run.path, (completion.SLIM, f"{completion.BY_SAVED_MODEL}/slim"))
    return score_completed_tables(
        spark, input_dir, run.output_dir, completed=",".join(paths)
    )


def geojson_score_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the grid and its raw scores as GeoJSON, and return the features as written."""
    run = Run(spark, input_dir, output_dir)
    cells = _require_mappable(run.inputs.read("hex_cells"))
    scores = build_score_table(
        cells, datasets.count_conditions_by_area(run.inputs, cells), "h3id"
    )
    path = run.path("scored_grid_geojson")
    write_feature_lines(_to_lon_lat(scores), path)
    parsed = from_json(
        "value", "properties struct<h3id string, n bigint, score double>"
    )
    features = spark.read.text(path).select(parsed.alias("parsed"), "value")
    return features.selectExpr("parsed.properties.*", "value AS feature")
