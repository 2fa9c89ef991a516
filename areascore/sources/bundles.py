"""Read and write split bundles: train and test features and targets, stored as four datasets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif
from pyspark.sql.types import StructType

from areascore.frames import union_by_name
from areascore.functions.recodes import MISSING_CATEGORY
from areascore.session import run_concurrently
from areascore.sources.csv_files import read_csv, write_csv
from areascore.sources.storage import read_json, write_json, write_table

SPLITS = ("train", "test")
TARGET_SCHEMA = "propid bigint, label int"


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


_FORMATS = {"csv": (read_csv, write_csv), "parquet": (_read_parquet, write_table)}
MODES = tuple(_FORMATS)


def _get_reader_writer(file_format: str) -> tuple[Callable, Callable]:
    if file_format not in _FORMATS:
        raise ValueError(
            f"unknown mode {file_format!r}; choose one of {', '.join(MODES)}"
        )
    return _FORMATS[file_format]


def write_bundle(df: DataFrame, folder: str, file_format: str) -> None:
    """Write a bundle from a DataFrame with propid, split, label and feature columns.

    Each output dataset includes ``propid`` as the join key.
    """
    _, write = _get_reader_writer(file_format)
    outputs = {}
    for split in SPLITS:
        split_df = df.where(col("split") == split)
        outputs[f"{folder}/{split}_features"] = split_df.drop("split", "label")
        outputs[f"{folder}/{split}_targets"] = split_df.select("propid", "label")
    run_concurrently(
        df.sparkSession,
        *(partial(write, output_df, path) for path, output_df in outputs.items()),
    )
    feature_dtypes = df.drop("propid", "split", "label").dtypes
    variables = {
        "categorical_vars": [
            name for name, dtype in feature_dtypes if dtype == "string"
        ],
        "numeric_vars": [name for name, dtype in feature_dtypes if dtype != "string"],
    }
    write_json(df.sparkSession, f"{folder}/variables.json", variables)


def load_bundle(
    spark: SparkSession, folder: str, file_format: str, feature_schema: StructType | str
) -> DataFrame:
    """Load a bundle as one labelled DataFrame; empty or null strings become ``MISSING_CATEGORY``."""
    read, _ = _get_reader_writer(file_format)

    def read_splits(suffix: str, schema: StructType | str) -> DataFrame:
        return union_by_name(
            read(spark, f"{folder}/{split}_{suffix}", schema).withColumn(
                "split", lit(split)
            )
            for split in SPLITS
        )

    features = read_splits("features", feature_schema)
    fill_exprs = {
        name: coalesce(nullif(name, lit("")), lit(MISSING_CATEGORY))
        for name, dtype in features.drop("split").dtypes
        if dtype == "string"
    }
    return read_splits("targets", TARGET_SCHEMA).join(
        features.withColumns(fill_exprs), ["propid", "split"]
    )


def load_bundle_with_metadata(
    spark: SparkSession, folder: str, file_format: str
) -> tuple[DataFrame, list[str]]:
    """Load a bundle with all its features and return it with the categorical feature names.

    The bundle's variable list identifies the categorical features; all others are read as doubles.
    """
    _get_reader_writer(file_format)
    train_features = spark.read.load(
        f"{folder}/train_features", file_format, header=True
    )
    categorical = read_json(spark, f"{folder}/variables.json")["categorical_vars"]
    feature_names = train_features.drop("propid").columns
    fields = (
        f"`{name}` {'string' if name in categorical else 'double'}"
        for name in feature_names
    )
    df = load_bundle(spark, folder, file_format, ", ".join(["propid bigint", *fields]))
    return df, [name for name in feature_names if name in categorical]
