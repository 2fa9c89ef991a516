"""Build model features and training data from the wide table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from areascore.functions.arithmetic import rounded_ratio
from areascore.functions.conditions import label_to_class
from areascore.functions.recodes import MISSING_CATEGORY, recode_column_sql
from areascore.operators import sampling
from areascore.sources.schemas import BLOCK_GROUP_METRICS

AREA_METRICS = (*BLOCK_GROUP_METRICS, "poverty_pct")
# Variables excluded from every model: the ID, the label and the sparsely populated fuel type.
NON_FEATURE_COLUMNS = ("propid", "condition_cat", "fueltype_cat")

# Feature display names used in reports.
DISPLAY_NAMES = {
    "ruca2010": "RUCA Classification",
    "basmnttype_cat": "Basement",
    "consttype_cat": "Construction",
    "extcover_cat": "Exterior Cover",
    "heattype_cat": "Heating",
    "rooftype_cat": "Roof",
    "taxamt_cln": "Tax Amount",
    "yearbuilt_cln": "Year Built",
    "renoyear_cln": "Renovation Year",
    "numparksp_cln": "Parking Spaces",
    "bedrooms_cln": "Bedrooms",
    "bathrooms_cln": "Bathrooms",
    "med_hh_inc": "Median Household Income",
    "med_yr_built": "Median Year Built",
    "med_home_val": "Median Home Value",
    "low_home_quart": "Lower Home Quartile",
    "upp_home_quart": "Upper Home Quartile",
    "home_owner_pct": "Home Owners (%)",
    "mobile_home_pct": "Mobile Homes (%)",
    "pop_dense": "Population Density",
    "poverty_pct": "Poverty (%)",
}


def list_variables(columns: Sequence[str]) -> dict[str, list[str]]:
    """Infer a wide table's categorical and numeric variables from its column names."""
    return {
        "categorical_vars": [
            "propid",
            "ruca2010",
            *(name for name in columns if "_cat" in name),
        ],
        "numeric_vars": [*(name for name in columns if "_cln" in name), *AREA_METRICS],
    }


@dataclass(frozen=True)
class FeatureSet:
    """The names of a model's categorical and numeric features."""

    categorical: Sequence[str]
    numeric: Sequence[str]

    @classmethod
    def from_variables(cls, variables: Mapping[str, Sequence[str]]) -> FeatureSet:
        categorical = [
            c for c in variables["categorical_vars"] if c not in NON_FEATURE_COLUMNS
        ]
        return cls(categorical, list(variables["numeric_vars"]))

    @classmethod
    def of_table(cls, df: DataFrame) -> FeatureSet:
        return cls.from_variables(list_variables(df.columns))

    @property
    def names(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    def only(self, names: Collection[str]) -> FeatureSet:
        return FeatureSet(
            [name for name in self.categorical if name in names],
            [name for name in self.numeric if name in names],
        )


@dataclass(frozen=True)
class SplitSettings:
    """Settings for filtering and sampling labelled rows, and for the train/test split."""

    max_null_categories: int = 4
    sample_share: float = 0.8
    test_share: float = 0.2
    seed: int = sampling.SEED


def _null_count(columns: Sequence[str]) -> Column:
    return F.expr(
        " + ".join(["0", *(f"int({recode_column_sql(c)} IS NULL)" for c in columns)])
    )


def feature_columns(features: FeatureSet, numeric_type: str = "double") -> list[Column]:
    """Build the wide table's recoded feature columns, shared by training and prediction."""
    fill_sql = f"'{MISSING_CATEGORY}'"
    categorical = {
        c: f"coalesce({recode_column_sql(c)}, {fill_sql})" for c in features.categorical
    }
    numeric = {
        c: f"cast({recode_column_sql(c)} AS {numeric_type})" for c in features.numeric
    }
    return [
        F.expr(f"{expr} AS {name}") for name, expr in (categorical | numeric).items()
    ]


def _with_training_checks(
    wide_df: DataFrame, features: FeatureSet, settings: SplitSettings
) -> DataFrame:
    return wide_df.where("condition_cat IS NOT NULL").withColumns(
        {
            "label": label_to_class("condition_cat"),
            "has_numbers": _null_count(features.numeric) == 0,
            "has_categories": _null_count(features.categorical)
            <= settings.max_null_categories,
        }
    )


def filter_usable_rows(
    wide_df: DataFrame,
    features: FeatureSet,
    settings: SplitSettings,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep rows with a known label, no null numeric features and enough non-null categoricals.

    Numeric features are downcast to 32-bit floats.
    """
    return (
        _with_training_checks(wide_df, features, settings)
        .where("label IS NOT NULL AND has_numbers AND has_categories")
        .select("propid", *keep_cols, "label", *feature_columns(features, "float"))
    )


def with_splits(usable_df: DataFrame, settings: SplitSettings) -> DataFrame:
    """Add ``split``: a stratified "train" or "test" for sampled rows, otherwise "unused"."""
    is_sampled = sampling.in_sample(
        usable_df, "propid", settings.sample_share, settings.seed
    )
    is_test = sampling.in_holdout(
        usable_df.where(is_sampled),
        "propid",
        "label",
        settings.test_share,
        settings.seed,
    )
    split = when(~is_sampled, "unused").when(is_test, "test").otherwise("train")
    other_cols = usable_df.drop("propid", "label").columns
    return usable_df.select("propid", "label", split.alias("split"), *other_cols)


def reduction_summary(
    df: DataFrame, features: FeatureSet, settings: SplitSettings
) -> DataFrame:
    """Return a one-row summary of row counts after each training filter and in each split."""
    counts = _with_training_checks(df, features, settings).selectExpr(
        "count(*) AS labelled_rows",
        "count_if(has_numbers) AS numeric_complete_rows",
        "count_if(has_numbers AND has_categories) AS reduced_rows",
        "count_if(has_numbers AND has_categories AND label IS NULL) AS unmapped_rows",
    )
    sample_size_sql = (
        f"bigint(bround({settings.sample_share}BD * (reduced_rows - unmapped_rows)))"
    )
    test_size_sql = f"bigint(ceil({settings.test_share}BD * {sample_size_sql}))"
    return counts.select(
        "labelled_rows",
        "numeric_complete_rows",
        "reduced_rows",
        rounded_ratio("100 * reduced_rows", "labelled_rows", 2).alias("reduced_pct"),
        "unmapped_rows",
        F.expr(f"{sample_size_sql} AS sampled_rows"),
        F.expr(f"{sample_size_sql} - {test_size_sql} AS train_rows"),
        F.expr(f"{test_size_sql} AS test_rows"),
    )
