"""Streaming jobs that clean property updates, attach census areas and impute conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from areascore import datasets
from areascore.functions.ranges import CLEANED_COLUMNS
from areascore.models.boosted_trees import TreeTable
from areascore.operators.enrichment import with_cleaned_numbers
from areascore.operators.features import FeatureSet, feature_columns
from areascore.operators.scoring import COMPLETED_COLUMNS, with_completed_condition
from areascore.operators.updates import winning_updates
from areascore.session import run_concurrently
from areascore.sources.storage import write_table
from areascore.streaming.feeds import StreamJob, deduplicate_stream


class EnrichedUpdates(StreamJob):
    """Appends deduplicated non-delete updates with cleaned numeric columns and census areas."""

    feed_table = "property_updates"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.where("NOT is_deleted"), "update_id")

    def prepare(self) -> None:
        self._census = datasets.build_census_index(self.inputs).stored()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = self._census.attach_first(
            with_cleaned_numbers(self.settle(batch_df)), "update_id"
        )
        write_table(enriched_df, f"{self.folder}/table/batch={batch_id}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/table").select(
            "update_id",
            "propid",
            *CLEANED_COLUMNS,
            "geoid10",
            "ruca2010",
            "geoid12",
            "med_hh_inc",
            "geoid11",
            "poverty_pct",
        )


class CompletedConditions(StreamJob):
    """Upserts each updated property's condition, imputing missing ones with ``model_trees``."""

    feed_table = "property_updates"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return winning_updates(stream_df)

    def prepare(self) -> None:
        self._model, self._census = run_concurrently(
            self.spark,
            lambda: TreeTable(self.inputs.read("model_trees")),
            lambda: datasets.build_census_index(self.inputs).stored(),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = self._census.attach_first(
            with_cleaned_numbers(self.settle(batch_df)), "propid"
        )
        meta_cols = ("propid", "update_id", "is_deleted")
        features_df = enriched_df.select(
            *meta_cols,
            "condition_cat",
            *feature_columns(FeatureSet.of_table(enriched_df)),
        )
        imputed_df = with_completed_condition(self._model.predict(features_df))
        self.table("propid").upsert(
            imputed_df.select(*meta_cols, *COMPLETED_COLUMNS), batch_id
        )

    def read(self) -> DataFrame:
        return self.table("propid").read().where("NOT is_deleted").drop("is_deleted")
