"""Streaming jobs that maintain scores and data quality metrics by upserting only changed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, try_divide

from areascore.functions import hexagons
from areascore.functions.arithmetic import utc_date
from areascore.functions.conditions import label_to_score
from areascore.functions.ranges import RANGE_RULES
from areascore.operators import scoring
from areascore.operators.updates import STAMP_COLUMNS, AreaLedger, add_to_totals
from areascore.sources.keyed_table import KeyedTable
from areascore.sources.storage import scratch_folder
from areascore.streaming.feeds import StreamJob, deduplicate_stream

LATE_AFTER_HOURS = 24


def _observed_score() -> Column:
    return label_to_score("condition_cat").alias("observed")


class CellScores(StreamJob):
    """Maintains running scores per standard hexagon cell as property records arrive."""

    feed_table = "property_records"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        indexed_df = hexagons.with_cell(
            stream_df.where(hexagons.has_valid_coordinates())
        )
        return deduplicate_stream(
            indexed_df.select("propid", hexagons.cell_id(), _observed_score()), "propid"
        )

    def prepare(self) -> None:
        """Bucket the static model scores so each batch reads only the buckets for its keys."""
        folder = scratch_folder(self.spark, "scores")
        self._scores = KeyedTable(self.spark, folder, "propid", bucketed=True)
        self._scores.upsert(self.inputs.read("model_scores"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        properties_df = self.settle(batch_df)
        scores_df = self._scores.read(keys=properties_df.where("observed IS NULL"))
        totals_df = scoring.aggregate_by_area(
            scoring.with_condition_score(properties_df, scores_df), "cell_id"
        )
        add_to_totals(self.table("cell_id"), totals_df, batch_id)

    def read(self) -> DataFrame:
        totals_df = self.table("cell_id").read()
        return totals_df.select(
            "cell_id", "n", *scoring.CATEGORY_COUNT_COLUMNS, scoring.rounded_score()
        )


class CountyScores(StreamJob):
    """Maintains observed scores per county from the ``property_records`` snapshot and CDC feed."""

    feed_table = "property_updates"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("propid", *STAMP_COLUMNS, "fips", _observed_score())

    def prepare(self) -> None:
        self._ledger().open(self.inputs.properties("fips", _observed_score()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger().apply(batch_df, batch_id + 1)

    def read(self) -> DataFrame:
        counties_df = self._ledger().totals.read().where("n > 0")
        score = try_divide("total_worth", "n_observed").alias("observed_score")
        return counties_df.select("fips", "n", "n_observed", "n_missing", score)

    def _ledger(self) -> AreaLedger:
        def aggregate_by_county(deltas_df: DataFrame) -> DataFrame:
            return deltas_df.groupBy("fips").agg(
                expr("sum(sign) AS n"),
                expr("sum(if(observed > 0, sign, 0)) AS n_observed"),
                expr("sum(if(observed IS NULL, sign, 0)) AS n_missing"),
                expr("sum(sign * coalesce(observed, 0)) AS total_worth"),
            )

        return AreaLedger(self.spark, self.folder, "fips", aggregate_by_county)


class DailyQuality(StreamJob):
    """Counts late, incomplete and out-of-range updates per UTC event date; late rows update past dates."""

    feed_table = "property_updates"

    def changes(self, stream_df: DataFrame) -> DataFrame:
        delay_micros = "unix_micros(received_at) - unix_micros(changed_at)"
        is_out_of_range = " OR ".join(rule.broken for rule in RANGE_RULES)
        flags = {
            "deletions": "is_deleted",
            "late": f"{delay_micros} > {LATE_AFTER_HOURS * 3600 * 10**6}",
            "unlabelled": "NOT is_deleted AND condition_cat IS NULL",
            "no_coordinates": "NOT is_deleted AND (lat IS NULL OR lon IS NULL)",
            "out_of_range": f"NOT is_deleted AND ({is_out_of_range})",
        }
        flagged_df = stream_df.select(
            "update_id",
            utc_date("changed_at").alias("change_date"),
            *(expr(condition).alias(flag) for flag, condition in flags.items()),
        )
        return (
            deduplicate_stream(flagged_df, "update_id")
            .groupBy("change_date")
            .agg(
                count("*").alias("updates"),
                *(count_if(flag).alias(flag) for flag in flags),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("change_date").upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table("change_date").read()
