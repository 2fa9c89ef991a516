"""Test streaming jobs on hand-written batches, crashing between sink write and checkpoint commit."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from areascore.streaming.feeds import read_feed
from areascore.streaming.properties import CompletedConditions, EnrichedUpdates
from areascore.streaming.summaries import CellScores, CountyScores, DailyQuality
from tests.support import write_tables


def _make_update(update_id, propid, day, **values):
    return {
        "update_id": update_id,
        "propid": propid,
        "is_deleted": not values,
        "changed_at": day and datetime(2025, 1, day, tzinfo=UTC),
        "received_at": datetime(2025, 1, 3, tzinfo=UTC),
        **values,
    }


RELABEL_UPDATE = _make_update(
    10, 1, 2, fips="b", condition_cat="Poor", lon=0.25, lat=0.25, taxamt=5.0
)
FIRST_BATCH = [
    RELABEL_UPDATE,
    _make_update(11, 2, 3),
    _make_update(12, 3, 1, fips="a", condition_cat="Good"),
]
# A duplicate, a late update that predates a delete, a delete, a null event time and an insert.
SECOND_BATCH = [
    RELABEL_UPDATE,
    _make_update(13, 2, 1, fips="a"),
    _make_update(14, 3, 2),
    _make_update(15, 1, None, fips="c"),
    _make_update(16, 4, 2, yearbuilt=1990, rooftype_cat="Hip"),
]


def _run_with_restart(spark, job_type, input_dir, folder, batches):
    """Process the first batch, crash after writing the second, restart and return the output."""

    class CrashingJob(job_type):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise RuntimeError("power cut")

    def run_to_completion(job_cls):
        job = job_cls(spark, input_dir, str(folder / "job"))
        job.start(
            read_feed(spark, str(folder / "feed"), job.feed_table)
        ).awaitTermination()
        return job

    write_tables(folder / "feed/1", **{job_type.feed_table: batches[0]})
    run_to_completion(job_type)
    write_tables(folder / "feed/2", **{job_type.feed_table: batches[1]})
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_to_completion(CrashingJob)
    return run_to_completion(job_type).read()


def test_updates_are_enriched_exactly_once(spark, odd_dir, tmp_path):
    result_df = _run_with_restart(
        spark, EnrichedUpdates, odd_dir, tmp_path, [FIRST_BATCH, SECOND_BATCH]
    )
    assert sorted(result_df.select("update_id", "taxamt_cln", "geoid11").collect()) == [
        (10, None, "01001000100"),
        *((update_id, None, None) for update_id in (12, 13, 15, 16)),
    ]


def test_completed_conditions_keep_only_current_properties(spark, odd_dir, tmp_path):
    result_df = _run_with_restart(
        spark, CompletedConditions, odd_dir, tmp_path, [FIRST_BATCH, SECOND_BATCH]
    )
    assert sorted(result_df.collect()) == [
        (1, 10, "Average", "Poor", 1),
        (4, 16, "Fair", "Fair", 2),
    ]


def test_county_scores_retract_moved_and_deleted_properties(spark, tmp_path):
    records = [
        {"propid": n, "fips": "a", "condition_cat": "Excellent"} for n in (1, 2, 2)
    ]
    records.append({"propid": 5, "fips": "b", "condition_cat": "Fair"})
    folder = write_tables(tmp_path / "in", property_records=records)
    result_df = _run_with_restart(
        spark, CountyScores, folder, tmp_path, [FIRST_BATCH, SECOND_BATCH]
    )
    assert set(result_df.collect()) == {("b", 2, 2, 0, 2.5), (None, 1, 0, 1, None)}


def test_late_records_update_metrics_for_their_event_date(spark, odd_dir, tmp_path):
    result_df = _run_with_restart(
        spark, DailyQuality, odd_dir, tmp_path, [FIRST_BATCH, SECOND_BATCH]
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == {
        date(2025, 1, 1): (2, 0, 2, 1, 2, 0),
        date(2025, 1, 2): (3, 1, 0, 1, 1, 1),
        date(2025, 1, 3): (1, 1, 0, 0, 0, 0),
        None: (1, 0, 0, 1, 1, 0),
    }
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "job/progress/offsets/0").read_text()
    )


def test_cell_scores_deduplicate_across_files(spark, tmp_path):
    scores = [{"propid": 2, "in_training": False, "probs": [0.5, 0.5, 0, 0, 0, 0]}]
    folder = write_tables(tmp_path / "in", model_scores=scores)
    labelled, predicted, unscored = (
        {"propid": n, "lon": 0.0, "lat": 0.0, "condition_cat": label}
        for n, label in enumerate(["Good", None, None], start=1)
    )
    batches = [[labelled, {"propid": 4}], [labelled, predicted, unscored]]
    result_df = _run_with_restart(spark, CellScores, folder, tmp_path, batches)
    assert result_df.collect() == [("0:0", 3, 1, 0, 0, 0, 1, 0, 2, 3.0)]
