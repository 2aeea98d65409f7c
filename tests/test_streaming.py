"""Check that streaming jobs match the batch result across incremental input, restarts and failures."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lintel.sources.commits import Table
from lintel.streaming import (
    features,
    features_sql,
    listings,
    listings_sql,
    predictions,
    predictions_sql,
)
from tests.helpers import assert_matches_sql

STREAMS = {
    listings.stream_clean_listings: (
        "recent_listings",
        listings_sql.CLEAN_RECENT_LISTINGS_SQL,
    ),
    listings.stream_daily_validation: (
        "recent_listings",
        listings_sql.DAILY_VALIDATION_SQL,
    ),
    listings.stream_weekly_drift: ("recent_listings", listings_sql.WEEKLY_DRIFT_SQL),
    predictions.stream_score_requests: (
        "valuation_requests",
        predictions_sql.DAILY_COUNTERS_SQL,
    ),
    predictions.stream_model_quality: (
        "price_predictions",
        predictions_sql.MONTHLY_QUALITY_SQL,
    ),
    features.stream_feature_upserts: (
        "feature_values",
        features_sql.LATEST_FEATURES_SQL,
    ),
}


def deliver_files_incrementally(source_dir: str, landing_dir: Path, table_name: str):
    """Copy the static tables to the landing directory, then copy one file of the streamed table per iteration."""
    shutil.copytree(
        source_dir, landing_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (landing_dir / f"{table_name}.parquet").mkdir()
    for part_file in sorted(Path(source_dir, f"{table_name}.parquet").iterdir()):
        yield shutil.copy(part_file, landing_dir / f"{table_name}.parquet")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_restart_after_each_file_processes_rows_exactly_once(
    spark, hostile_tables, tmp_path, job
):
    table_name, reference_sql = STREAMS[job]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    for _ in deliver_files_incrementally(hostile_tables, landing_dir, table_name):
        job(spark, str(landing_dir), output_dir)
    assert_matches_sql(
        job(spark, str(landing_dir), output_dir), hostile_tables, reference_sql
    )


def test_replaying_batch_after_crash_before_checkpoint_commit_is_idempotent(
    spark, hostile_tables, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    original_upsert = Table.upsert

    def upsert_then_crash(table, df):
        original_upsert(table, df)
        raise RuntimeError("lost after writing")

    for _ in deliver_files_incrementally(hostile_tables, landing_dir, "feature_values"):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "upsert", upsert_then_crash)
            features.stream_feature_upserts(spark, str(landing_dir), output_dir)
        result_df = features.stream_feature_upserts(spark, str(landing_dir), output_dir)
    assert_matches_sql(result_df, hostile_tables, features_sql.LATEST_FEATURES_SQL)
