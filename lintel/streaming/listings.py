"""Streaming jobs for listing cleaning, validation and drift monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.columns import NUMERIC_COLUMNS
from lintel.functions.dates import utc_day, utc_week
from lintel.functions.missing import nan_to_null
from lintel.operators import drift
from lintel.operators.cleaning import has_valid_price
from lintel.operators.validation import validate_by_period
from lintel.sources.commits import Table
from lintel.sources.tables import (
    LISTING_SCHEMA,
    create_local_dataframe,
    read_table,
    stream_table,
)
from lintel.sources.workspace import resolve_output_dir
from lintel.streaming.sinks import append_new_rows, deduplicate_stream, upsert_changes

_WEEKLY_REPORT_SCHEMA = (
    "week_start date, feature string, n_cur bigint, psi double, severity string"
)


def stream_clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new, deduplicated listings with a valid price to the training table."""
    clean_df = deduplicate_stream(
        nan_to_null(_stream_recent_listings(spark, data_dir).where(has_valid_price())),
        "id",
    )
    return spark.read.schema(clean_df.schema).parquet(
        append_new_rows(clean_df, resolve_output_dir(spark, output_dir))
    )


def stream_daily_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run range and missing-value checks on each day's listings to detect scraper failures."""
    validation_df = validate_by_period(
        _stream_recent_listings(spark, data_dir),
        utc_day(_event_time()).alias("scrape_day"),
    )
    return upsert_changes(
        validation_df, resolve_output_dir(spark, output_dir), ["scrape_day"]
    )


def stream_weekly_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the PSI of each week's listings against the training data.

    A late row can shift a week's bin edges, so the state holds value counts rather than a
    histogram. Each micro-batch recomputes drift only for the affected weeks.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    keys = ["week_start", "feature"]
    reference_table = Table(spark, f"{base_dir}/reference_counts")
    report_table = Table(spark, f"{base_dir}/report", keys)
    if not reference_table.exists():
        values_df = read_table(spark, data_dir, "listings").select(
            drift.unpivot_numeric(NUMERIC_COLUMNS)
        )
        reference_table.replace(values_df.groupBy("feature", "value").count())

    def update_drift_report(batch_df: DataFrame, counts_table: Table) -> None:
        weeks = [
            row.week_start for row in batch_df.select("week_start").distinct().collect()
        ]
        if weeks:
            counts_df = drift.combine_counts_by_period(
                reference_table.read(), counts_table.read(), "week_start", weeks
            )
            drift_df = drift.compare_numeric_distributions(counts_df, keys)
            report_table.upsert(
                drift_df.select(
                    *keys, "n_cur", "psi", drift.psi_severity().alias("severity")
                )
            )

    current_df = _stream_recent_listings(spark, data_dir).select(
        utc_week(_event_time()).alias("week_start"),
        drift.unpivot_numeric(NUMERIC_COLUMNS),
    )
    upsert_changes(
        current_df.groupBy(*keys, "value").count(),
        f"{base_dir}/counts",
        [*keys, "value"],
        then=update_drift_report,
    )
    return (
        report_table.read()
        if report_table.exists()
        else create_local_dataframe(spark, [], _WEEKLY_REPORT_SCHEMA)
    )


def _stream_recent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "recent_listings", LISTING_SCHEMA)


def _event_time() -> Column:
    return F.coalesce("scraped_at", "loaded_at")
