"""Streaming upserts of feature store writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.feature_log import ENTITY_KEYS, get_latest_rows
from lintel.sources.tables import FEATURE_VALUE_SCHEMA, stream_table
from lintel.sources.workspace import resolve_output_dir
from lintel.streaming.sinks import upsert_changes


def stream_feature_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest features per entity. Late-arriving rows never overwrite newer ones."""
    features_df = stream_table(spark, data_dir, "feature_values", FEATURE_VALUE_SCHEMA)
    return upsert_changes(
        get_latest_rows(features_df), resolve_output_dir(spark, output_dir), ENTITY_KEYS
    )
