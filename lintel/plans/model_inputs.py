"""Loaders for the training and inference data used by the model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.columns import MODEL_INPUTS, PROPERTY_TYPE
from lintel.operators.cleaning import deduplicate_listings, select_priced_listings
from lintel.operators.labels import select_labelled_listings
from lintel.sources.tables import read_table
from lintel.sources.workspace import materialize


def load_priced_rows(
    spark: SparkSession, data_dir: str, table: str = "listings"
) -> DataFrame:
    """Load cleaned listings with their price and model inputs."""
    return select_priced_listings(read_table(spark, data_dir, table), MODEL_INPUTS)


def load_price_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the result of `load_priced_rows`, since fitting makes multiple passes over it."""
    return materialize(load_priced_rows(spark, data_dir))


def load_type_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned listings with their label and model inputs, materialized for reuse."""
    return materialize(
        select_labelled_listings(read_table(spark, data_dir, "listings"), MODEL_INPUTS)
    )


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated recent listings with their model inputs only, to avoid target leakage."""
    return deduplicate_listings(
        read_table(spark, data_dir, "recent_listings"), MODEL_INPUTS
    )


def load_unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned recent listings absent from the training extract, with price and type, materialized for reuse."""
    recent_df = select_priced_listings(
        read_table(spark, data_dir, "recent_listings"), [*MODEL_INPUTS, PROPERTY_TYPE]
    )
    return materialize(
        recent_df.join(
            read_table(spark, data_dir, "listings").select("id"), "id", "left_anti"
        )
    )
