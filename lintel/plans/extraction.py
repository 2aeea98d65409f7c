"""Jobs that extract listings from the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.missing import nan_to_null
from lintel.functions.randomness import SEED
from lintel.operators.cleaning import clean, has_valid_price
from lintel.operators.extraction import (
    profile_missing_values,
    require_columns,
    sample_rows,
    filter_listings,
)
from lintel.sources import files
from lintel.sources.commits import save_table
from lintel.sources.tables import read_database_table, read_table
from lintel.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

ALLOWED_TABLES = ("listings", "recent_listings")


def read_listings(
    spark: SparkSession,
    source: str,
    table: str,
    allowed_tables: Collection[str] = ALLOWED_TABLES,
) -> DataFrame:
    """Read an allowlisted listing table from a directory of Parquet tables or a JDBC URL."""
    if table not in allowed_tables:
        raise ValueError(
            f"The table {table!r} may not be extracted; choose from {sorted(allowed_tables)}"
        )
    reader = read_database_table if source.startswith("jdbc:") else read_table
    listings_df = reader(spark, source, table)
    require_columns(listings_df)
    return listings_df


def extract_stage(
    spark: SparkSession,
    source: str,
    table: str,
    output_dir: str,
    allowed_tables: Collection[str] = ALLOWED_TABLES,
) -> DataFrame:
    """Copy a listing table unchanged to the raw snapshot at `output_dir`, and return the snapshot."""
    return save_table(read_listings(spark, source, table, allowed_tables), output_dir)


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "listings",
) -> DataFrame:
    """Snapshot the listing table and return its missing-value profile."""
    return profile_missing_values(
        extract_stage(spark, data_dir, table, resolve_output_dir(spark, output_dir))
    )


def extract_filtered_listings(
    spark: SparkSession,
    data_dir: str,
    filter_column: str | None = "type_bien",
    filter_value: Any = "villa",
    limit: int | None = None,
) -> DataFrame:
    """Return the listings matching an equality filter on an allowlisted column, including duplicates."""
    return nan_to_null(
        filter_listings(
            read_table(spark, data_dir, "listings"), filter_column, filter_value, limit
        )
    )


def sample_listings(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible, fixed-size uniform sample for quick experiments."""
    return sample_rows(nan_to_null(read_table(spark, data_dir, "listings")), size, seed)


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return deduplicated listings with a valid price, and save a report of removed and remaining row counts."""
    listings_df = read_table(spark, data_dir, "listings")
    n_rows, n_remaining = listings_df.agg(
        F.count("*"), F.count_distinct(F.when(has_valid_price(), F.col("id")))
    ).first()
    counts = {"n_removed": n_rows - n_remaining, "n_remaining": n_remaining}
    files.save_report(
        spark, resolve_output_dir(spark, output_dir), "cleaning_report", counts
    )
    log.info("Cleaning removed %(n_removed)d rows; %(n_remaining)d remain", counts)
    return clean(listings_df)
