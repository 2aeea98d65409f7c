"""Filtering, sampling and profiling of listing tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.columns import REQUIRED_COLUMNS
from lintel.functions.missing import is_missing
from lintel.functions.randomness import SEED, uniform
from lintel.operators.sizing import broadcast_if_small

# Columns on which an extract may be filtered.
FILTER_COLUMNS = ("ville", "type_bien", "region", "annee", "mois")


def require_columns(listings: DataFrame) -> None:
    """Raise a ValueError listing the available columns if any required column is missing."""
    missing_columns = [
        name for name in REQUIRED_COLUMNS if name not in listings.columns
    ]
    if missing_columns:
        raise ValueError(
            f"Required columns {missing_columns} are absent; available columns: {listings.columns}"
        )


def filter_listings(
    listings: DataFrame,
    filter_column: str | None = None,
    filter_value: Any = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the rows where `filter_column` equals `filter_value`, keeping the lowest ids if `limit` is set.

    The filter is applied only if both the column and the value are given.
    """
    require_columns(listings)
    if filter_column is not None and filter_column not in FILTER_COLUMNS:
        raise ValueError(
            f"Cannot filter on {filter_column!r}; choose from {FILTER_COLUMNS}"
        )
    if filter_column is not None and filter_value is not None:
        listings = listings.where(F.col(filter_column) == F.lit(filter_value))
    if limit is not None:
        _require_positive_integer("limit", limit)
        listings = listings.orderBy("id").limit(limit)
    return listings


def sample_rows(listings: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer.

    Each row gets an exponentially distributed sort key, and the smallest keys are selected. Sampling
    runs on ids only, to avoid shuffling wide rows. Keys for duplicates of an id are generated in
    ascending order, so a heavily duplicated row needs at most `size` random draws.
    """
    _require_positive_integer("size", size)
    require_columns(listings)
    candidates = (
        listings.groupBy("id")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(size))))
        )
    )
    remaining_copies = F.col("copies") - F.col("copy") + 1
    key_increment = (
        -F.log1p(-uniform("sample", "id", "copy", seed=seed)) / remaining_copies
    )
    sort_key = F.sum(key_increment).over(Window.partitionBy("id").orderBy("copy"))
    sampled_ids = (
        candidates.select("id", sort_key.alias("arrival"))
        .orderBy("arrival", "id")
        .limit(size)
    )
    sample_counts = sampled_ids.groupBy("id").agg(F.count("*").alias("_draws"))
    return (
        listings.join(broadcast_if_small(sample_counts, n_bytes=16 * size), "id")
        .distinct()
        .withColumn("_draws", F.explode(F.sequence(F.lit(1), "_draws")))
        .select(listings.columns)
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column with missing values, ranked by descending missing count, in a single pass."""
    counts = [
        F.struct(
            (-F.count_if(is_missing(field))).alias("order"),
            F.lit(field.name).alias("name"),
        )
        for field in df.schema
    ]
    n_missing = -F.col("col.order")
    return (
        df.agg(
            F.count("*").alias("n_rows"), F.sort_array(F.array(*counts)).alias("counts")
        )
        .select("n_rows", F.posexplode("counts"))
        .where(n_missing > 0)
        .select(
            F.col("col.name").alias("column_name"),
            (F.col("pos") + 1).alias("ordinal"),
            "n_rows",
            n_missing.alias("n_missing"),
            (100.0 * n_missing / F.col("n_rows")).alias("missing_pct"),
        )
    )


def _require_positive_integer(name: str, value: Any) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"The {name} must be a positive integer, not {value!r}")
