"""Filtering and deduplication of listings for modelling."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.columns import PRICE
from lintel.functions.missing import nan_to_null


def has_valid_price() -> Column:
    """Check that the price is positive and finite, using plain comparisons to allow Parquet predicate pushdown."""
    return (F.col(PRICE) > 0) & (F.col(PRICE) < math.inf)


def clean(listings: DataFrame) -> DataFrame:
    """Drop rows without a valid price, convert NaN to null and remove exact duplicates."""
    return nan_to_null(listings.where(has_valid_price())).distinct()


def deduplicate_listings(listings: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Return one row per listing, with `id` and any of `columns` present in the input.

    Rows that share an id are exact duplicates, so the other columns need not be read or shuffled.
    """
    available_cols = [name for name in columns if name in listings.columns]
    return nan_to_null(listings.select("id", *available_cols)).distinct()


def select_priced_listings(
    listings: DataFrame, columns: Iterable[str] = ()
) -> DataFrame:
    """Return the same rows as `clean`, projected to the id, the price and `columns`."""
    return deduplicate_listings(listings.where(has_valid_price()), [PRICE, *columns])
