"""Features derived from a listing's own columns. A feature is skipped if its source columns are missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lintel.columns import AMENITIES, PRICE, PROPERTY_TYPE, UNKNOWN_LOCATION
from lintel.functions.basics import total
from lintel.functions.dates import parse_utc, utc_day, whole_days_between
from lintel.functions.missing import finite_or_null

# Columns that may hold the posting time, in order of preference.
DATE_COLUMNS = ("date_annonce", "created_at", "date_scraping")


class FeatureSpace(NamedTuple):
    """Model inputs: numeric features with imputation values, and location columns with their one-hot `feature` names."""

    fills: Mapping[str, float]
    places: Sequence[str]
    indicators: DataFrame


def with_interactions(rows: DataFrame) -> DataFrame:
    """Add interaction features (products and ratios) of area and room counts; null where undefined."""
    surface = finite_or_null("surface_m2")
    bedrooms = finite_or_null("nb_chambres")
    bathrooms = finite_or_null("nb_salles_bain")
    derived_columns = {}
    if {"surface_m2", "nb_chambres"} <= set(rows.columns):
        derived_columns["surface_x_chambres"] = finite_or_null(surface * bedrooms)
        derived_columns["surface_par_chambre"] = F.try_divide(surface, bedrooms + 1)
    if {"nb_chambres", "nb_salles_bain"} <= set(rows.columns):
        derived_columns["ratio_chambres_bains"] = F.try_divide(bedrooms, bathrooms + 1)
    return rows.withColumns(derived_columns)


def indicator_name(place: str) -> Column:
    """Return the one-hot feature name for a row's value in the location column `place`."""
    return F.concat(F.lit(f"{place}_"), F.coalesce(place, F.lit(UNKNOWN_LOCATION)))


def with_row_features(rows: DataFrame, is_training: Column) -> DataFrame:
    """Add interaction features, the luxury score, the classification target and the price features.

    Price features are null for non-training rows, where price is the prediction target.
    The source site's `categorie_prix` is a price band, so it is replaced or dropped.
    """
    derived_columns = {}
    amenities = [name for name in AMENITIES if name in rows.columns]
    if amenities:
        derived_columns["score_luxe"] = total(
            F.coalesce(F.col(name).try_cast("int"), F.lit(0)) for name in amenities
        )
    if PROPERTY_TYPE in rows.columns:
        derived_columns["categorie_prix"] = F.col(PROPERTY_TYPE).cast("string")
    if PRICE in rows.columns:
        price = F.when(is_training, finite_or_null(PRICE))
        derived_columns["log_prix"] = F.log1p(price)
        if "surface_m2" in rows.columns:
            derived_columns["prix_par_m2"] = finite_or_null(
                F.try_divide(price, finite_or_null("surface_m2") + 1)
            )
            derived_columns["log_prix_par_m2"] = F.log1p(derived_columns["prix_par_m2"])
    return with_interactions(rows.drop("categorie_prix")).withColumns(derived_columns)


def with_temporal_features(
    rows: DataFrame, newest_of: DataFrame | None = None
) -> DataFrame:
    """Add the posting time, its month, quarter and weekend flag, and the listing's age in days.

    Age is relative to the latest posting time in `newest_of`, which defaults to `rows`, and
    is never negative.
    """
    date_col = next((name for name in DATE_COLUMNS if name in rows.columns), None)
    if date_col is None:
        return rows
    is_string = isinstance(rows.schema[date_col].dataType, StringType)
    posted_at = parse_utc(date_col) if is_string else F.col(date_col).cast("timestamp")
    max_posted_at = (
        (rows if newest_of is None else newest_of).agg(F.max(posted_at)).scalar()
    )
    posted_date = utc_day("posted_at")
    return rows.withColumn("posted_at", posted_at).withColumns(
        {
            "mois_annonce": F.month(posted_date),
            "trimestre": F.quarter(posted_date),
            "est_weekend": F.when(F.weekday(posted_date) >= 5, 1).otherwise(0),
            "jours_depuis_annonce": whole_days_between(
                "posted_at", F.greatest(max_posted_at, "posted_at")
            ),
        }
    )
