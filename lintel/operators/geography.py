"""Price statistics by location, fitted on training data and joined onto any dataset.

They are derived from the target price, so they are for analysis only and never used as model inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.columns import PRICE
from lintel.functions.basics import explode_records
from lintel.functions.statistics import weighted_mean
from lintel.operators.ordered import quantile, rank_distinct_values
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

# Rank assigned to every city when the training data has no cities.
DEFAULT_CITY_RANK = 999.0

# Accuracy for `percentile_approx`: the rank error is at most 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000


def fit_location_prices(training_df: DataFrame) -> DataFrame:
    """Compute the exact median and mean price per city, per region and overall, and rank the cities.

    The city with the highest median price ranks first; ties get their average rank.
    """
    geo_levels = {
        name: F.col(name) for name in ("ville", "region") if name in training_df.columns
    }
    geo_levels["global"] = F.lit("all")
    prices = training_df.select(
        PRICE,
        explode_records(
            {"geo_level": F.lit(level), "place": location}
            for level, location in geo_levels.items()
        ),
    ).where(F.col("place").isNotNull())
    statistics = materialize(
        rank_distinct_values(prices, ["geo_level", "place"], PRICE)
        .groupBy("geo_level", "place")
        .agg(
            F.sum("n").alias("n_rows"),
            quantile(0.5).alias("prix_median"),
            weighted_mean("value", "n").alias("prix_mean"),
        )
    )
    city_ranks = rank_distinct_values(
        statistics.where("geo_level = 'ville'"), ["geo_level"], "prix_median"
    ).select(
        "geo_level",
        F.col("value").alias("prix_median"),
        (F.col("size") - F.col("rank") + (F.col("n") + 1) / 2).alias("price_rank"),
    )
    return statistics.join(city_ranks, ["geo_level", "prix_median"], "left").select(
        *statistics.columns, "price_rank"
    )


def with_location_prices(df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Join stored `fit_location_prices` statistics. Unseen locations get the global median and rank last."""
    global_median, max_rank, n_bytes = statistics.agg(
        F.max(F.when(F.col("geo_level") == "global", F.col("prix_median"))),
        F.max("price_rank"),
        F.sum(F.octet_length("place") + 32),
    ).first()
    fallback_price = F.lit(global_median).cast("double")
    fallback_rank = F.lit(DEFAULT_CITY_RANK if max_rank is None else max_rank + 1)
    features_by_level = {
        "ville": {
            "ville_prix_median": ("prix_median", fallback_price),
            "ville_prix_mean": ("prix_mean", fallback_price),
            "ville_rang_prix": ("price_rank", fallback_rank),
        },
        "region": {"region_prix_median": ("prix_median", fallback_price)},
    }
    for level, features in features_by_level.items():
        if level not in df.columns:
            continue
        lookup_df = statistics.where(F.col("geo_level") == level).select(
            F.col("place").alias(level),
            *[
                F.col(source_col).alias(name)
                for name, (source_col, _) in features.items()
            ],
        )
        df = df.join(broadcast_if_small(lookup_df, n_bytes or 0), level, "left").select(
            *df.columns,
            *[
                F.coalesce(name, fallback).alias(name)
                for name, (_, fallback) in features.items()
            ],
        )
    return df


def approx_city_prices(training_df: DataFrame) -> DataFrame:
    """Compute each city's exact count, exact mean price and approximate median in one pass, without sorting."""
    return (
        training_df.where(F.col("ville").isNotNull())
        .groupBy("ville")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(PRICE).alias("prix_mean"),
            F.percentile_approx(PRICE, 0.5, SKETCH_ACCURACY).alias("prix_median"),
        )
    )
