"""Regression error metrics over rows with a finite `prix` and `prediction`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.columns import PRICE, UNKNOWN_LOCATION
from lintel.functions.basics import first_match, explode_records, total
from lintel.functions.statistics import (
    bin_edge,
    equal_width_bin,
    weighted_mean,
    weighted_sum_squared_deviations,
)
from lintel.operators.ordered import quantile, rank_distinct_values
from lintel.operators.run_records import ALERT_THRESHOLDS
from lintel.operators.sizing import broadcast_if_small
from lintel.sources.workspace import materialize

# Minimum R² for each quality band.
R2_BANDS = {"excellent": 0.85, "good": 0.70, "fair": 0.50}

N_HISTOGRAM_BINS = 45
QUINTILE_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def residual() -> Column:
    """Return the actual price minus the prediction."""
    return F.col(PRICE) - F.col("prediction")


def relative_residual() -> Column:
    """Return the residual as a percentage of the price, clipped to [-100, 100]. The + 1 avoids division by zero."""
    percent = residual() / (F.abs(PRICE) + 1) * 100
    return F.greatest(F.least(percent, F.lit(100.0)), F.lit(-100.0))


def scatter(actual: str = PRICE) -> Column:
    """Aggregate to the sum of squared deviations from the mean, or null if all values are equal."""
    return F.when(F.min(actual) < F.max(actual), F.var_pop(actual) * F.count(actual))


def r_squared(actual: str = PRICE, predicted: str = "prediction") -> Column:
    """Aggregate to the coefficient of determination: the fraction of variance explained by the predictions."""
    error = F.col(actual) - F.col(predicted)
    return 1 - F.try_divide(F.sum(error * error), scatter(actual))


def compute_error_metrics(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute MAE, MSE, RMSE, MAPE, R² and the quality band per group. Supports streaming DataFrames."""
    mse = F.avg(residual() * residual())
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.abs(residual())).alias("mae"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(100 * F.abs(F.try_divide(residual(), PRICE))).alias("mape"),
            r_squared().alias("r2"),
        )
        .withColumn(
            "quality",
            first_match(
                {band: F.col("r2") >= min_r2 for band, min_r2 in R2_BANDS.items()},
                "weak",
            ),
        )
    )


def is_low_r2() -> Column:
    """Return whether `r2` is non-null and below its alert threshold."""
    return F.coalesce(F.col("r2") < ALERT_THRESHOLDS["R2"], F.lit(False)).alias("alert")


def evaluate_constant_baselines(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute error metrics for baselines that always predict the training mean, median or 75th percentile."""
    baselines = {
        "dummy_mean": weighted_mean("value", "n"),
        "dummy_median": quantile(0.5),
        "dummy_quantile75": quantile(0.75),
    }
    baseline_values = (
        rank_distinct_values(train_df, [], PRICE).agg(*baselines.values()).first()
    )
    predictions = explode_records(
        {"baseline": F.lit(name), "prediction": F.lit(value).cast("double")}
        for name, value in zip(baselines, baseline_values, strict=True)
    )
    return compute_error_metrics(
        test_df.select(PRICE, predictions), ["baseline", "prediction"]
    )


def compute_metrics_by_city(
    df: DataFrame, cities: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute MAE, RMSE and R² per group and city, joining `listing_id` to `cities` (id, ville).

    Some listings are scored very often, so errors are pre-aggregated per listing to avoid join skew.
    """
    per_listing_df = df.groupBy(*keys, F.col("listing_id").alias("id")).agg(
        F.count("*").alias("n"),
        F.sum(F.abs(residual())).alias("absolute"),
        F.sum(residual() * residual()).alias("squared"),
        F.when(F.min(PRICE) < F.max(PRICE), F.avg(PRICE))
        .otherwise(F.min(PRICE))
        .alias("mean"),
        F.coalesce(scatter(), F.lit(0.0)).alias("scatter"),
    )
    return (
        per_listing_df.join(cities, "id", "left")
        .fillna({"ville": UNKNOWN_LOCATION})
        .groupBy(*keys, "ville")
        .agg(
            F.sum("n").alias("n_rows"),
            (F.sum("absolute") / F.sum("n")).alias("mae"),
            F.sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
            (
                1
                - F.try_divide(
                    F.sum("squared"),
                    F.sum("scatter") + weighted_sum_squared_deviations("mean", "n"),
                )
            ).alias("r2"),
        )
    )


def compute_axis_limits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the combined range of prices and predictions per group. Duplicates do not affect the result."""
    return df.groupBy(*keys).agg(
        F.min(F.least(PRICE, "prediction")).alias("axis_min"),
        F.max(F.greatest(PRICE, "prediction")).alias("axis_max"),
    )


def compute_histograms(
    df: DataFrame, keys: Sequence[str], n_bins: int = N_HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of `value` per group, including empty bins."""
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = materialize(
        df.groupBy(*keys).agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
        )
    )
    binned_df = df.join(broadcast_if_small(bounds_df), list(keys)).select(
        *bounds_df.columns,
        equal_width_bin("value", "low", "high", n_bins).alias("bin"),
        F.lit(1).alias("n"),
    )
    all_bins_df = bounds_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))), F.lit(0)
    )
    return (
        binned_df.union(all_bins_df)
        .groupBy(*keys, "bin", bin_edge("bin", "low", "high", n_bins).alias("bin_low"))
        .agg(F.sum("n").alias("n_rows"))
    )


def compute_price_quintiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute, per group, the six exact quintile `edges` of the price and whether they are `distinct`."""
    edges = F.array(*[quantile(fraction) for fraction in QUINTILE_EDGES])
    return (
        rank_distinct_values(df, keys, PRICE)
        .groupBy(*keys)
        .agg(edges.alias("edges"))
        .withColumn(
            "distinct", F.size(F.array_distinct("edges")) == len(QUINTILE_EDGES)
        )
    )


def with_quintile(
    df: DataFrame, quintiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the right-closed price `quintile` and its bounds, `price_low` and `price_high`.

    `quintiles` is the stored output of `compute_price_quintiles`. Groups with duplicate edges are dropped.
    """
    quintile_index = total(
        (F.col(PRICE) > F.col("edges")[index]).cast("int")
        for index in range(1, len(QUINTILE_EDGES) - 1)
    )
    quintile_columns = {
        "quintile": F.concat(F.lit("Q"), (quintile_index + 1).cast("string")),
        "price_low": F.get("edges", quintile_index),
        "price_high": F.get("edges", quintile_index + 1),
    }
    return df.join(
        broadcast_if_small(quintiles.where(F.col("distinct"))), list(keys)
    ).withColumns(quintile_columns)


def median_error_by_quintile(
    df: DataFrame, quintiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the exact median absolute error for each quintile assigned by `with_quintile`."""
    group_keys = [*keys, "quintile", "price_low", "price_high"]
    return (
        rank_distinct_values(
            with_quintile(df, quintiles, keys), group_keys, F.abs(residual())
        )
        .groupBy(*group_keys)
        .agg(F.sum("n").alias("n_rows"), quantile(0.5).alias("median_abs_error"))
    )
