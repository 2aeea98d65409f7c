"""Jobs that evaluate past price model versions from their logged predictions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.columns import PRICE
from lintel.functions.basics import first_match, explode_records
from lintel.functions.missing import is_finite
from lintel.operators import intervals, price_metrics
from lintel.operators.cleaning import deduplicate_listings
from lintel.operators.sizing import broadcast_if_small
from lintel.sources import files
from lintel.sources.commits import save_table
from lintel.sources.tables import read_table
from lintel.sources.workspace import resolve_output_dir, materialize

log = logging.getLogger(__name__)

VERSION_KEYS = ["model_version"]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics and quality band on the test set."""
    return price_metrics.compute_error_metrics(
        _read_labelled_predictions(spark, data_dir, "test"), VERSION_KEYS
    )


def predicted_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test prediction with its residuals and its model's plot axis limits."""
    test_df = _read_labelled_predictions(spark, data_dir, "test").withColumns(
        {
            "residual": price_metrics.residual(),
            "relative_pct": price_metrics.relative_residual(),
        }
    )
    limits_df = price_metrics.compute_axis_limits(
        _read_prediction_log(spark, data_dir, "test").where(
            _has_finite_price_and_prediction()
        ),
        VERSION_KEYS,
    )
    return test_df.join(
        broadcast_if_small(materialize(limits_df)), VERSION_KEYS
    ).select(*test_df.columns, "axis_min", "axis_max")


def residual_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each model's raw and relative test residuals."""
    measures = {
        "residual": price_metrics.residual(),
        "relative_pct": price_metrics.relative_residual(),
    }
    exploded_measures = explode_records(
        {"measure": F.lit(name), "value": value} for name, value in measures.items()
    )
    test_df = materialize(_read_labelled_predictions(spark, data_dir, "test"))
    return price_metrics.compute_histograms(
        test_df.select(*VERSION_KEYS, exploded_measures), [*VERSION_KEYS, "measure"]
    )


def error_by_price_quintile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's median test error per price quintile.

    Models with duplicate quintile edges are skipped and can be identified from the saved edges.
    """
    test_df = materialize(_read_labelled_predictions(spark, data_dir, "test"))
    quintiles_dir = resolve_output_dir(spark, output_dir)
    quintiles_df = save_table(
        price_metrics.compute_price_quintiles(test_df, VERSION_KEYS), quintiles_dir
    )
    n_skipped, first_skipped = (
        quintiles_df.where(~F.col("distinct"))
        .agg(F.count("*"), F.min("model_version"))
        .first()
    )
    if n_skipped:
        log.warning(
            "Skipped %d versions, such as %s, for repeated quintile edges; see %s",
            n_skipped,
            first_skipped,
            quintiles_dir,
        )
    return price_metrics.median_error_by_quintile(test_df, quintiles_df, VERSION_KEYS)


def errors_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test error metrics per city, flagging cities with a low R2."""
    test_df = _read_labelled_predictions(spark, data_dir, "test", "listing_id")
    listing_cities_df = deduplicate_listings(
        read_table(spark, data_dir, "listings"), ["ville"]
    )
    return price_metrics.compute_metrics_by_city(
        test_df, listing_cities_df, VERSION_KEYS
    ).select("*", price_metrics.is_low_r2())


def conformal_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate and save a 95% conformal radius per model, and add prediction intervals to the live predictions."""
    base_dir = resolve_output_dir(spark, output_dir)
    calibration_df = _read_prediction_log(spark, data_dir, "calibration")
    radii_df = save_table(
        intervals.compute_conformal_radius(calibration_df.distinct(), VERSION_KEYS),
        f"{base_dir}/radii",
    )
    radii_df = broadcast_if_small(radii_df)
    live_df = (
        _read_prediction_log(spark, data_dir, "live")
        .join(radii_df, VERSION_KEYS)
        .select("prediction_id", "prediction", "radius")
    )

    def with_bounds(df: DataFrame) -> DataFrame:
        return intervals.with_radius_bounds(df, F.col("radius"))

    issue_conditions = {
        "n_calibration_left_out": (F.col("dataset") == "calibration")
        & ~_has_finite_price_and_prediction().eqNullSafe(True),
        "n_zero_width": (F.col("dataset") == "live")
        & (intervals.interval_width() == 0),
    }
    predictions_df = with_bounds(
        read_table(spark, data_dir, "price_predictions").join(
            radii_df, VERSION_KEYS, "left"
        )
    )
    issues_df = (
        predictions_df.select(
            "prediction_id", first_match(issue_conditions).alias("fault")
        )
        .where(F.isnotnull("fault"))
        .distinct()
    )
    issue_counts = dict.fromkeys(issue_conditions, 0) | dict(
        issues_df.groupBy("fault").count().collect()
    )
    files.save_report(spark, base_dir, "interval_report", issue_counts)
    log.info(
        "Left out %(n_calibration_left_out)d calibration rows; %(n_zero_width)d intervals have no width",
        issue_counts,
    )
    return with_bounds(live_df.distinct()).select(
        "prediction_id",
        "radius",
        intervals.is_valid_prediction().alias("usable"),
        "lower_bound",
        "upper_bound",
        intervals.interval_width().alias("interval_width"),
        intervals.format_interval().alias("formatted"),
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model's calibrated intervals achieve 95% coverage on the test set."""
    radii_df = materialize(
        intervals.compute_conformal_radius(
            _read_labelled_predictions(spark, data_dir, "calibration"), VERSION_KEYS
        )
    )
    test_df = _read_labelled_predictions(spark, data_dir, "test").join(
        broadcast_if_small(radii_df), VERSION_KEYS
    )
    coverage_df = intervals.compute_coverage(
        intervals.with_radius_bounds(test_df, F.col("radius")), radii_df.columns
    )
    return coverage_df.select(
        *VERSION_KEYS,
        "n_calibration",
        "n_test",
        "radius",
        "picp",
        "mpiw",
        "coverage_gap",
        "needs_recalibration",
    )


def approx_conformal_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's 95% conformal radius with a quantile sketch. It is never below the exact radius."""
    return intervals.sketch_conformal_radius(
        _read_labelled_predictions(spark, data_dir, "calibration"), VERSION_KEYS
    )


def _read_prediction_log(
    spark: SparkSession, data_dir: str, dataset: str, *extra_cols: str
) -> DataFrame:
    """Read the logged predictions for one dataset, including duplicates."""
    predictions_df = read_table(spark, data_dir, "price_predictions").where(
        F.col("dataset") == dataset
    )
    return predictions_df.select(
        "prediction_id", *VERSION_KEYS, PRICE, "prediction", *extra_cols
    )


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, dataset: str, *extra_cols: str
) -> DataFrame:
    """Read one dataset's deduplicated predictions where both the actual and predicted price are finite."""
    return (
        _read_prediction_log(spark, data_dir, dataset, *extra_cols)
        .where(_has_finite_price_and_prediction())
        .distinct()
    )


def _has_finite_price_and_prediction() -> Column:
    return is_finite(PRICE) & is_finite("prediction")
