"""Split-conformal prediction intervals over rows with `prix` and `prediction`."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.columns import PRICE
from lintel.functions.basics import ColumnOrName, column, typed_literal
from lintel.functions.missing import finite_or_null, is_finite
from lintel.functions.text import format_price_range, format_amount
from lintel.operators.ordered import rank_distinct_values, value_at_rank

DEFAULT_CONFIDENCE = 0.95
MIN_CALIBRATION_ROWS = 2

# Maximum deviation of coverage from the confidence level before intervals need recalibrating.
COVERAGE_TOLERANCE = Decimal("0.05")


def validate_confidence(confidence: float) -> None:
    """Raise ValueError unless the confidence level is strictly between 0 and 1."""
    if not 0 < confidence < 1:
        raise ValueError(
            f"The confidence level must lie between 0 and 1, not {confidence}"
        )


def compute_conformal_radius(
    calibration_df: DataFrame,
    keys: Sequence[str] = (),
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Compute, per group, the interval half-width that covers new rows with the given confidence.

    The calibration data must be independent of the training data. Non-finite errors are ignored.
    """
    return (
        rank_distinct_values(calibration_df, keys, _absolute_error())
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_calibration"),
            value_at_rank(_target_rank("size", confidence)).alias("radius"),
        )
        .where(F.col("n_calibration") >= MIN_CALIBRATION_ROWS)
    )


def sketch_conformal_radius(
    calibration_df: DataFrame,
    keys: Sequence[str] = (),
    confidence: float = DEFAULT_CONFIDENCE,
    n_steps: int = 2000,
) -> DataFrame:
    """Approximate `compute_conformal_radius` with a quantile sketch.

    The radius is never narrower than the exact one, and is wider by about 2 / n_steps of the ranks.
    The target rank depends on a count that is only known after aggregation, so the sketch is queried
    on a grid of quantiles, and the first one that reaches the target despite sketch error is used.
    """
    accuracy = 5 * n_steps
    first_step = int(confidence * n_steps) - 1
    quantile_grid = typed_literal(
        [step / n_steps for step in range(first_step, n_steps + 1)], "array<double>"
    )
    conservative_quantile = (F.col("target_rank") - 0.5) / F.col(
        "n_calibration"
    ) + 2 / accuracy
    grid_index = F.greatest(
        F.least(F.ceil(conservative_quantile * n_steps), F.lit(n_steps)) - first_step,
        F.lit(0),
    )
    return (
        calibration_df.select(*keys, _absolute_error().alias("error"))
        .groupBy(*keys)
        .agg(
            F.count("error").alias("n_calibration"),
            F.percentile_approx("error", quantile_grid, accuracy).alias("errors"),
        )
        .where(F.col("n_calibration") >= MIN_CALIBRATION_ROWS)
        .withColumn("target_rank", _target_rank("n_calibration", confidence))
        .select(
            *keys,
            "n_calibration",
            "target_rank",
            F.get("errors", grid_index.cast("int")).alias("radius"),
        )
    )


def is_valid_prediction() -> Column:
    """Return whether the prediction is a valid price: finite and non-negative."""
    return F.coalesce(
        is_finite("prediction") & (F.col("prediction") >= 0), F.lit(False)
    )


def with_bounds(df: DataFrame, lower: Column, upper: Column) -> DataFrame:
    """Add `lower_bound` and `upper_bound`, clamped to be non-negative and to contain the prediction.

    Both bounds are null if the prediction is invalid.
    """
    is_valid = is_valid_prediction()
    return df.withColumns(
        {
            "lower_bound": F.when(
                is_valid, F.least("prediction", F.greatest(lower, F.lit(0.0)))
            ),
            "upper_bound": F.when(is_valid, F.greatest("prediction", upper)),
        }
    )


def with_radius_bounds(df: DataFrame, radius: Column) -> DataFrame:
    """Apply `with_bounds` to a symmetric interval around the prediction."""
    return with_bounds(df, F.col("prediction") - radius, F.col("prediction") + radius)


def interval_width() -> Column:
    """Return the distance between the lower and upper bounds."""
    return F.col("upper_bound") - F.col("lower_bound")


def format_interval() -> Column:
    """Format the prediction interval, e.g. '1,250,000 MAD [560,000 à 1,940,000] (±690,000)'."""
    price_range = format_price_range("prediction", "lower_bound", "upper_bound")
    return F.concat(
        price_range, F.lit(" (±"), format_amount(interval_width() / 2), F.lit(")")
    )


def compute_coverage(
    intervals_df: DataFrame,
    keys: Sequence[str] = (),
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Compute the fraction of prices inside their interval (`picp`) and the mean interval width (`mpiw`)."""
    n_covered = F.count_if(
        F.col(PRICE).between(F.col("lower_bound"), F.col("upper_bound"))
    )
    n_rows = F.count("*")
    # Use decimal arithmetic, because floating-point rounding misjudges boundary cases such as 0.95 + 0.05.
    exceeds_tolerance = F.abs(
        n_covered - n_rows * F.lit(Decimal(str(confidence)))
    ) > n_rows * F.lit(COVERAGE_TOLERANCE)
    return (
        intervals_df.where(is_finite(PRICE) & F.col("lower_bound").isNotNull())
        .groupBy(*keys)
        .agg(
            n_rows.alias("n_test"),
            F.try_divide(n_covered, n_rows).alias("picp"),
            F.avg(interval_width()).alias("mpiw"),
            (F.try_divide(n_covered, n_rows) - confidence).alias("coverage_gap"),
            exceeds_tolerance.alias("needs_recalibration"),
        )
    )


def _absolute_error() -> Column:
    return finite_or_null(F.abs(F.col(PRICE) - F.col("prediction")))


def _target_rank(n_rows: ColumnOrName, confidence: float) -> Column:
    n_rows = column(n_rows)
    return F.least(
        n_rows, F.ceil((n_rows + 1) * F.lit(Decimal(str(confidence)))).cast("bigint")
    )
