"""Drift detection between current data and a reference dataset.

Both datasets are first aggregated to *value counts*: one row per group and distinct `value`, with
the reference and current row counts in `n_ref` and `n_cur`. All features are counted in a single
pass, and every statistic is computed exactly from the counts. Null values are excluded from the
statistics, but their group still appears in the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import (
    array_sum,
    column,
    typed_literal,
    first_match,
    ratio_or_zero,
    explode_records,
)
from lintel.functions.missing import finite_or_null
from lintel.functions.statistics import (
    chi_square_tail,
    equal_width_bin,
    kolmogorov_tail,
    weighted_mean,
    weighted_sum_squared_deviations,
)
from lintel.operators.features import FeatureSpace, indicator_name, with_interactions
from lintel.operators.ordered import (
    group_aggregate,
    with_window_aggregates,
    running_sum,
)
from lintel.sources.workspace import materialize

N_BINS = 10
MIN_NUMERIC_VALUES = 10
MIN_CATEGORY_VALUES = 5

# Pseudocount for empty bins and missing categories, so that ratios stay defined.
EMPTY_BIN_COUNT = 0.0001

# Feature name used to track drift in the model's predictions.
PREDICTION_COLUMN = "prediction"

MAX_LISTED_FINDINGS = 10_000


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds for flagging feature drift and recommending retraining."""

    psi_warning: float = 0.1
    psi_drift: float = 0.2
    ks_p_value: float = 0.05
    chi2_p_value: float = 0.05
    retrain_share: float = 0.3


def union_reference_and_current(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the reference and current rows, adding an `is_reference` flag."""
    return reference.select(*columns, F.lit(True).alias("is_reference")).union(
        current.select(*columns, F.lit(False))
    )


def unpivot_numeric(features: Sequence[str]) -> Column:
    """Unpivot numeric columns to (feature, value); non-finite values become null."""
    return explode_records(
        {"feature": F.lit(name), "value": finite_or_null(name)} for name in features
    )


def unpivot_categorical(features: Sequence[str]) -> Column:
    """Unpivot categorical columns to (feature, value)."""
    return explode_records(
        {"feature": F.lit(name), "value": column(name).cast("string")}
        for name in features
    )


def value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows of (keys, value, is_reference) to value counts."""
    return values.groupBy(*keys, "value").agg(
        F.count_if("is_reference").alias("n_ref"),
        F.count_if(~F.col("is_reference")).alias("n_cur"),
    )


def combine_counts_by_period(
    reference: DataFrame, current: DataFrame, period_col: str, periods: Sequence
) -> DataFrame:
    """Build value counts that compare each of the given periods with the same reference.

    Both inputs must be pre-aggregated to (feature, value, count), with `current` counted per period.
    """
    reference_counts = reference.select(
        F.explode(F.lit(list(periods))).alias(period_col),
        "feature",
        "value",
        F.col("count").alias("n_ref"),
        F.lit(0).alias("n_cur"),
    )
    current_counts = current.where(F.col(period_col).isin(*periods)).select(
        period_col, "feature", "value", F.lit(0), "count"
    )
    return (
        reference_counts.union(current_counts)
        .groupBy(period_col, "feature", "value")
        .agg(F.sum("n_ref").alias("n_ref"), F.sum("n_cur").alias("n_cur"))
    )


def count_encoded_values(
    combined_df: DataFrame, feature_space: FeatureSpace
) -> DataFrame:
    """Compute value counts for a model's encoded features, and for its prediction if present.

    `combined_df` is the output of `union_reference_and_current`. One-hot features are never expanded
    per row: an indicator's count of ones is its category's row count, and all other rows are zeros.
    """
    numeric_features = {
        name: F.coalesce(finite_or_null(name), F.lit(fill_value))
        for name, fill_value in feature_space.fills.items()
    }
    if PREDICTION_COLUMN in combined_df.columns:
        numeric_features[PREDICTION_COLUMN] = finite_or_null(PREDICTION_COLUMN)
    records = [
        {"feature": F.lit(name), "value": value}
        for name, value in numeric_features.items()
    ]
    records += [
        {"feature": indicator_name(location_col), "value": F.lit(1.0)}
        for location_col in feature_space.places
    ]
    records += [{"feature": F.lit("rows"), "value": F.lit(1.0)}]
    values = with_interactions(combined_df).select(
        "is_reference", explode_records(records)
    )
    counts = materialize(value_counts(values, ["feature"]))

    ref_size, cur_size = counts.where("feature = 'rows'").select(
        "n_ref", "n_cur"
    ).first() or (0, 0)
    ones = {"value": F.lit(1.0), "n_ref": F.col("n_ref"), "n_cur": F.col("n_cur")}
    zeros = {
        "value": F.lit(0.0),
        "n_ref": ref_size - F.col("n_ref"),
        "n_cur": cur_size - F.col("n_cur"),
    }
    indicator_counts = (
        feature_space.indicators.select("feature")
        .join(counts, "feature", "left")
        .fillna(0, ["n_ref", "n_cur"])
        .select("feature", explode_records([ones, zeros]))
        .withColumn(
            "value", F.when(F.col("n_ref") + F.col("n_cur") > 0, F.col("value"))
        )
    )
    return counts.where(F.col("feature").isin(*numeric_features)).unionByName(
        indicator_counts
    )


def compare_numeric_distributions(
    counts: DataFrame, keys: Sequence[str], min_values: int = MIN_NUMERIC_VALUES
) -> DataFrame:
    """Compute PSI, the two-sample Kolmogorov-Smirnov test, means and standard deviations per group of value counts.

    PSI uses equal-width bins over the combined range of both datasets. If either has fewer than
    `min_values` values, PSI is 0 and the test results are null.
    """
    sides = ("ref", "cur")
    non_null_mask = F.col("value").isNotNull().cast("int")
    binned_df = with_window_aggregates(
        counts.withColumns(
            {f"n_{side}": F.col(f"n_{side}") * non_null_mask for side in sides}
        ),
        keys,
        ["value"],
        low=group_aggregate(F.min, "value"),
        high=group_aggregate(F.max, "value"),
        **{f"{side}_below": running_sum(f"n_{side}") for side in sides},
        **{f"{side}_total": group_aggregate(F.sum, f"n_{side}") for side in sides},
    ).withColumn("bin", equal_width_bin("value", "low", "high", N_BINS))

    cdf_diff = F.abs(
        F.try_divide("ref_below", "ref_total") - F.try_divide("cur_below", "cur_total")
    )
    aggregates = [
        F.max(cdf_diff).alias("ks"),
        (F.min("value") < F.max("value")).alias("varies"),
    ]
    for side in sides:
        weight_col = f"n_{side}"
        bin_counts_sql = ", ".join(
            f"sum(if(bin = {index}, {weight_col}, 0))" for index in range(N_BINS)
        )
        aggregates += [
            F.sum(weight_col).alias(weight_col),
            F.expr(f"array({bin_counts_sql})").alias(f"{side}_bins"),
            weighted_mean("value", weight_col).alias(f"{side}_mean"),
            F.sqrt(
                F.try_divide(
                    weighted_sum_squared_deviations("value", weight_col),
                    F.sum(weight_col),
                )
            ).alias(f"{side}_std"),
        ]

    has_min_values = F.least("n_ref", "n_cur") >= min_values
    effective_size = F.col("n_ref") / (F.col("n_ref") + F.col("n_cur")) * F.col("n_cur")
    return (
        binned_df.groupBy(*keys)
        .agg(*aggregates)
        .select(
            *keys,
            "n_ref",
            "n_cur",
            F.when(has_min_values & F.col("varies"), _psi("ref_bins", "cur_bins"))
            .otherwise(0.0)
            .alias("psi"),
            F.when(has_min_values, F.col("ks")).alias("ks"),
            F.when(
                has_min_values, kolmogorov_tail(F.col("ks") * F.sqrt(effective_size))
            ).alias("p_value"),
            *[f"{side}_{moment}" for moment in ("mean", "std") for side in sides],
        )
    )


def psi_severity(limits: DriftThresholds = DriftThresholds()) -> Column:
    """Return the severity of a `compare_numeric_distributions` row, based on PSI only."""
    psi = F.col("psi")
    return first_match(
        {"stable": psi < limits.psi_warning, "warning": psi < limits.psi_drift}, "drift"
    )


def feature_severity(limits: DriftThresholds = DriftThresholds()) -> Column:
    """Return `psi_severity`, escalating an input feature's warning to drift if the KS test is significant."""
    is_confirmed = (F.col("psi") >= limits.psi_warning) & (
        F.col("p_value") < limits.ks_p_value
    )
    return F.when(
        is_confirmed & (F.col("feature") != PREDICTION_COLUMN), "drift"
    ).otherwise(psi_severity(limits))


def compute_numeric_drift(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Run `compare_numeric_distributions` and assign each feature a severity, optionally per `by` group."""
    values = union_reference_and_current(reference, current, [*by, *features]).select(
        *by, "is_reference", unpivot_numeric(features)
    )
    keys = [*by, "feature"]
    return compare_numeric_distributions(value_counts(values, keys), keys).withColumn(
        "severity", feature_severity(limits)
    )


def compute_categorical_drift(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Run a chi-square goodness-of-fit test of each feature's current counts against its reference proportions.

    Given a category's reference and observed counts r and o, with totals R and O, the statistic is
    R / O times the r-weighted sum of squared deviations of o / r. This form avoids a second pass
    with the totals.
    """
    values = union_reference_and_current(reference, current, features).select(
        "is_reference", unpivot_categorical(features)
    )
    ref_count, cur_count = (
        F.when(
            F.col("value").isNotNull(), F.greatest(count_col, F.lit(EMPTY_BIN_COUNT))
        )
        for count_col in ("n_ref", "n_cur")
    )
    non_null_mask = F.col("value").isNotNull().cast("int")
    chi2_df = (
        value_counts(values, ["feature"])
        .groupBy("feature")
        .agg(
            F.sum(F.col("n_ref") * non_null_mask).alias("n_ref"),
            F.sum(F.col("n_cur") * non_null_mask).alias("n_cur"),
            F.count("value").alias("n_categories"),
            (
                weighted_sum_squared_deviations(cur_count / ref_count, ref_count)
                * F.sum(ref_count)
                / F.sum(cur_count)
            ).alias("chi2"),
        )
    )
    is_testable = (F.least("n_ref", "n_cur") >= MIN_CATEGORY_VALUES) & (
        F.col("n_categories") > 1
    )
    return (
        chi2_df.withColumn("chi2", F.when(is_testable, F.col("chi2")).otherwise(0.0))
        .withColumn("p_value", chi_square_tail("chi2", F.col("n_categories") - 1))
        .withColumn(
            "severity",
            first_match({"drift": F.col("p_value") < limits.chi2_p_value}, "stable"),
        )
    )


def approx_ks_distance(
    reference: DataFrame, current: DataFrame, features: Sequence[str], steps: int = 1000
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov distance to within 3 / steps, using single-pass quantile sketches.

    Each distribution is summarised by `steps` evenly spaced quantiles, so only the sketches are
    shuffled, regardless of cardinality.
    """
    probabilities = typed_literal(
        [(step + 0.5) / steps for step in range(steps)], "array<double>"
    )
    values = union_reference_and_current(reference, current, features).select(
        "is_reference", unpivot_numeric(features)
    )
    is_reference = F.col("is_reference")
    values_by_side = {
        "ref": F.when(is_reference, F.col("value")),
        "cur": F.when(~is_reference, F.col("value")),
    }
    sketches = values.groupBy("feature").agg(
        *[F.count(value).alias(f"n_{side}") for side, value in values_by_side.items()],
        *[
            F.percentile_approx(value, probabilities, steps).alias(side)
            for side, value in values_by_side.items()
        ],
    )

    def cdf_diff(point: Column) -> Column:
        ref_below, cur_below = (
            F.size(F.filter(side, lambda value: value <= point))
            for side in values_by_side
        )
        return F.abs(ref_below - cur_below) / steps

    distance = F.array_max(F.transform(F.array_union("ref", "cur"), cdf_diff))
    return sketches.select(
        "feature",
        "n_ref",
        "n_cur",
        F.when(F.least("n_ref", "n_cur") >= MIN_NUMERIC_VALUES, distance).alias("ks"),
    )


def as_findings(comparison: DataFrame) -> DataFrame:
    """Convert a numeric or categorical comparison to the common schema that `summarise_drift` expects."""
    test_name = "psi" if "psi" in comparison.columns else "chi2"
    means = [
        F.col(name) if test_name == "psi" else F.lit(None).cast("double")
        for name in ("ref_mean", "cur_mean")
    ]
    return comparison.select(
        "feature", F.lit(test_name), test_name, "p_value", "severity", *means
    ).toDF(
        "feature", "test", "statistic", "p_value", "severity", "ref_mean", "cur_mean"
    )


def summarise_drift(
    findings: DataFrame, limits: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Aggregate the findings into one row that recommends 'ok', 'monitor' or 'retrain'.

    The counts and recommendation cover all findings, which should be stored or materialized. The number
    of one-hot features is unbounded, so only the MAX_LISTED_FINDINGS most severe findings are listed.
    """
    is_input = F.col("feature") != PREDICTION_COLUMN
    finding = F.struct(*findings.columns)
    is_listed = F.col("listed")
    is_counted = is_input & ~F.col("listed")
    severity_order = [
        F.col("severity") != "drift",
        F.col("severity") != "warning",
        F.desc("statistic"),
        "feature",
    ]
    top_findings = (
        findings.where(is_input).orderBy(*severity_order).limit(MAX_LISTED_FINDINGS)
    )

    def collect_features(severity: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(is_listed & (F.col("severity") == severity), F.col("feature"))
            )
        )

    mean_psi = F.avg(F.when(is_counted & (F.col("test") == "psi"), F.col("statistic")))
    combined_df = findings.withColumn("listed", F.lit(False)).union(
        top_findings.withColumn("listed", F.lit(True))
    )
    summary = combined_df.agg(
        F.coalesce(mean_psi, F.lit(0.0)).alias("dataset_psi"),
        collect_features("drift").alias("drifted_features"),
        collect_features("warning").alias("warning_features"),
        F.sort_array(F.collect_list(F.when(is_listed, finding))).alias("features"),
        F.max(F.when(~is_input, finding)).alias("prediction_drift"),
        F.count_if(is_counted).alias("n_features_checked"),
        F.count_if(is_counted & (F.col("severity") == "drift")).alias("n_drifted"),
        F.count_if(is_counted & (F.col("severity") == "warning")).alias("n_warnings"),
    )
    prediction_severity = F.col("prediction_drift.severity")
    psi = F.col("dataset_psi")
    exceeds_retrain_share = (
        ratio_or_zero("n_drifted", "n_features_checked") > limits.retrain_share
    )
    recommendation_rules = {
        "retrain": (prediction_severity == "drift")
        | exceeds_retrain_share
        | (psi > limits.psi_drift),
        "monitor": (prediction_severity == "warning")
        | (F.col("n_drifted") > 0)
        | (psi > limits.psi_warning),
    }
    return summary.withColumn("recommendation", first_match(recommendation_rules, "ok"))


def _psi(reference_bins: str, current_bins: str) -> Column:
    def to_proportions(bins: str) -> Column:
        smoothed_counts = F.transform(
            bins, lambda count: F.greatest(count, F.lit(EMPTY_BIN_COUNT))
        )
        return F.transform(
            smoothed_counts, lambda count: count / array_sum(smoothed_counts)
        )

    return array_sum(
        F.zip_with(
            to_proportions(reference_bins),
            to_proportions(current_bins),
            lambda r, c: (c - r) * F.log(c / r),
        )
    )
