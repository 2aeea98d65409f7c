"""Jobs that monitor listings, requests and predictions for drift from the training data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lintel.columns import NUMERIC_COLUMNS, MODEL_INPUTS, NUMERIC_PREDICTORS, PRICE
from lintel.functions.basics import ratio_or_zero
from lintel.functions.dates import utc_month
from lintel.functions.missing import is_finite
from lintel.models.price import PriceModel, LinearTermModel
from lintel.operators import drift
from lintel.operators.drift import DriftThresholds
from lintel.operators.features import with_interactions
from lintel.plans.model_inputs import load_priced_rows
from lintel.plans.serving import load_saved_price_model
from lintel.sources import files
from lintel.sources.commits import save_table
from lintel.sources.tables import create_local_dataframe, read_table
from lintel.sources.workspace import resolve_output_dir, materialize

log = logging.getLogger(__name__)

MONITORED_CATEGORICAL_COLUMNS = ("ville", "quartier", "region")


def save_drift_report(
    findings_df: DataFrame,
    ref_size: int,
    cur_size: int,
    report_dir: str,
    limits: DriftThresholds = DriftThresholds(),
) -> dict[str, Any]:
    """Aggregate drift findings into a recommendation and save it as a timestamped JSON report.

    If the report's feature list is truncated, the full results are saved alongside it as the `findings` table.
    """
    findings_df = materialize(findings_df)
    summary = drift.summarise_drift(findings_df, limits).first().asDict(recursive=True)
    if summary["n_features_checked"] > len(summary["features"]):
        save_table(findings_df, f"{report_dir}/findings")
    report = {"ref_size": ref_size, "cur_size": cur_size, **summary}
    files.save_report(findings_df.sparkSession, report_dir, "drift_report", report)
    log.info(
        "Drift check says %(recommendation)s at a dataset PSI of %(dataset_psi).4f",
        report,
    )
    return report


def check_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    report_dir: str,
    numeric_cols: Sequence[str] | None = None,
    categorical_cols: Sequence[str] | None = None,
    limits: DriftThresholds = DriftThresholds(),
) -> dict[str, Any]:
    """Check the current data for drift from the reference, then save and return the report.

    Features default to the model inputs and `prediction`, which is evaluated as a model output. Other columns
    must be listed explicitly, since IDs and free text always differ. Features absent from either side are skipped.
    """

    def resolve_features(names: Sequence[str] | None, data_type: type) -> list[str]:
        if names is None:
            monitored_fields = [
                field
                for field in reference_df.schema
                if field.name in (*MODEL_INPUTS, drift.PREDICTION_COLUMN)
            ]
            names = [
                field.name
                for field in monitored_fields
                if isinstance(field.dataType, data_type)
            ]
        return [
            name
            for name in names
            if name in current_df.columns and name in reference_df.columns
        ]

    numeric_cols = resolve_features(numeric_cols, NumericType)
    categorical_cols = resolve_features(categorical_cols, StringType)
    drift_dfs = []
    if numeric_cols:
        drift_dfs.append(
            drift.compute_numeric_drift(
                reference_df, current_df, numeric_cols, limits=limits
            )
        )
    if categorical_cols:
        drift_dfs.append(
            drift.compute_categorical_drift(
                reference_df, current_df, categorical_cols, limits
            )
        )
    if not drift_dfs:
        raise ValueError("The two tables share none of the features")
    findings_df = reduce(DataFrame.union, map(drift.as_findings, drift_dfs))
    return save_drift_report(
        findings_df, reference_df.count(), current_df.count(), report_dir, limits
    )


def check_model_drift(
    model: PriceModel | LinearTermModel,
    reference_df: DataFrame,
    current_df: DataFrame,
    report_dir: str,
    limits: DriftThresholds = DriftThresholds(),
) -> tuple[DataFrame, dict[str, Any]]:
    """Check a model's encoded features and predictions for drift. Return the metrics and the saved report."""
    input_cols = [name for name in MODEL_INPUTS if name in reference_df.columns]
    scored_df = model.predict(
        drift.union_reference_and_current(reference_df, current_df, input_cols)
    )
    metrics_df = drift.compare_numeric_distributions(
        drift.count_encoded_values(scored_df, model.feature_space()), ["feature"]
    )
    drift_df = materialize(
        metrics_df.withColumn("severity", drift.feature_severity(limits))
    )
    sample_sizes = drift_df.agg(F.max("n_ref"), F.max("n_cur")).first()
    return drift_df, save_drift_report(
        drift.as_findings(drift_df), *sample_sizes, report_dir, limits
    )


def detect_listing_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the recent listings with the training extract, and recommend whether to retrain."""
    report = check_drift(
        *_read_extracts(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        NUMERIC_COLUMNS,
        MONITORED_CATEGORICAL_COLUMNS,
    )
    column_types = {
        "ref_size": "bigint",
        "cur_size": "bigint",
        "dataset_psi": "double",
        "drifted_features": "array<string>",
        "warning_features": "array<string>",
        "recommendation": "string",
    }
    return create_local_dataframe(
        spark,
        [[report[name] for name in column_types]],
        ", ".join(map(" ".join, column_types.items())),
    )


def detect_request_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare raw valuation requests with the training data on the saved model's features and predictions."""
    model = load_saved_price_model(spark, data_dir)
    requests_df = (
        read_table(spark, data_dir, "valuation_requests")
        .select("request_id", *MODEL_INPUTS)
        .distinct()
    )
    drift_df, _ = check_model_drift(
        model,
        load_priced_rows(spark, data_dir),
        requests_df,
        resolve_output_dir(spark, output_dir),
    )
    return drift_df.select("feature", "psi", "ref_mean", "cur_mean", "severity")


def numeric_drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI, the Kolmogorov-Smirnov test and moments for each numeric column with enough samples."""
    drift_df = drift.compute_numeric_drift(
        *_read_extracts(spark, data_dir),
        [*NUMERIC_COLUMNS, "annee_construction", PRICE],
    )
    has_enough_samples = F.col("ks").isNotNull()
    moments = {
        name: F.when(has_enough_samples, F.col(name))
        for name in ("ref_mean", "cur_mean", "ref_std", "cur_std")
    }
    return drift_df.withColumns({**moments, "p_value": F.round("p_value", 4)})


def category_drift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test for distribution shift on each categorical column."""
    features = [
        *MONITORED_CATEGORICAL_COLUMNS,
        "type_bien",
        "categorie_prix",
        "region_label",
    ]
    return drift.compute_categorical_drift(
        *_read_extracts(spark, data_dir), features
    ).withColumn("p_value", F.round("p_value", 4))


def drift_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric drift per city, since national aggregates can mask local shifts."""
    filtered_dfs = (
        df.where(F.col("ville").isNotNull()) for df in _read_extracts(spark, data_dir)
    )
    drift_df = drift.compute_numeric_drift(*filtered_dfs, NUMERIC_COLUMNS, by=["ville"])
    return drift_df.select("ville", "feature", "n_ref", "n_cur", "psi", "severity")


def approx_ks_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance of the price and each predictor to within 0.003, as a cheap check."""
    return drift.approx_ks_distance(
        *map(with_interactions, _read_extracts(spark, data_dir)),
        [PRICE, *NUMERIC_PREDICTORS],
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live predictions with training-set predictions for each price model version."""
    predictions_df = (
        read_table(spark, data_dir, "price_predictions")
        .where(F.col("dataset").isin("train", "live") & is_finite("prediction"))
        .selectExpr(
            "prediction_id",
            "model_version",
            "prediction AS value",
            "dataset = 'train' AS is_reference",
        )
        .distinct()
    )
    drift_df = drift.compare_numeric_distributions(
        drift.value_counts(predictions_df, ["model_version"]),
        ["model_version"],
        min_values=1,
    )
    mean_shift_pct = 100 * ratio_or_zero(
        F.col("cur_mean") - F.col("ref_mean"), "ref_mean"
    )
    return (
        drift_df.where("n_ref > 0 AND n_cur > 0")
        .drop("ref_std", "cur_std")
        .withColumns(
            {
                "p_value": F.round("p_value", 4),
                "mean_shift_pct": mean_shift_pct,
                "severity": drift.psi_severity(),
            }
        )
    )


def rolling_reference_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Check each load month in order, making it the new reference if its mean PSI exceeds the drift threshold.

    Both tables are aggregated to value counts once. A single Spark job then compares the reference
    with all later months, so there is one job per reference change rather than one per month.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    listings_df, recent_df = _read_extracts(spark, data_dir)
    month_col = utc_month("loaded_at")
    combined_df = listings_df.select(
        F.lit("listings").alias("period"), *NUMERIC_COLUMNS
    ).union(recent_df.select(month_col, *NUMERIC_COLUMNS))
    unpivoted_df = combined_df.select("period", drift.unpivot_numeric(NUMERIC_COLUMNS))
    counts_df = materialize(unpivoted_df.groupBy("period", "feature", "value").count())
    row_counts = dict(
        counts_df.where(F.col("feature") == NUMERIC_COLUMNS[0])
        .groupBy("period")
        .sum("count")
        .collect()
    )
    months = sorted(row_counts.keys() - {"listings"})

    rows = []
    reference_period = "listings"
    psi_by_month = {}
    for index, month in enumerate(months):
        if not psi_by_month:
            reference_df = counts_df.where(F.col("period") == reference_period)
            paired_df = drift.combine_counts_by_period(
                reference_df, counts_df, "period", months[index:]
            )
            psi_by_month = dict(
                drift.compare_numeric_distributions(paired_df, ["period", "feature"])
                .groupBy("period")
                .avg("psi")
                .collect()
            )
        report = {
            "load_month": month,
            "reference_name": reference_period,
            "ref_size": row_counts.get(reference_period, 0),
            "cur_size": row_counts[month],
            "dataset_psi": psi_by_month[month],
            "replaced": psi_by_month[month] > limits.psi_drift,
        }
        files.save_report(spark, f"{base_dir}/reports", "drift_report", report)
        rows.append(report.values())
        if report["replaced"]:
            save_table(
                recent_df.where(month_col == month).select("id", *NUMERIC_COLUMNS),
                f"{base_dir}/reference",
            )
            reference_period, psi_by_month = month, {}
    schema = "load_month string, reference_name string, ref_size bigint, cur_size bigint, dataset_psi double"
    return create_local_dataframe(spark, rows, f"{schema}, replaced boolean")


def _read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "listings"), read_table(
        spark, data_dir, "recent_listings"
    )
