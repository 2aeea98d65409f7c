"""Data quality validation for the listing extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.sizing import run_concurrently
from lintel.operators.validation import (
    QualityThresholds,
    ValidationFailed,
    ValidationReport,
    evaluate_expectations,
    validate,
)
from lintel.sources import files
from lintel.sources.tables import create_local_dataframe, read_table
from lintel.sources.workspace import resolve_output_dir

EXTRACT_TABLES = ("listings", "recent_listings")


def write_quality_report(
    extract_df: DataFrame,
    report_dir: str,
    thresholds: QualityThresholds = QualityThresholds(),
) -> ValidationReport:
    """Run all validation rules and write the results to a JSON report."""
    report = validate(extract_df, thresholds)
    payload = {
        **report.summary(),
        "results": [result._asdict() for result in report.results],
    }
    files.save_report(extract_df.sparkSession, report_dir, "validation_report", payload)
    return report


def validate_stage(
    extract_df: DataFrame,
    report_dir: str,
    thresholds: QualityThresholds = QualityThresholds(),
) -> ValidationReport:
    """Write the quality report, then raise `ValidationFailed` if the extract did not pass."""
    report = write_quality_report(extract_df, report_dir, thresholds)
    if not report.passed:
        raise ValidationFailed(report)
    return report


def validate_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the result of each data quality rule for both extracts."""
    reports = _validate_extracts(spark, data_dir, output_dir)
    return create_local_dataframe(
        spark,
        [
            (table, result.rule_name, result.n_bad, result.passed, result.severity)
            for table, report in reports.items()
            for result in report.results
        ],
        "source_table string, rule_name string, n_bad bigint, passed boolean, severity string",
    )


def validation_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each extract's pass/fail status with counts of passed rules, errors and warnings."""
    reports = _validate_extracts(spark, data_dir, output_dir)
    return create_local_dataframe(
        spark,
        [(table, *report.summary().values()) for table, report in reports.items()],
        "source_table string, passed boolean, n_rows bigint, n_columns int, n_passed int, n_failed int, n_warnings int",
    )


def listing_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the expectations on the listings extract; each fails on any unexpected row."""
    return evaluate_expectations(read_table(spark, data_dir, "listings"))


def _validate_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, ValidationReport]:
    base_dir = resolve_output_dir(spark, output_dir)

    def validate_table(table: str) -> tuple[str, ValidationReport]:
        return table, write_quality_report(
            read_table(spark, data_dir, table), f"{base_dir}/{table}"
        )

    return dict(run_concurrently(spark, validate_table, EXTRACT_TABLES))
