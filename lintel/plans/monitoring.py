"""Monitoring jobs over saved drift reports and training run records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.operators import drift_reports, run_records
from lintel.operators.registry import register_runs
from lintel.sources.commits import save_table
from lintel.sources.tables import read_table
from lintel.sources.workspace import resolve_output_dir, materialize

log = logging.getLogger(__name__)


class InvalidRunResultsError(ValueError):
    """Raised when a training run's metrics are missing or invalid."""


def evaluate_stage(runs_df: DataFrame) -> DataFrame:
    """Validate each run's results record and return the metrics. Raise if there are no runs or any fails validation."""
    validated_df = materialize(run_records.validate_run_results(runs_df))
    if validated_df.isEmpty():
        raise InvalidRunResultsError("There is no results record to evaluate")
    n_failed, first_failure = (
        validated_df.where(~F.col("passed"))
        .agg(F.count("*"), F.min(F.struct("run_id", "problem")))
        .first()
    )
    if n_failed:
        raise InvalidRunResultsError(
            f"{n_failed} runs have unusable results, among them {first_failure.run_id}: {first_failure.problem}"
        )
    return validated_df


def evaluate_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's metrics, or the first validation error in its record."""
    return run_records.validate_run_results(
        read_table(spark, data_dir, "training_runs")
    )


def promote_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the models of finished runs, promoting each one that outperforms the production model at that point."""
    versions_df = register_runs(
        read_table(spark, data_dir, "training_runs"),
        resolve_output_dir(spark, output_dir),
    )
    return versions_df.drop("manual_action", "entered_production_at")


def runs_versus_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metric gains of each run's models over their baselines."""
    return run_records.compute_baseline_gains(
        read_table(spark, data_dir, "training_runs")
    )


def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning alert for each run whose R2 or F1 is below 0.5."""
    return run_records.get_low_metric_alerts(
        read_table(spark, data_dir, "training_runs")
    )


def decide_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reason: str = "drift check",
    force: bool = False,
) -> DataFrame:
    """Decide whether to retrain each model based on its latest drift report. Does not start training.

    If `output_dir` is given, the decisions are saved together with `reason`.
    """
    log.info("Deciding on retraining (reason: %s, forced: %s)", reason, force)
    decisions_df = drift_reports.get_retraining_decisions(
        read_table(spark, data_dir, "drift_reports"), force
    )
    if output_dir is None:
        return decisions_df
    return save_table(
        decisions_df.withColumn("reason", F.lit(reason)), output_dir
    ).drop("reason")


def latest_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features in each monitored model's latest drift report, ranked by descending drift statistic."""
    return drift_reports.get_latest_findings(
        read_table(spark, data_dir, "drift_reports")
    )


def drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored model's dataset PSI trend across its drift reports."""
    return drift_reports.psi_trend(read_table(spark, data_dir, "drift_reports"))
