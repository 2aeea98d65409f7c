"""Manual model registry operations: rolling back versions and serving models by stage or version number."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lintel.models.price import PriceModel
from lintel.models.ridge import Ridge
from lintel.models.training_set import Learner
from lintel.operators import registry
from lintel.operators.intervals import DEFAULT_CONFIDENCE, validate_confidence
from lintel.operators.price_metrics import compute_error_metrics
from lintel.operators.requests import with_bad_fields
from lintel.plans.model_inputs import load_price_training_rows, load_unseen_rows
from lintel.plans.serving import build_serving_rows
from lintel.plans.training import finished_run, price_scores
from lintel.sources import files
from lintel.sources.commits import save_table
from lintel.sources.tables import read_table
from lintel.sources.workspace import resolve_output_dir

DEFAULT_EXPERIMENT = "listings"


def train_version(
    training_df: DataFrame,
    calibration_df: DataFrame,
    output_dir: str,
    learner: Learner = Ridge(),
    log_target: bool = False,
    confidence: float = DEFAULT_CONFIDENCE,
    experiment: str = DEFAULT_EXPERIMENT,
) -> int:
    """Fit, calibrate, save and register one price model, and return its version number."""
    validate_confidence(confidence)
    model = replace(
        PriceModel.fit(training_df, learner, log_target), confidence=confidence
    ).calibrated(calibration_df)
    run_id = uuid.uuid4().hex
    model.save(f"{output_dir}/runs/{run_id}/price_model")
    metrics = {
        **price_scores(compute_error_metrics(model.predict(calibration_df)).first()),
        "model": model.name,
    }
    run_df = finished_run(
        training_df.sparkSession, run_id, experiment, {"regression": metrics}
    )
    return (
        registry.register_runs(run_df, f"{output_dir}/registry")
        .where(F.col("run_id") == run_id)
        .first()
        .version
    )


def load_price_version(
    spark: SparkSession,
    output_dir: str,
    stage_or_version: str | int = "Production",
    experiment: str = DEFAULT_EXPERIMENT,
) -> tuple[Row, PriceModel]:
    """Return the registry row and model for a stage or version number. Raises LookupError if not found."""
    version = registry.find_version(
        spark, f"{output_dir}/registry", experiment, stage_or_version
    )
    return version, PriceModel.load(
        spark, f"{output_dir}/runs/{version.run_id}/price_model"
    )


def predict_with_version(
    df: DataFrame,
    output_dir: str,
    stage_or_version: str | int,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Add a registered model's predicted price, prediction interval and version metadata."""
    version, model = load_price_version(
        df.sparkSession, output_dir, stage_or_version, experiment
    )
    return model.predict_with_interval(df).withColumns(
        {
            "stage": F.lit(version.stage),
            "version": F.lit(version.version),
            "confidence_level": F.lit(model.confidence),
            "radius": F.lit(model.radius).cast("double"),
        }
    )


def roll_back_model_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rollback_at: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Register runs started before `rollback_at`, roll back each registry once, then register the later runs.

    Idempotent for a given output directory. The latest version per stage is saved alongside the registry.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    runs_df = read_table(spark, data_dir, "training_runs")
    registry_path = f"{base_dir}/registry"
    registered_df = registry.register_runs(
        runs_df.where(F.col("started_at") < rollback_at), registry_path
    )
    later_runs_df = runs_df.where(F.col("started_at") >= rollback_at)
    post_rollback_df = registered_df.where("manual_action = 'rolled_back'").unionByName(
        registered_df.join(later_runs_df, "run_id", "left_semi")
    )
    if post_rollback_df.isEmpty():
        registry.roll_back_production(spark, registry_path)
    versions_df = registry.register_runs(later_runs_df, registry_path)
    save_table(registry.newest_by_stage(versions_df), f"{base_dir}/newest_by_stage")
    return versions_df.drop("entered_production_at")


def score_with_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid request with both the production model and the rolled-back model now in staging."""
    base_dir = resolve_output_dir(spark, output_dir)
    training_df = load_price_training_rows(spark, data_dir)
    calibration_df = load_unseen_rows(spark, data_dir)
    raw_target_version = train_version(training_df, calibration_df, base_dir)
    log_target_version = train_version(
        training_df, calibration_df, base_dir, log_target=True, confidence=0.9
    )
    transitions = [
        (raw_target_version, "Production"),
        (log_target_version, "Production"),
        (log_target_version, "Archived"),
    ]
    for version, stage in [
        *transitions,
        (raw_target_version, "Production"),
        (log_target_version, "Staging"),
    ]:
        registry.transition_version(
            spark, f"{base_dir}/registry", DEFAULT_EXPERIMENT, version, stage
        )

    requests_df = build_serving_rows(spark, data_dir)
    production_df, staging_df = (
        predict_with_version(requests_df, base_dir, stage)
        for stage in ("Production", "Staging")
    )
    output_cols = [
        "stage",
        "version",
        "confidence_level",
        "prediction",
        "radius",
        "lower_bound",
        "upper_bound",
    ]
    scored_df = save_table(
        production_df.union(staging_df).select("request_id", *output_cols),
        f"{base_dir}/scored_requests",
    )
    invalid_df = with_bad_fields(
        read_table(spark, data_dir, "valuation_requests")
    ).where(F.size("bad_fields") > 0)
    files.save_report(
        spark,
        base_dir,
        "scoring_report",
        {"n_invalid": invalid_df.select("request_id").distinct().count()},
    )
    return scored_df
