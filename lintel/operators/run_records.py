"""Parsing of the JSON results records of training runs. A malformed record affects only its own run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.basics import first_match, explode_records
from lintel.functions.json_values import (
    as_number,
    as_object,
    is_present,
    is_object,
    get_path,
    with_parsed_json,
)

# Per task: the primary evaluation metric, and the JSON section that holds its baselines.
PRIMARY_METRICS = {"regression": "R2", "classification": "F1"}
BASELINE_SECTIONS = {"regression": "baselines_reg", "classification": "baselines_clf"}

# Scores below these thresholds trigger an alert.
ALERT_THRESHOLDS = {"R2": 0.5, "F1": 0.5}


def validate_run_results(runs: DataFrame) -> DataFrame:
    """Return each run's first validation error, or its metrics if it is valid. Classification is optional."""
    metrics = {
        name: as_number(get_path("record", task, name))
        for task, names in {
            "regression": ("R2", "MAE"),
            "classification": ("F1", "Accuracy"),
        }.items()
        for name in names
    }
    has_classification = is_present(get_path("record", "classification"))
    first_error = first_match(
        {
            "unreadable": ~is_object("record"),
            "regression": ~is_object(get_path("record", "regression")),
            "R2": metrics["R2"].isNull(),
            "MAE": metrics["MAE"].isNull(),
            "classification": has_classification
            & ~is_object(get_path("record", "classification")),
            "F1": has_classification & metrics["F1"].isNull(),
            "Accuracy": has_classification & metrics["Accuracy"].isNull(),
        }
    )
    is_valid = F.col("problem").isNull()
    return (
        with_parsed_json(runs, "results", "record")
        .withColumn("problem", first_error)
        .select(
            "run_id",
            is_valid.alias("passed"),
            "problem",
            *[
                F.when(is_valid, value).alias(name.lower())
                for name, value in metrics.items()
            ],
        )
    )


def extract_trained_models(runs: DataFrame) -> DataFrame:
    """Return one row per run and reported task, with its primary `metric` (null if missing or invalid)."""
    tasks = explode_records(
        {
            "task": F.lit(task),
            "metric_name": F.lit(name),
            "metric": as_number(get_path("record", task, name)),
            "reported": is_object(get_path("record", task)),
        }
        for task, name in PRIMARY_METRICS.items()
    )
    models = with_parsed_json(runs, "results", "record").select("*", tasks)
    return models.where("reported").drop("results", "record", "reported")


def get_low_metric_alerts(
    runs: DataFrame, thresholds: Mapping[str, float] = ALERT_THRESHOLDS
) -> DataFrame:
    """Return one warning per model whose primary metric is below its threshold."""
    threshold = F.coalesce(
        *[
            F.when(F.col("metric_name") == name, float(min_score))
            for name, min_score in thresholds.items()
        ]
    )
    return (
        extract_trained_models(runs)
        .where(F.col("metric") < threshold)
        .select(
            "run_id", "metric_name", "experiment", "metric", threshold, F.lit("warning")
        )
        .toDF("run_id", "metric", "experiment", "metric_value", "threshold", "severity")
    )


def compute_baseline_gains(runs: DataFrame) -> DataFrame:
    """Compare each model with each of its run's baselines, where both have a valid score."""

    def build_comparison(task: str) -> dict[str, Column]:
        def extract_scores(section: Column) -> list[Column]:
            mae = (
                as_number(get_path(section, "MAE"))
                if task == "regression"
                else F.lit(None).cast("double")
            )
            return [
                as_number(get_path(section, PRIMARY_METRICS[task])).alias("score"),
                mae.alias("mae"),
            ]

        baselines = F.transform(
            F.map_entries(as_object(get_path("record", BASELINE_SECTIONS[task]))),
            lambda entry: F.struct(
                entry["key"].alias("name"), *extract_scores(entry["value"])
            ),
        )
        return {
            "task": F.lit(task),
            "model": F.struct(*extract_scores(get_path("record", task))),
            "baselines": baselines,
        }

    gain = F.col("model.score") - F.col("other.score")
    return (
        with_parsed_json(runs, "results", "record")
        .select(
            "run_id",
            explode_records(build_comparison(task) for task in PRIMARY_METRICS),
        )
        .withColumn("other", F.explode("baselines"))
        .where(gain.isNotNull())
        .select(
            "run_id",
            "task",
            F.col("other.name").alias("baseline"),
            F.col("model.score").alias("model_score"),
            F.col("other.score").alias("baseline_score"),
            gain.alias("score_gain"),
            (F.col("other.mae") - F.col("model.mae")).alias("mae_gain"),
            (gain > 0).alias("beaten"),
            (F.col("model.score") > F.array_max("baselines.score")).alias("beats_best"),
        )
    )
