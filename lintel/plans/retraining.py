"""Drift-triggered retraining of the production price model."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.columns import MODEL_INPUTS
from lintel.functions.dates import utc_month
from lintel.models.price import PriceModel
from lintel.models.ridge import Ridge
from lintel.models.training_set import Learner
from lintel.operators.cleaning import select_priced_listings
from lintel.operators.price_metrics import compute_error_metrics
from lintel.operators.splits import with_split
from lintel.plans.drift import check_model_drift
from lintel.plans.model_inputs import load_priced_rows
from lintel.sources.commits import Table, save_table
from lintel.sources.tables import create_local_dataframe, read_table
from lintel.sources.workspace import resolve_output_dir, materialize

_DECISION_SCHEMA = {
    "load_month": "string",
    "ref_size": "bigint",
    "cur_size": "bigint",
    "dataset_psi": "double",
    "recommendation": "string",
    "retrained": "boolean",
    "n_holdout": "bigint",
    "production_mae": "double",
    "challenger_mae": "double",
    "production_r2": "double",
    "challenger_r2": "double",
    "promoted": "boolean",
    "production_version": "int",
}


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = Ridge(),
) -> DataFrame:
    """Replay recent listings by month and return each month's drift result and retraining decision.

    The initial model is trained on `listings`, which is also the initial drift reference. If a month's
    feature or prediction drift status is not 'ok', a challenger is trained on all data up to and
    including that month, except for its 20% test split. Both models are evaluated on the `n_holdout`
    test listings that the production model has not seen either. If the challenger's R-squared is
    higher, it is saved as `production_model` and its training set becomes the `reference`. If the
    holdout set is empty, the metrics are null and the production model is kept.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    recent_df = read_table(spark, data_dir, "recent_listings").withColumn(
        "month", utc_month("loaded_at")
    )
    incremental_df = with_split(
        select_priced_listings(recent_df, [*MODEL_INPUTS, "month"]), calibrate=False
    )
    incremental_df = Table(spark, f"{base_dir}/arrivals").replace(
        incremental_df, partition_by=["month"]
    )
    months = sorted(incremental_df.select("month").distinct().collect())

    initial_df = reference_df = save_table(
        load_priced_rows(spark, data_dir), f"{base_dir}/reference"
    )
    production_model, version = PriceModel.fit(reference_df, learner), 1
    production_model.save(f"{base_dir}/production_model")

    decisions = []
    for (month,) in months:
        month_df = incremental_df.where(F.col("month") == month)
        _, decision = check_model_drift(
            production_model, reference_df, month_df, f"{base_dir}/drift_reports"
        )
        should_retrain = decision["recommendation"] != "ok"
        decision |= {
            "load_month": month,
            "retrained": should_retrain,
            "promoted": False,
        }
        if should_retrain:
            train_df = materialize(
                _get_listings_as_of(month, initial_df, incremental_df)
            )
            challenger_model = PriceModel.fit(train_df, learner)
            holdout_df = materialize(
                month_df.where("split = 'test'").join(reference_df, "id", "left_anti")
            )
            decision |= _evaluate_challenger(
                production_model, challenger_model, holdout_df
            )
            if decision["promoted"]:
                challenger_model.save(f"{base_dir}/production_model")
                reference_df = save_table(train_df, f"{base_dir}/reference")
                production_model, version = challenger_model, version + 1
        decisions.append(
            [
                {**decision, "production_version": version}.get(name)
                for name in _DECISION_SCHEMA
            ]
        )
    schema = ", ".join(map(" ".join, _DECISION_SCHEMA.items()))
    return save_table(
        create_local_dataframe(spark, decisions, schema), f"{base_dir}/decisions"
    )


def _get_listings_as_of(
    month: str, initial_df: DataFrame, incremental_df: DataFrame
) -> DataFrame:
    """Return the latest version of each listing as of `month`, excluding that month's test split."""
    loaded_df = incremental_df.where(F.col("month") <= month)
    eligible_df = loaded_df.where(
        (F.col("month") < month) | (F.col("split") == "train")
    )
    return initial_df.join(loaded_df, "id", "left_anti").unionByName(
        eligible_df.select(initial_df.columns)
    )


def _evaluate_challenger(
    production_model: PriceModel, challenger_model: PriceModel, holdout_df: DataFrame
) -> dict[str, Any]:
    """Return both models' holdout metrics and whether to promote the challenger."""
    production_df, challenger_df = (
        model.predict(holdout_df).withColumn("role", F.lit(role))
        for role, model in (
            ("production", production_model),
            ("challenger", challenger_model),
        )
    )
    metric_rows = compute_error_metrics(
        production_df.union(challenger_df), ["role"]
    ).collect()
    if not metric_rows:
        return {"n_holdout": 0}
    metrics = {
        f"{row.role}_{name}": row[name]
        for row in metric_rows
        for name in ("mae", "mse", "r2")
    }
    metrics["n_holdout"] = metric_rows[0].n_rows
    # On the same rows, lower MSE means higher R-squared, and MSE is defined even when R-squared is not.
    return {
        **metrics,
        "promoted": metrics["challenger_mse"] < metrics["production_mse"],
    }
