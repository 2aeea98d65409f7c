"""Streaming jobs for request scoring and live model quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.columns import PRICE
from lintel.functions.dates import utc_day, utc_month
from lintel.functions.missing import is_finite
from lintel.operators.price_metrics import compute_error_metrics, is_low_r2
from lintel.operators.requests import with_bad_fields
from lintel.operators.scoring import price_requests
from lintel.plans.serving import load_saved_price_model
from lintel.sources.tables import PRICE_PREDICTION_SCHEMA, REQUEST_SCHEMA, stream_table
from lintel.sources.workspace import resolve_output_dir
from lintel.streaming.sinks import append_new_rows, deduplicate_stream, upsert_changes


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each new request exactly once and maintain daily counters.

    The `results` table is partitioned by `outcome` to separate quarantined requests. The counters
    come from a second stream over that table, so they are always consistent with the written rows.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model = load_saved_price_model(spark, data_dir)
    requests_df = deduplicate_stream(
        stream_table(spark, data_dir, "valuation_requests", REQUEST_SCHEMA),
        "request_id",
    )
    status = F.col("status")
    results_df = price_requests(with_bad_fields(requests_df), model).withColumn(
        "outcome", F.when(status == "ok", "scored").otherwise("quarantined")
    )
    results_path = append_new_rows(
        results_df, f"{base_dir}/results", partition_by=["outcome"]
    )

    counters_df = (
        spark.readStream.schema(results_df.schema)
        .parquet(results_path)
        .groupBy(utc_day("received_at").alias("request_day"))
        .agg(
            F.count_if(status == "invalid_property").alias("n_invalid"),
            F.count_if(status == "prediction_failed").alias("n_errors"),
            F.count_if(status == "ok").alias("n_predictions"),
            F.avg("prediction").alias("mean_prediction"),
        )
        .withColumn(
            "error_rate", F.col("n_errors") / F.greatest("n_predictions", F.lit(1))
        )
    )
    return upsert_changes(counters_df, f"{base_dir}/counters", ["request_day"])


def stream_model_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly live error metrics for each price model, with an alert for low R-squared."""
    predictions_df = stream_table(
        spark, data_dir, "price_predictions", PRICE_PREDICTION_SCHEMA
    )
    valid_df = predictions_df.where(
        (F.col("dataset") == "live") & is_finite(PRICE) & is_finite("prediction")
    )
    deduplicated_df = deduplicate_stream(valid_df, "prediction_id").withColumn(
        "prediction_month", utc_month("predicted_at")
    )
    keys = ["model_version", "prediction_month"]
    metrics_df = compute_error_metrics(deduplicated_df, keys).select(
        *keys, "n_rows", "mae", "rmse", "r2", is_low_r2()
    )
    return upsert_changes(metrics_df, resolve_output_dir(spark, output_dir), keys)
